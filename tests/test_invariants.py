"""Relations between queries that must hold on any exports."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.operators import commissions as C
from revlens.operators import leads as L
from revlens.operators import marketing as M
from revlens.operators import reconciliation as R
from revlens.plans import tables as T


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def exports(request, spark, data_root):
    folder = data_root / request.param
    if not (folder / "crm_deals.parquet").exists():
        pytest.skip(f"no exports in {folder}")
    d = str(folder)
    return T.payments(spark, d), T.deals(spark, d), T.touches(spark, d), T.ad_spend(spark, d)


def _money(v) -> Decimal:
    return Decimal(repr(v)).quantize(Decimal("0.000001"))


def test_statement_lines_add_up_to_the_statement(exports):
    pays, deals, _, _ = exports
    lines = {}
    for r in C.commission_statement_lines(pays, deals).collect():
        key = (r.OwnerName, r.PaymentDate)
        paid, base, clawed = lines.get(key, (Decimal(0), Decimal(0), Decimal(0)))
        lines[key] = (paid + _money(r.Paid), base + _money(r.Base), clawed + _money(r.Clawed))
    report = {
        (r.OwnerName, r.PaymentDate): (_money(r.TotalPaid), _money(r.TotalBaseCommission), _money(r.TotalClawback))
        for r in C.commission_report(pays, deals).collect()
    }
    assert lines == report


def test_refunds_are_shown_or_dropped_exactly_once(exports):
    pays, deals, _, _ = exports
    shown = sum((_money(r.TotalRefundAmount) for r in C.commission_report(pays, deals).collect()), Decimal(0))
    dropped = sum((_money(r.TotalRefundAmount) for r in C.dropped_refund_quarters(pays, deals).collect()), Decimal(0))
    attributed = R.attribute_refunds(pays, deals).filter(
        F.col("OwnerName").isNotNull() & F.col("PaymentDate").isNotNull()
    )
    total = sum((_money(r.Amount_payment) for r in attributed.collect()), Decimal(0))
    assert shown + dropped == total


def test_reconciliation_counts_agree_with_rows(exports):
    pays, deals, _, _ = exports
    counts = R.reconciliation_counts(pays, deals).first()
    reconciled = R.reconcile(pays, deals)
    assert counts.Processed == reconciled.count()
    assert counts.Unmatched == reconciled.filter(F.col("OpportunityID").isNull()).count()
    assert counts.Processed - counts.Unmatched == R.matched_payments(pays, deals).count()
    assert counts.RefundFlagged == R.payment_audit(pays, deals).filter("DealHasRefund").count()
    assert R.unmatched_payments(pays, deals).count() == counts.Unmatched


def test_daily_spend_adds_up_to_campaign_totals(exports):
    _, _, _, ads = exports
    daily = {}
    for r in M.campaign_spend_daily(ads).collect():
        spend, imps, clicks = daily.get(r.CampaignName, (Decimal(0), 0, 0))
        daily[r.CampaignName] = (spend + _money(r.Spend), imps + r.Impressions, clicks + r.Clicks)
    dated = M.campaign_spend(ads.filter(F.col("Date").isNotNull()))
    totals = {r.CampaignName: (_money(r.TotalSpend), r.TotalImpressions, r.TotalClicks) for r in dated.collect()}
    assert daily == totals


def test_attributed_and_unattributed_revenue_cover_all_won_revenue(exports):
    _, deals, _, ads = exports
    names = {r.CampaignName for r in ads.select("CampaignName").distinct().collect()}
    attributed = sum(
        (_money(r.TotalRevenue) for r in M.campaign_revenue(deals, ads).collect() if r.CampaignName in names),
        Decimal(0),
    )
    unattributed = sum((_money(r.Revenue) for r in M.unattributed_ad_revenue(deals, ads).collect()), Decimal(0))
    won = sum((_money(r.Amount) for r in R.won_deals(deals).select("Amount").collect()), Decimal(0))
    assert attributed + unattributed == won


def test_lead_scores_are_bounded_and_never_fall(exports):
    _, _, touches, _ = exports
    scores = {r.ContactEmail: r.LeadScore for r in L.lead_score_report(touches).collect()}
    assert all(1 <= s <= 100 for s in scores.values())
    more = touches.unionByName(touches.limit(500))
    grown = {r.ContactEmail: r.LeadScore for r in L.lead_score_report(more).collect()}
    assert all(grown[k] >= v for k, v in scores.items())
    dist = {r.LeadScore: r.Leads for r in L.lead_score_distribution(L.lead_score_report(touches)).collect()}
    assert sum(dist.values()) == len(scores)
