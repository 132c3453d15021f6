"""Plan shape: no Python in the hot path, no cartesian products, pushdown to
the scan, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators import commissions as C
from revlens.operators import leads as L
from revlens.operators import marketing as M
from revlens.operators import reconciliation as R
from revlens.plans import commission, leads, marketing
from revlens.plans import tables as T
from tests.conftest import rows

PLANS = [
    commission.commission_report,
    commission.reconcile_payments,
    commission.payment_commission_audit,
    commission.refund_payment_links,
    commission.payments_per_deal,
    marketing.marketing_roi_report,
    marketing.ad_sourced_deals,
    leads.lead_score_report,
    leads.top_leads,
    leads.deal_id_conflicts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANS, ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian_product(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(commission.reconciliation_counts(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line.split("PushedFilters: ")[1].split("]")[0] for line in plan.splitlines() if "PushedFilters: " in line]
    assert any("EqualTo(StageName,Closed Won)" in p and "IsNotNull(Amount)" in p for p in pushed)
    assert any("EqualTo(Status,succeeded)" in p for p in pushed)
    deals_scan = [line for line in plan.splitlines() if "crm_deals" in line and "ReadSchema" in line]
    assert deals_scan and all("AccountName" not in line for line in deals_scan)


def test_top_leads_is_a_top_k_not_a_full_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(leads.top_leads(spark, sf0001))


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    pays, deals, touches, ads = (
        T.payments(spark, sf0001), T.deals(spark, sf0001), T.touches(spark, sf0001), T.ad_spend(spark, sf0001)
    )
    shuffled = [df.repartition(13, F.rand(5)) for df in (pays, deals, touches, ads)]
    single = [df.coalesce(1) for df in (pays, deals, touches, ads)]
    for p, d, t, a in (shuffled, single):
        assert rows(C.commission_report(p, d)) == rows(C.commission_report(pays, deals))
        assert rows(M.marketing_roi_report(d, a)) == rows(M.marketing_roi_report(deals, ads))
        assert rows(L.lead_score_report(t)) == rows(L.lead_score_report(touches))
        assert rows(R.payments_per_deal(p, d)) == rows(R.payments_per_deal(pays, deals))


def test_sorted_outputs_keep_their_order(spark, sf0001):
    from revlens.plans import reports

    scores = [(r.LeadScore, r.ContactEmail) for r in leads.sort_leads(spark, sf0001).collect()]
    assert scores == sorted(scores, key=lambda t: (-t[0], t[1].encode()))
    written = [(r.OwnerName, r.PaymentDate) for r in reports.write_commission_report(spark, sf0001).collect()]
    assert written == sorted(written, key=lambda t: (t[0].encode(), t[1]))
    top = leads.top_leads(spark, sf0001).collect()
    assert [r.Rank for r in top] == list(range(1, 21))
    assert [(r.LeadScore, r.ContactEmail) for r in top] == scores[:20]


def test_keyless_payments_spread_evenly_in_a_shuffled_join(spark, sf001):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = commission.reconcile_payments(spark, sf001)
        assert "SortMergeJoin" in _plan(df)
        sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        keyless = df.filter(F.col("ExtractedOppID").isNull()).count()
        assert keyless > df.count() / 3
        assert len(sizes) == 16 and max(sizes) < 2 * (sum(sizes) / len(sizes))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
