"""The three reports on a hand-worked set of exports, read from CSV."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from revlens.operators import commissions as C
from revlens.operators import leads as L
from revlens.operators import marketing as M
from revlens.operators import reconciliation as R
from revlens.operators.cleaning import CLEANERS
from revlens.sources.exports import read_export
from revlens.sources.reports import write_csv_report
from tests.conftest import rows
from tests.fixture_exports import write_fixture


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = write_fixture(tmp_path_factory.mktemp("exports"))
    return {
        t: clean(read_export(spark, str(folder / f"{t}.csv"), t, fmt="csv"))
        for t, clean in CLEANERS.items()
    }


def test_commission_report(tables):
    got = rows(C.commission_report(tables["finance_payments"], tables["crm_deals"]))
    q3, q4 = dt.date(2025, 9, 30), dt.date(2025, 12, 31)
    assert got == [
        ("Rep A", q3, 120000.0, 8400.0, 900.0, 0.0, 0.0, 9300.0),
        ("Rep A", q4, 50000.0, 2500.0, 0.0, 0.0, 0.0, 2500.0),
        ("Rep B", q3, 60000.0, 1800.0, 100.0, 0.0, 1800.0, 100.0),
        ("Rep B", q4, 1000.0, 30.0, 0.0, 1000.0, 30.0, 0.0),
        ("Rep C", q4, 100.5, 3.02, 0.0, 0.0, 0.0, 3.02),
    ]


def test_refund_outside_paid_quarters_is_reported_as_dropped(tables):
    got = rows(C.dropped_refund_quarters(tables["finance_payments"], tables["crm_deals"]))
    assert got == [("Rep B", dt.date(2026, 3, 31), 500.0)]


def test_reconciliation_counts(tables):
    got = rows(R.reconciliation_counts(tables["finance_payments"], tables["crm_deals"]))
    assert got == [(12, 5, 2)]
    unmatched = {r.PaymentID for r in R.unmatched_payments(tables["finance_payments"], tables["crm_deals"]).collect()}
    assert unmatched == {"p08", "p09", "p12", "p15", "p16"}


def test_marketing_roi_report(tables):
    got = rows(M.marketing_roi_report(tables["crm_deals"], tables["ad_spend"]))
    assert got == [
        ("Facebook - Lookalike Audience", 40.0, 900, 0, math.inf, 0.0, 0, 0.0, 0.0),
        ("Google Ads Display", 0.0, 0, 0, 0.0, 1000.0, 1, 0.0, 0.0),
        ("Google Search - Core Keywords", 300.0, 12000, 300, 1.0, 120000.0, 1, 400.0, 300.0),
        ("LinkedIn Ads - Prospecting", 50.0, 9000, 400, 0.12, 60000.0, 1, 1200.0, 50.0),
    ]


def test_lead_score_report(tables):
    got = rows(L.lead_score_report(tables["marketing_touches"]))
    assert got == [
        ("cold@example.com", 1),
        ("form@example.com", 32),
        ("hot@example.com", 100),
        ("mid@example.com", 22),
        ("repeat@example.com", 22),
    ]


def test_reports_round_trip_through_csv(spark, tables, tmp_path):
    report = C.commission_report(tables["finance_payments"], tables["crm_deals"])
    out = str(tmp_path / "commission")
    write_csv_report(report, out, order_by=["OwnerName", "PaymentDate"])
    back = spark.read.schema(report.schema).option("header", True).csv(out)
    assert rows(back, "keep") == rows(report.orderBy("OwnerName", "PaymentDate"), "keep")
    leads = L.lead_score_report(tables["marketing_touches"])
    out = str(tmp_path / "leads")
    write_csv_report(leads, out, order_by=L.lead_order())
    back = [tuple(r) for r in spark.read.schema(leads.schema).option("header", True).csv(out).collect()]
    assert [s for _, s in back] == sorted((s for _, s in back), reverse=True)
    assert sorted(back) == sorted(tuple(r) for r in leads.collect())


def test_jobs_read_csv_export_folders(spark, tmp_path):
    from revlens.plans import commission, leads

    folder = str(write_fixture(tmp_path / "csv"))
    assert commission.commission_report(spark, folder).count() == 5
    assert rows(commission.reconciliation_counts(spark, folder)) == [(12, 5, 2)]
    assert leads.lead_score_report(spark, folder).count() == 5
