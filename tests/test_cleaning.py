"""Cleaning of hand-made export rows with junk values (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.operators.cleaning import (
    clean_ad_spend,
    clean_deals,
    clean_touches,
    rejected_rows,
)
from revlens.sources.exports import EXPORT_SCHEMAS


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMAS[table])


def test_ad_spend_rejects_rows_with_any_unreadable_measure(spark):
    rows = [
        ("C1", "Camp", "2025-01-01", "10.50", "Google Ads", "100", "12.0"),
        ("C2", "Camp", "2025-01-02", "N/A", "Google Ads", "x", None),
        ("C3", "Camp ", None, " 7 ", "Google Ads", "1e2", "3"),
        ("C4", "Camp", "2025-01-04", "1,250.00", "Google Ads", "5", "5"),
        ("C5", "Camp", "2025-01-05", "12d", "Google Ads", "5", "-"),
    ]
    raw = _raw(spark, "ad_spend", rows)
    kept = [tuple(r) for r in clean_ad_spend(raw).orderBy("CampaignID").collect()]
    assert kept == [
        ("C1", "Camp", dt.datetime(2025, 1, 1), 10.5, "Google Ads", 100, 12),
        ("C3", "Camp ", None, 7.0, "Google Ads", 100, 3),
    ]
    rejected = sorted(tuple(r) for r in rejected_rows(raw, "ad_spend").collect())
    assert rejected == [
        ("ad_spend", "C2", "Spend,Impressions,Clicks", "N/A,x,"),
        ("ad_spend", "C4", "Spend", "1,250.00"),
        ("ad_spend", "C5", "Spend,Clicks", "12d,-"),
    ]


def test_deals_keep_text_as_exported(spark):
    rows = [
        ("006A", "  Acme, Inc ", "1200", "2025-03-04", "REP a ", "closed won", "Hardware ", "google ads"),
        ("006B", None, "$900.00", "2025-03-04", None, "Closed Won", None, None),
        ("006C", "Ünïcode Co", "-5.5e1", None, "Rep", "Closed Lost", "SaaS License", "Referral"),
    ]
    kept = [tuple(r) for r in clean_deals(_raw(spark, "crm_deals", rows)).orderBy("OpportunityID").collect()]
    assert kept == [
        ("006A", "  Acme, Inc ", 1200.0, dt.datetime(2025, 3, 4), "REP a ", "closed won", "Hardware ", "google ads"),
        ("006C", "Ünïcode Co", -55.0, None, "Rep", "Closed Lost", "SaaS License", "Referral"),
    ]


def test_malformed_close_date_fails_the_job(spark):
    raw = _raw(spark, "crm_deals", [("006A", "A", "1", "2025/03/04", "R", "Closed Won", None, None)])
    with pytest.raises(Exception, match="malformed CloseDate"):
        clean_deals(raw).collect()


def test_touches_keep_every_row(spark):
    rows = [
        ("a@x.com", "2025-01-01 00:00:00", "Web", "Demo Requested", None),
        (None, "yesterday", None, None, "006Z"),
        ("a@x.com", None, "Web", "demo requested", "MISSING"),
    ]
    got = [tuple(r) for r in clean_touches(_raw(spark, "marketing_touches", rows)).collect()]
    assert got == [
        ("a@x.com", dt.datetime(2025, 1, 1), "Web", "Demo Requested", "MISSING"),
        (None, None, None, None, "006Z"),
        ("a@x.com", None, "Web", "demo requested", "MISSING"),
    ]
