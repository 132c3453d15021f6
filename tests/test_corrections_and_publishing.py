"""Overpaid commission, shared credit, label spellings and the fixed place of current results, on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators import cleaning, commissions, labels, marketing
from revlens.plans import publish
from tests.fixture_exports import DEALS_CSV, write_fixture
from tests.test_plan_and_exposure import DEALS, PAYMENTS, TOUCHES, _deal

ADS = "CampaignID string, CampaignName string, Date string, Spend string, SourcePlatform string, Impressions string, Clicks string"


def _overpaid(spark, deals, payments):
    raw = spark.createDataFrame(payments, PAYMENTS)
    found = commissions.commission_overpayments(
        cleaning.clean_payments(raw), cleaning.clean_deals(spark.createDataFrame(deals, DEALS)), cleaning.clean_payments(raw.distinct())
    )
    return sorted((r.OwnerName, str(r.PaymentDate), r.Reported, r.Corrected, r.Overpaid) for r in found.collect())


def test_overpayments_come_from_repeats_only(spark):
    deals = [_deal(1), _deal(2, OwnerName="Bo"), _deal(3, OwnerName="Cy")]
    pay = lambda n, i, amount="1000": (f"p{i}", amount, "2025-02-01", f"006{n:012d}", "succeeded")
    once = [pay(1, 1), pay(2, 2), pay(3, 3)]
    assert _overpaid(spark, deals, once) == []
    # A replayed payment of Ann, a repeated deal row of Bo with another amount; Cy's second payment has its own id.
    again = [*once, pay(1, 1), pay(3, 4)]
    expected = [("Ann", "2025-03-31", 60.0, 30.0, 30.0), ("Bo", "2025-03-31", 60.0, 30.0, 30.0)]
    assert _overpaid(spark, [*deals, _deal(2, OwnerName="Bo", Amount="901")], again) == expected
    # More copies raise what is reported, never what is right; another product is another deal.
    more = _overpaid(spark, [*deals, _deal(3, OwnerName="Cy", ProductType=None)], [*again, pay(1, 1)])
    assert more == [("Ann", "2025-03-31", 90.0, 30.0, 60.0)]


def test_revenue_is_shared_by_all_touches_before_the_close(spark):
    deal = lambda n, **over: _deal(n, CloseDate="2025-01-10", **over)
    deals = cleaning.clean_deals(spark.createDataFrame([deal(1), deal(1, Amount="300"), deal(2), deal(3, stage="Closed Lost")], DEALS))
    touch = lambda n, source, day="2025-01-10 23:59:59": ("x", day, source, None, f"006{n:012d}")
    touches = [touch(1, "Google Ads"), touch(1, "Google Ads"), touch(1, "Fair"), touch(1, "Fair", "2025-01-11 00:00:00"),
               touch(1, None), touch(1, "Fair", None), touch(2, "Fair", "2025-02-01 00:00:00"), touch(3, "Fair")]
    ads = [("c", n, "2025-01-01", "100", "p", "1", "1") for n in ("Google Search - Core Keywords", "Idle")]
    got = marketing.multi_touch_campaign_roi(
        cleaning.clean_touches(spark.createDataFrame(touches, TOUCHES)), deals, cleaning.clean_ad_spend(spark.createDataFrame(ads, ADS))
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Fair", 2, 400.0, 0.0, 0.0),
        ("Google Search - Core Keywords", 4, 800.0, 100.0, 8.0),
        ("Idle", 0, 0.0, 100.0, 0.0),
    ]


def test_the_commonest_spelling_of_a_label_wins(spark):
    owners = ["Ann ", "Ann ", "ann", "ÉVA", "éva", None, "Bo-b", "Bob"]
    deals = spark.createDataFrame([_deal(i, OwnerName=o, LeadSource=o) for i, o in enumerate(owners)], DEALS)
    fixed = labels.standardize(deals, labels.label_spellings(deals))
    assert fixed.columns == deals.columns
    got = fixed.orderBy("OpportunityID").select("OwnerName", "LeadSource").collect()
    assert [r.OwnerName for r in got] == ["Ann ", "Ann ", "Ann ", "ÉVA", "ÉVA", None, "Bo-b", "Bob"]
    assert [r.LeadSource for r in got] == [r.OwnerName for r in got]
    assert labels.label_spellings(fixed).count() == 0


def test_current_results_stay_in_one_place_and_outlive_a_failed_run(spark, tmp_path):
    exports, out = str(write_fixture(tmp_path / "in")), str(tmp_path / "out")
    first = publish.publish_results(spark, exports, out).collect()
    assert {r.TableName for r in first} == set(publish.TOTALS)
    assert publish.publish_results(spark, exports, out).collect() == first
    # A made-up malformed date fails the run.
    broken = write_fixture(tmp_path / "bad", DEALS_CSV.replace("2025-08-01", "01/08/2025"))
    with pytest.raises(Exception, match="malformed CloseDate"):
        publish.publish_results(spark, str(broken), out)
    paid = spark.read.parquet(f"{out}/current/reconcile_payments").agg(F.count("*"), F.sum("Amount_payment")).first()
    assert [tuple(paid)] == [(r.Rows, r.Total) for r in first if r.TableName == "reconcile_payments"]
    # A run that died between its two renames has left no current results.
    (tmp_path / "out" / "current").rename(tmp_path / "out" / "replaced" / "9")
    with pytest.raises(Exception, match="malformed CloseDate"):
        publish.publish_results(spark, str(broken), out)
    assert (tmp_path / "out" / "current" / "commission_report" / "_SUCCESS").exists()
