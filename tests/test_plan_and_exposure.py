"""Plan comparison, action win rates, cleaning of rows that are dropped, hot keys and retries, on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.functions.rules import DEFAULT_PLAN, PROPOSED_PLAN
from revlens.operators import cleaning, commissions, leads, marketing, matching, reconciliation
from revlens.plans import snapshot
from revlens.streaming.sources import stream_export

DEALS = "OpportunityID string, AccountName string, Amount string, CloseDate string, OwnerName string, StageName string, ProductType string, LeadSource string"
PAYMENTS = "PaymentID string, Amount string, PaymentDate string, Description string, Status string"
TOUCHES = "ContactEmail string, TouchpointDate string, CampaignSource string, ActionType string, AssociatedOpportunityID string"


def _deal(n, stage="Closed Won", **over):
    row = {"AccountName": "Acme", "Amount": "900", "CloseDate": "2025-01-10", "OwnerName": "Ann", "ProductType": "Hardware", "LeadSource": "Webinar"} | over
    return (f"006{n:012d}", row["AccountName"], row["Amount"], row["CloseDate"], row["OwnerName"], stage, row["ProductType"], row["LeadSource"])


def _tables(spark, deals, payments):
    return cleaning.clean_payments(spark.createDataFrame(payments, PAYMENTS)), cleaning.clean_deals(spark.createDataFrame(deals, DEALS))


def test_plan_comparison_prices_both_plans(spark):
    payments, deals = _tables(
        spark, [_deal(1), _deal(2, ProductType="SaaS License")],
        [("a", "1000", "2025-02-01", f"006{1:012d}", "succeeded"), ("b", "45000", "2025-02-02", f"006{2:012d}", "succeeded")],
    )
    row = commissions.commission_plan_comparison(payments, deals, PROPOSED_PLAN).collect()
    # Now: 30 + 3150, no bonus on 46,000. Proposed: 20 + 3600 + 1% of 6,000.
    assert [(r.CurrentCommission, r.ProposedCommission, r.Difference) for r in row] == [(3180.0, 3680.0, 500.0)]
    same = commissions.commission_plan_comparison(payments, deals, DEFAULT_PLAN).collect()
    assert [r.Difference for r in same] == [0.0]


def test_action_win_rates_count_opportunities_once(spark):
    deals = cleaning.clean_deals(spark.createDataFrame([_deal(1), _deal(1, "Closed Lost"), _deal(2, "Closed Lost"), _deal(3, "Proposal")], DEALS))
    touched = [("x", None, None, a, f"006{n:012d}") for a, n in [("Demo Requested", 1), ("Demo Requested", 1), ("Demo Requested", 2), ("demo", 2), ("demo", 3), (None, 1)]]
    got = leads.action_win_rates(cleaning.clean_touches(spark.createDataFrame(touched, TOUCHES)), deals)
    assert sorted(tuple(r) for r in got.collect()) == [("Demo Requested", 1, 1, 0.5, 50), ("demo", 0, 1, 0.0, 0)]


def test_a_malformed_date_fails_even_on_a_dropped_row(spark):
    # A made-up export row with a junk amount and a malformed date.
    deals = cleaning.clean_deals(spark.createDataFrame([_deal(1, Amount="N/A", CloseDate="10/01/2025")], DEALS))
    with pytest.raises(Exception, match="malformed CloseDate"):
        deals.select("OpportunityID").collect()


def test_touch_times_and_amounts_are_read_strictly(spark):
    touches = cleaning.clean_touches(spark.createDataFrame([("x", "2025-01-01 10:00:00\n", None, None, None)], TOUCHES))
    assert touches.first().TouchpointDate is None
    assert cleaning.clean_deals(spark.createDataFrame([_deal(1, Amount=".5"), _deal(2, Amount="5.")], DEALS)).count() == 1


def test_a_later_deal_leaves_the_match_of_a_payment(spark):
    deals = [_deal(1), _deal(2, CloseDate="2025-01-25")]
    payment = ("a", "900", "2025-01-20", "Acme invoice", "succeeded")
    payments, deals = _tables(spark, deals, [payment, payment])
    got = matching.fuzzy_payment_matches(payments, deals).collect()
    assert [(r.OpportunityID, r.MatchMethod) for r in got] == [(f"006{1:012d}", "account_window")] * 2


def test_hot_keys_are_split_over_tasks(spark):
    """Half of all payments name one deal and half of all deals one campaign; joins are shuffled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    n = F.col("id")
    key = F.concat(F.lit("006"), F.lpad(F.when(n % 2 == 0, 0).otherwise(n % 997).cast("string"), 12, "0"))
    text = F.lit(None).cast("string")
    payments = spark.range(0, 60_000, 1, 16).select(
        n.cast("string").alias("PaymentID"), F.lit(5.0).alias("Amount"), F.lit("2025-01-01").cast("timestamp_ntz").alias("PaymentDate"),
        F.sha2(n.cast("string"), 256).alias("Description"), F.lit("succeeded").alias("Status"), key.alias("ExtractedOppID"),
    )
    deals = spark.range(0, 60_000, 1, 16).select(
        F.concat(F.lit("006"), F.lpad(n.cast("string"), 12, "0")).alias("OpportunityID"), F.sha2(n.cast("string"), 256).alias("AccountName"),
        F.lit(5.0).alias("Amount"), F.lit(None).cast("timestamp_ntz").alias("CloseDate"), F.lit("Ann").alias("OwnerName"),
        F.lit("Closed Won").alias("StageName"), text.alias("ProductType"), F.when(n % 2 == 0, "c0").otherwise(F.concat(F.lit("c"), n % 997)).alias("LeadSource"),
    )
    ads = spark.range(997).select(F.concat(F.lit("c"), n).alias("CampaignName"))
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for df in (reconciliation.payment_audit(payments, deals), marketing.ad_sourced_deals(deals, ads)):
            sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 60_000 and max(sizes) < 25_000  # the hot key has 30,000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_failed_merge_blocks_no_later_one(spark, data_root, tmp_path):
    (tmp_path / "version=000001-broken").mkdir()
    first = snapshot.merge_export(spark, str(data_root / "sf0.001"), str(tmp_path))
    second = snapshot.merge_export(spark, str(data_root / "sf0.001"), str(tmp_path))
    assert first.count() == second.count() > 0


def test_csv_streams_reject_reordered_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("ActionType,ContactEmail,TouchpointDate,CampaignSource,AssociatedOpportunityID\nDemo,x,,,\n")
    query = stream_export(spark, str(tmp_path / "in"), "marketing_touches", "csv").writeStream.format("memory").queryName("reordered").trigger(availableNow=True).start()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        query.awaitTermination(60)


def test_very_large_and_very_fine_amounts_are_summed(spark):
    payments, deals = _tables(
        spark, [_deal(1), _deal(2, OwnerName="Bo")],
        [("a", "1e25", "2025-02-01", f"006{1:012d}", "succeeded"), ("b", "0.12345678", "2025-02-02", f"006{2:012d}", "succeeded")],
    )
    report = {r.OwnerName: r for r in commissions.commission_report(payments, deals).collect()}
    assert report["Ann"].TotalPaid == 1e25
    assert report["Ann"].TotalBaseCommission == pytest.approx(3e23, rel=1e-12)
    assert report["Bo"].TotalPaid == 0.12345678
