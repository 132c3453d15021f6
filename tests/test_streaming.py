"""Streaming jobs equal their batch reports whatever the batching, and a
restart neither loses nor double-counts a batch."""

from __future__ import annotations

import re
import shutil
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import commissions as C
from revlens.operators import marketing as M
from revlens.operators.cleaning import clean_ad_spend, clean_payments, clean_touches
from revlens.operators.leads import lead_score_report
from revlens.operators.reconciliation import reconcile, refunded_payments
from revlens.plans import tables as T
from revlens.streaming import jobs as J
from revlens.streaming.changelog import append_changes, committed_rows, current_rows
from tests.conftest import rows


def _split_export(spark, sf, table, out: Path, parts: int) -> list[Path]:
    """Write an export as ``parts`` parquet files in a staging folder."""
    raw = T.raw_table(spark, sf, table)
    staged = out / f"{table}-staged"
    raw.repartition(parts, F.rand(11)).write.parquet(str(staged))
    return sorted(staged.glob("part-*.parquet"))


def _land(files, landing: Path):
    landing.mkdir(parents=True, exist_ok=True)
    for f in files:
        shutil.copy(f, landing / f.name)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def work(tmp_path):
    return tmp_path


def test_lead_scores_over_batches_and_restart(spark, sf0001, work):
    files = _split_export(spark, sf0001, "marketing_touches", work, 5)
    landing, target, ck = work / "landing", str(work / "scores"), str(work / "ck")
    _land(files[:2], landing)
    _run(J.start_lead_scores(spark, str(landing), target, ck, max_files_per_trigger=1))
    partial = spark.read.schema(T.raw_table(spark, sf0001, "marketing_touches").schema).parquet(
        *[str(landing / f.name) for f in files[:2]]
    )
    assert rows(J.current_lead_scores(spark, target)) == rows(lead_score_report(clean_touches(partial)))
    _land(files[2:], landing)
    _run(J.start_lead_scores(spark, str(landing), target, ck, max_files_per_trigger=2))
    assert rows(J.current_lead_scores(spark, target)) == rows(lead_score_report(T.touches(spark, sf0001)))
    _run(J.start_lead_scores(spark, str(landing), target, ck))
    assert rows(J.current_lead_scores(spark, target)) == rows(lead_score_report(T.touches(spark, sf0001)))


def test_campaign_spend_over_batches(spark, sf0001, work):
    files = _split_export(spark, sf0001, "ad_spend", work, 4)
    landing = work / "landing"
    _land(files, landing)
    _run(J.start_campaign_spend(spark, str(landing), str(work / "t"), str(work / "ck"), max_files_per_trigger=1))
    expected = M.campaign_spend(clean_ad_spend(T.raw_table(spark, sf0001, "ad_spend")))
    assert rows(J.current_campaign_spend(spark, str(work / "t"))) == rows(expected)


def test_payment_reconciliation_appends_each_row_once(spark, sf0001, work):
    files = _split_export(spark, sf0001, "finance_payments", work, 4)
    landing, target, ck = work / "landing", str(work / "rec"), str(work / "ck")
    deals = T.deals(spark, sf0001)
    _land(files[:1], landing)
    _run(J.start_payment_reconciliation(spark, str(landing), deals, target, ck))
    _land(files[1:], landing)
    _run(J.start_payment_reconciliation(spark, str(landing), deals, target, ck, max_files_per_trigger=1))
    _run(J.start_payment_reconciliation(spark, str(landing), deals, target, ck))
    expected = reconcile(T.payments(spark, sf0001), deals)
    assert rows(spark.read.parquet(target)) == rows(expected)


def test_touch_ingest_stream_equals_batch(spark, sf0001, work):
    files = _split_export(spark, sf0001, "marketing_touches", work, 3)
    landing = work / "landing"
    _land(files, landing)
    _run(J.start_touch_ingest(spark, str(landing), str(work / "t"), str(work / "ck"), max_files_per_trigger=1))
    assert rows(spark.read.parquet(str(work / "t"))) == rows(T.touches(spark, sf0001))


def test_incremental_commission_restates_and_converges(spark, sf0001, work):
    pays = T.raw_table(spark, sf0001, "finance_payments")
    # Refunds land last, so they restate quarters already reported.
    early = pays.filter(F.col("Status") != "refunded")
    late = pays.filter(F.col("Status") == "refunded")
    landing, target, ck = work / "landing", str(work / "c"), str(work / "ck")
    early.repartition(3, F.rand(2)).write.parquet(str(work / "early"))
    late.repartition(2, F.rand(3)).write.parquet(str(work / "late"))
    deals = T.deals(spark, sf0001)
    _land(sorted((work / "early").glob("part-*.parquet")), landing)
    _run(J.start_incremental_commission(spark, str(landing), deals, target, ck, max_files_per_trigger=2))
    before = rows(J.current_commission(spark, target))
    assert before == rows(C.commission_report(clean_payments(early), deals))
    _land(sorted((work / "late").glob("part-*.parquet")), landing)
    _run(J.start_incremental_commission(spark, str(landing), deals, target, ck, max_files_per_trigger=1))
    after = rows(J.current_commission(spark, target))
    assert after == rows(C.commission_report(T.payments(spark, sf0001), deals))
    assert after != before


def test_incremental_commission_survives_a_batch_run_twice(spark, sf0001, work):
    """Each batch is applied twice, as after a stop between its writes and its commit."""
    deals, target = T.deals(spark, sf0001), str(work / "c")
    parts = T.payments(spark, sf0001).randomSplit([1.0] * 4, 7)
    for batch_id, part in enumerate(parts):
        for _ in range(2):
            J._upsert_totals(spark, part, batch_id, deals, target, J.DEFAULT_PLAN, compact_every=2)
        seen = reduce(DataFrame.unionByName, parts[: batch_id + 1])
        assert rows(J.current_commission(spark, target)) == rows(C.commission_report(seen, deals))


def test_incremental_commission_reads_only_the_past_sums_it_needs(spark, sf0001, work):
    deals, sums = T.deals(spark, sf0001), str(work / "sums")
    pays = T.payments(spark, sf0001)
    append_changes(J._in_folders(C.payment_quarter_sums(pays)), sums, 0, partition_by=J.SUM_FOLDERS)
    past = committed_rows(spark, sums, J._sums_schema(J.DEFAULT_PLAN), partitioned=True).drop("_batch")
    one = J._in_folders(C.payment_quarter_sums(pays.filter("Status = 'succeeded' AND ExtractedOppID IS NOT NULL").limit(1))).persist()
    change = J._ledger_change(one, past, deals, J.DEFAULT_PLAN)
    plan = change._jdf.queryExecution().executedPlan().toString()
    scanned = [filters for filters in re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", plan) if "Bucket" in filters]
    # Only the refunds of the payment's own folder are read, and no sums of other payments.
    assert len(scanned) == 1 and f"= {one.first()['Bucket']})" in scanned[0] and "NOT HasRefund" not in scanned[0]


def test_changelog_replay_is_idempotent(spark, work):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    table = str(work / "log")
    append_changes(df, table, 0)
    append_changes(spark.createDataFrame([("a", 5)], "k string, v int"), table, 1)
    append_changes(spark.createDataFrame([("a", 5)], "k string, v int"), table, 1)
    assert rows(current_rows(spark, table, ["k"], "k string, v int")) == [("a", 5), ("b", 2)]


def test_compaction_keeps_current_rows(spark, work):
    from revlens.streaming.changelog import append_and_compact, committed_attempts

    table, schema = str(work / "log"), "k string, v int"
    expected = {}
    for batch in range(7):
        rows_in = [(f"k{(batch * 3 + i) % 5}", batch * 10 + i) for i in range(3)]
        for k, v in rows_in:
            expected[k] = v
        append_and_compact(spark, spark.createDataFrame(rows_in, schema), table, batch, ["k"], schema, 3)
    assert rows(current_rows(spark, table, ["k"], schema)) == sorted(expected.items())
    paths = committed_attempts(spark, table)
    assert "base=000000000006" in paths[0] and len(paths) == 1


def test_incremental_commission_with_compaction(spark, sf0001, work):
    files = _split_export(spark, sf0001, "finance_payments", work, 6)
    landing, target, ck = work / "landing", str(work / "c"), str(work / "ck")
    _land(files, landing)
    deals = T.deals(spark, sf0001)
    _run(J.start_incremental_commission(
        spark, str(landing), deals, target, ck, max_files_per_trigger=1, compact_every=2
    ))
    assert rows(J.current_commission(spark, target)) == rows(C.commission_report(T.payments(spark, sf0001), deals))


def test_registered_streaming_jobs_read_csv_exports(spark, tmp_path):
    from revlens.plans import commission, leads
    from revlens.plans import streaming as S
    from tests.fixture_exports import write_fixture

    folder = str(write_fixture(tmp_path / "csv"))
    assert rows(S.lead_scores_streaming(spark, folder)) == rows(leads.lead_score_report(spark, folder))
    assert rows(S.commission_report_incremental(spark, folder)) == rows(commission.commission_report(spark, folder))


@pytest.mark.parametrize("max_delay", [None, "4000 days"])
def test_refund_links_do_not_depend_on_order_or_restarts(spark, sf0001, work, max_delay):
    payments, touches = (_split_export(spark, sf0001, t, work, 3) for t in ("finance_payments", "marketing_touches"))
    landing = work / "payments", work / "touches"
    target, ck = str(work / "links"), str(work / "ck")
    for batch in ((payments[:1], []), ([], touches[:2]), (payments[1:], touches[2:]), ([], [])):
        for files, folder in zip(batch, landing):
            _land(files, folder)
        _run(J.start_refund_touch_links(spark, *map(str, landing), target, ck, days=200, max_delay=max_delay, spread=3, max_files_per_trigger=1))
    refunds, seen = refunded_payments(T.payments(spark, sf0001)), T.touches(spark, sf0001)
    days = F.datediff("PaymentDate", "TouchpointDate")
    expected = refunds.join(seen, F.col("ExtractedOppID") == F.col("AssociatedOpportunityID")).filter((days >= 0) & (days <= 200))
    got = rows(spark.read.parquet(target))
    assert got and got == rows(expected.select(
        "PaymentID", "ExtractedOppID", "Amount", "PaymentDate", "ContactEmail", "TouchpointDate", "CampaignSource", "ActionType"
    ))
