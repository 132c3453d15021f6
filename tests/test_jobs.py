"""Nightly run, ingest bookkeeping, approximations, restatements and the
current-deals snapshot, each against a brute-force statement."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revlens.operators import commissions as C
from revlens.operators import snapshot as S
from revlens.operators.cleaning import CLEANERS, REQUIRED_NUMBERS, rejected_rows
from revlens.plans import ingest, leads, nightly
from revlens.plans import tables as T
from tests.conftest import rows
from tests.fixture_exports import DEALS_CSV, write_fixture


def _csv_dir_as_parquet(spark, csv_dir, out_dir):
    """Turn the CSV fixture into the parquet layout the jobs read."""
    from revlens.sources.exports import read_export

    for table in CLEANERS:
        read_export(spark, f"{csv_dir}/{table}.csv", table, fmt="csv").write.parquet(f"{out_dir}/{table}.parquet")
    return out_dir


def test_nightly_run_writes_and_publishes(spark, tmp_path):
    data = _csv_dir_as_parquet(spark, write_fixture(tmp_path / "csv"), str(tmp_path / "in"))
    out = str(tmp_path / "out")
    result = dict((r.Report, r.RowsWritten) for r in nightly.run_reports(spark, data, out).collect())
    assert result == {"commission_report": 5, "marketing_roi_report": 4, "lead_score_report": 5}
    run = nightly.latest_published_run(spark, out)
    lines = (tmp_path / "out").glob("runs/*/reports/commission_report/part-*.csv")
    text = "".join(p.read_text() for p in lines)
    assert text.splitlines()[0].startswith("OwnerName,PaymentDate,TotalPaid")
    assert run is not None and "/runs/" in run
    assert (tmp_path / "out" / "runs" / run.split("/")[-1] / "reports" / "lead_score_report").is_dir()


def test_failed_nightly_run_stays_unpublished(spark, tmp_path):
    good = _csv_dir_as_parquet(spark, write_fixture(tmp_path / "csv"), str(tmp_path / "in"))
    out = str(tmp_path / "out")
    nightly.run_reports(spark, good, out, run_id="20250101T000000Z-good")
    # A made-up export with a malformed CloseDate.
    bad_csv = DEALS_CSV.replace("2025-09-01", "01/09/2025")
    bad = _csv_dir_as_parquet(spark, write_fixture(tmp_path / "csv_bad", bad_csv), str(tmp_path / "in_bad"))
    with pytest.raises(Exception, match="malformed CloseDate"):
        nightly.run_reports(spark, bad, out, run_id="20260101T000000Z-bad")
    assert nightly.latest_published_run(spark, out).endswith("20250101T000000Z-good")


def test_kept_plus_rejected_rows_equal_input(spark, sf001):
    for table in REQUIRED_NUMBERS:
        raw = T.raw_table(spark, sf001, table)
        kept = CLEANERS[table](raw).count()
        assert kept + rejected_rows(raw, table).count() == raw.count()


def test_profile_counts(spark, data_root):
    odd = str(data_root / "odd") if (data_root / "odd" / "crm_deals.parquet").exists() else str(data_root / "sf0.001")
    got = {(r.TableName, r.Stage, r.ColumnName): (r.DataType, r.Rows, r.NonNull) for r in ingest.profile_inputs(spark, odd).collect()}
    expected = {}
    for table, clean in CLEANERS.items():
        raw = T.raw_table(spark, odd, table)
        for stage, df in (("raw", raw), ("clean", clean(raw))):
            n = df.count()
            for f in df.schema.fields:
                expected[(table, stage, f.name)] = (
                    f.dataType.simpleString(), n, df.filter(F.col(f.name).isNotNull()).count()
                )
    assert got == expected


def test_approx_contacts_within_tolerance(spark, sf001):
    approx = {r.CampaignSource: r for r in leads.approx_contacts_per_source(spark, sf001).collect()}
    exact = (
        T.touches(spark, sf001).filter(F.col("CampaignSource").isNotNull())
        .groupBy("CampaignSource")
        .agg(F.count_distinct("ContactEmail").alias("n"), F.count(F.lit(1)).alias("t"))
        .collect()
    )
    assert set(approx) == {r.CampaignSource for r in exact}
    for r in exact:
        a = approx[r.CampaignSource]
        assert a.Touches == r.t
        if r.n <= 100:
            assert a.ApproxContacts == r.n
        else:
            assert abs(a.ApproxContacts - r.n) <= 0.05 * r.n


def test_approx_quantiles_rank_tolerance(spark, sf001):
    got = {r.OwnerName: r for r in leads.approx_deal_amount_quantiles(spark, sf001).collect()}
    won = T.deals(spark, sf001).filter((F.col("StageName") == "Closed Won") & F.col("OwnerName").isNotNull())
    amounts = {}
    for r in won.select("OwnerName", "Amount").collect():
        amounts.setdefault(r.OwnerName, []).append(r.Amount)
    assert set(got) == set(amounts)
    for owner, values in amounts.items():
        values.sort()
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        assert got[owner].Deals == n
        for p, v in ((0.5, got[owner].P50), (0.9, got[owner].P90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rk - target) <= (0 if n <= 100 else tol) for rk in ranks)


def test_restatements_against_brute_force(spark, sf001):
    cutoff = dt.date(2025, 9, 30)
    pays, deals = T.payments(spark, sf001), T.deals(spark, sf001)
    then = {(r[0], r[1]): r.FinalCommission for r in C.commission_as_of(pays, deals, cutoff).collect() if r[1] <= cutoff}
    now = {(r[0], r[1]): r.FinalCommission for r in C.commission_report(pays, deals).collect() if r[1] <= cutoff}
    expected = sorted(
        (k[0], k[1], then.get(k), now.get(k))
        for k in set(then) | set(now)
        if then.get(k) != now.get(k)
    )
    got = sorted((r.OwnerName, r.PaymentDate, r.AsOf, r.Now) for r in C.commission_restatements(pays, deals, cutoff).collect())
    assert got == expected and got


def test_as_of_after_last_payment_equals_report(spark, sf0001):
    pays, deals = T.payments(spark, sf0001), T.deals(spark, sf0001)
    assert rows(C.commission_as_of(pays, deals, dt.date(2100, 1, 1))) == rows(C.commission_report(pays, deals))


def test_snapshot_keeps_one_row_per_opportunity_and_newest_load(spark, sf0001):
    deals = T.deals(spark, sf0001)
    snap = S.merge_deals(None, deals, 1)
    assert snap.count() == deals.select("OpportunityID").distinct().count()
    some_id = snap.select("OpportunityID").first()[0]
    update = deals.filter(F.col("OpportunityID") == some_id).limit(1).withColumn("Amount", F.lit(1.0))
    merged = S.merge_deals(snap, update, 2)
    row = merged.filter(F.col("OpportunityID") == some_id).collect()
    assert len(row) == 1 and row[0].Amount == 1.0 and row[0].LoadVersion == 2
    assert merged.count() == snap.count()


def test_nightly_run_from_csv_exports_through_the_command_line(spark, tmp_path, capsys):
    from revlens.cli import main

    csv_dir = write_fixture(tmp_path / "csv")
    out = tmp_path / "out"
    assert main(["nightly", "--input", str(csv_dir), "--output", str(out), "--format", "csv"]) == 0
    printed = capsys.readouterr().out
    assert "commission_report\t5" in printed and "lead_score_report\t5" in printed
    data = _csv_dir_as_parquet(spark, csv_dir, str(tmp_path / "in"))
    assert main(["query", "reconciliation_counts", "--input", data, "--output", str(tmp_path / "q")]) == 0
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [(12, 5, 2)]


def test_snapshot_job_merges_exports_as_versions(spark, tmp_path):
    from revlens.plans import snapshot as SP

    first = _csv_dir_as_parquet(spark, write_fixture(tmp_path / "csv1"), str(tmp_path / "in1"))
    # A made-up second export: one deal lost, one new deal.
    changed = DEALS_CSV.replace("006BBBBBBBBBBBB,Birch,60000,2025-09-01,Rep B,Closed Won", "006BBBBBBBBBBBB,Birch,60000,2025-09-01,Rep B,Closed Lost")
    changed += "006ZZZZZZZZZZZZ,Zed,10,2025-11-01,Rep Z,Closed Won,Hardware,Referral\n"
    second = _csv_dir_as_parquet(spark, write_fixture(tmp_path / "csv2", changed), str(tmp_path / "in2"))
    snap = str(tmp_path / "snapshot")
    v1 = SP.merge_export(spark, first, snap)
    assert v1.count() == 6
    v2 = SP.merge_export(spark, second, snap)
    rows2 = {r.OpportunityID: r for r in v2.collect()}
    assert len(rows2) == 7
    assert rows2["006BBBBBBBBBBBB"].StageName == "Closed Lost" and rows2["006BBBBBBBBBBBB"].LoadVersion == 2
    assert rows2["006ZZZZZZZZZZZZ"].LoadVersion == 2
    assert SP.current_deals(spark, snap).count() == 7
