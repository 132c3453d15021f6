"""Deal history: versions open and close by day, however the exports are merged."""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.operators.history import valid_on
from revlens.plans.history import deal_versions, merge_into_history
from tests.conftest import rows

SCHEMA = (
    "OpportunityID string, AccountName string, Amount double, CloseDate timestamp_ntz, OwnerName string, StageName string, "
    "ProductType string, LeadSource string, ExportDay date"
)


def _export(day, *deals):
    """Made-up deals as one day's export shows them: opportunity, amount and owner."""
    return [(i, "Acme", amount, dt.datetime(2025, 3, 1), owner, "Closed Won", None, None, dt.date(2025, 1, day)) for i, amount, owner in deals]


EXPORTS = [
    _export(1, ("a", 10.0, "Ann"), ("b", 5.0, None)),
    _export(2, ("a", 10.0, "Ann"), ("b", 5.0, "Bob"), ("B", 1.0, None)),  # a is unchanged
    _export(5, ("a", 12.0, "Ann"), ("a", 11.0, "Ann")),  # two rows of one day: the greater one counts
    _export(9, ("a", 10.0, "Ann")),  # back to the first amount
]
EXPECTED = [
    ("B", 1.0, None, 2, None), ("a", 10.0, "Ann", 1, 4), ("a", 10.0, "Ann", 9, None), ("a", 12.0, "Ann", 5, 8),
    ("b", 5.0, "Bob", 2, None), ("b", 5.0, None, 1, 1),
]


def _short(versions):
    picked = versions.selectExpr("OpportunityID", "Amount", "OwnerName", "day(ValidFrom)", "day(ValidTo)")
    return sorted((tuple(r) for r in picked.collect()), key=str)


@pytest.mark.parametrize("merges", [[[0], [1], [2], [3]], [[0, 1, 2, 3]], [[0], [1, 2], [0], [1], [3], [2], [0, 1, 2, 3]]])
def test_history_does_not_depend_on_how_exports_are_merged(spark, tmp_path, merges):
    for together in merges:
        merge_into_history(spark, spark.createDataFrame([r for i in together for r in EXPORTS[i]], SCHEMA), str(tmp_path))
    versions = deal_versions(spark, str(tmp_path))
    assert _short(versions) == sorted(EXPECTED, key=str)
    for day in range(1, 12):
        shown = {r.OpportunityID: (r.Amount, r.OwnerName) for r in valid_on(versions, dt.date(2025, 1, day)).collect()}
        assert shown == {i: (amount, owner) for i, amount, owner, low, high in EXPECTED if low <= day <= (high or 99)}


def test_a_merge_that_was_not_committed_counts_for_nothing(spark, tmp_path):
    merge_into_history(spark, spark.createDataFrame(EXPORTS[0], SCHEMA), str(tmp_path))
    merge_into_history(spark, spark.createDataFrame(EXPORTS[2], SCHEMA), str(tmp_path))
    next(tmp_path.glob("version=000002-*/_SUCCESS")).unlink()
    assert {r[0] for r in rows(deal_versions(spark, str(tmp_path)).select("ValidTo"))} == {None}
    merge_into_history(spark, spark.createDataFrame(EXPORTS[1], SCHEMA), str(tmp_path))
    assert deal_versions(spark, str(tmp_path)).count() == 4


def test_an_empty_history(spark, tmp_path):
    assert deal_versions(spark, str(tmp_path)).collect() == []
    merge_into_history(spark, spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert deal_versions(spark, str(tmp_path)).collect() == []
