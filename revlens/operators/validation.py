"""Key validation of the raw exports and quick previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_conflicts(raw: DataFrame, key: str, value: str, values_name: str) -> DataFrame:
    """Keys found in two or more rows of an export.

    Returns ``key, Rows, DistinctRows, <values_name>``: Rows counts the rows,
    DistinctRows the distinct whole rows (nulls equal to nulls), and the last
    column joins the key's distinct non-null ``value`` texts, sorted in binary
    order, with ``'|'``. Exact repeats are combined first, so a replayed row
    is counted without carrying every copy through the second shuffle.
    """
    whole_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        whole_rows.groupBy(key)
        .agg(
            F.sum("__copies").alias("Rows"),
            F.count(F.lit(1)).alias("DistinctRows"),
            F.array_join(F.array_sort(F.collect_set(value)), "|").alias(values_name),
        )
        .filter(F.col("Rows") >= 2)
        .select(
            key,
            F.col("Rows").cast("long").alias("Rows"),
            F.col("DistinctRows").cast("long").alias("DistinctRows"),
            values_name,
        )
    )


def deal_id_conflicts(raw_deals: DataFrame) -> DataFrame:
    """OpportunityIDs in two or more CRM rows, with the stages they carry."""
    return key_conflicts(raw_deals, "OpportunityID", "StageName", "Stages")


def payment_id_conflicts(raw_payments: DataFrame) -> DataFrame:
    """PaymentIDs in two or more payment rows (replays, retried charges)."""
    return key_conflicts(raw_payments, "PaymentID", "Status", "Statuses")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order: the given columns, then all others,
    ascending with nulls first."""
    first = order_by or []
    keys = first + [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)
