"""Current-state deals table: one row per opportunity, newest export wins.

Exports are full dumps that may repeat an opportunity (a replayed row, or a
restated Amount or StageName). Merging keeps, per OpportunityID, the row of
the newest load; inside one load the row with the latest CloseDate wins, and
remaining ties go to the greatest row by its columns in table order, so the
result never depends on file order or partitioning. The choice is a ``max``
aggregate over a struct, which Spark combines map-side: an opportunity that
repeats millions of times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.cleaning import DEAL_COLUMNS

LOAD_COLUMN = "LoadVersion"


def latest_deals(deals: DataFrame) -> DataFrame:
    """One row per OpportunityID from versioned deal rows (``LoadVersion`` column)."""
    payload = [c for c in DEAL_COLUMNS if c != "OpportunityID"]
    best = F.max(
        F.struct(
            F.col(LOAD_COLUMN).alias("v"),
            F.col("CloseDate").alias("k"),
            *[F.col(c) for c in payload],
        )
    )
    return (
        deals.groupBy("OpportunityID")
        .agg(best.alias("b"))
        .select(
            "OpportunityID",
            *[F.col("b")[c].alias(c) for c in payload],
            F.col("b")["v"].alias(LOAD_COLUMN),
        )
        .select(*DEAL_COLUMNS, LOAD_COLUMN)
    )


def merge_deals(current: DataFrame | None, export: DataFrame, version: int) -> DataFrame:
    """Merge a cleaned deals export into the current table as load ``version``.

    Opportunities in the export replace their current rows; others stay.
    """
    incoming = export.select(*DEAL_COLUMNS).withColumn(LOAD_COLUMN, F.lit(version).cast("long"))
    combined = incoming if current is None else current.select(*DEAL_COLUMNS, LOAD_COLUMN).unionByName(incoming)
    return latest_deals(combined)
