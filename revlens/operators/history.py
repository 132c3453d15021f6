"""Past versions of every deal with the days on which they were valid.

A version opens on the day of the export that first shows it and closes on the day
before the next one opens. Merging looks only at each deal's open version and the new
exports: closed versions never change again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.cleaning import DEAL_COLUMNS

HISTORY_COLUMNS = [*DEAL_COLUMNS, "ValidFrom", "ValidTo"]


def merge_versions(open_versions: DataFrame, exports: DataFrame) -> DataFrame:
    """The open versions and those that ``exports`` add, with the days they are valid.

    ``exports`` holds cleaned deals with the day of their export in ``ExportDay``, any
    number of days at a time. A row that repeats its deal's version opens no new one. A
    row dated no later than the deal's open version was merged before and changes nothing,
    so exports must come in day order. Of several rows of a deal in one export the greatest
    by its columns in table order counts. Rows without a day are left out.
    """
    payload = F.struct(*[c for c in DEAL_COLUMNS if c != "OpportunityID"])
    new = exports.filter("ExportDay IS NOT NULL").groupBy("OpportunityID", F.to_date("ExportDay").alias("ValidFrom"))
    new = new.agg(F.max(payload).alias("Deal")).withColumn("Known", F.lit(False))
    known = open_versions.select("OpportunityID", "ValidFrom", payload.alias("Deal"), F.lit(True).alias("Known"))
    # At most one row for each deal and day is left, however often the exports repeat a deal.
    deal = Window.partitionBy("OpportunityID")
    in_order = deal.orderBy("ValidFrom", F.desc("Known"))
    opened = F.max(F.when(F.col("Known"), F.col("ValidFrom"))).over(deal)
    later = known.unionByName(new).withColumn("Opened", opened).filter("Known OR Opened IS NULL OR ValidFrom > Opened")
    changed = later.withColumn("Before", F.lag("Deal").over(in_order)).filter("Before IS NULL OR NOT Before <=> Deal")
    return changed.withColumn("ValidTo", F.date_sub(F.lead("ValidFrom").over(in_order), 1)).select(
        "OpportunityID", "Deal.*", "ValidFrom", "ValidTo"
    )


def valid_on(versions: DataFrame, day) -> DataFrame:
    """The deals as they stood on one day: at most one row for each opportunity."""
    return versions.filter((F.col("ValidFrom") <= F.lit(day)) & (F.col("ValidTo").isNull() | (F.col("ValidTo") >= F.lit(day))))
