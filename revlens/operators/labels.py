"""One spelling for labels that differ only in case or outer spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEAL_LABELS = ("StageName", "OwnerName", "ProductType", "LeadSource")


def label_spellings(rows: DataFrame, columns: tuple[str, ...] = DEAL_LABELS) -> DataFrame:
    """``Label, Variant, Standard`` for every value that is not its label's standard spelling.

    Values of one column are variants of a label when they are equal once outer spaces
    are removed and letters lower-cased. The standard is the exact text that most rows
    carry, among equally common ones the smallest in binary order.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("Label"), F.col(c).alias("Variant")) for c in columns]))
    counted = rows.select(values.alias("v")).select("v.*").filter(F.col("Variant").isNotNull())
    counted = counted.groupBy("Label", "Variant").agg(F.count(F.lit(1)).alias("n"))
    # One row for each distinct spelling, however many rows carry it.
    alike = Window.partitionBy("Label", F.lower(F.trim("Variant"))).orderBy(F.desc("n"), "Variant")
    spelled = counted.withColumn("Standard", F.first("Variant").over(alike))
    return spelled.filter(F.col("Variant") != F.col("Standard")).select("Label", "Variant", "Standard")


def standardize(rows: DataFrame, spellings: DataFrame, columns: tuple[str, ...] = DEAL_LABELS) -> DataFrame:
    """Replace every variant by its standard spelling; all rows and other columns stay.

    The variant's hash is a second join key: with it Spark can split a label that very
    many rows share, should there be too many spellings to broadcast.
    """
    out = rows
    for c in columns:
        known = spellings.filter(F.col("Label") == c).select(F.col("Variant").alias("_variant"), F.col("Standard").alias("_standard"))
        same = (F.col(c) == F.col("_variant")) & (F.xxhash64(c) == F.xxhash64("_variant"))
        out = out.join(known, same, "left").withColumn(c, F.coalesce("_standard", c)).drop("_variant", "_standard")
    return out.select(rows.columns)
