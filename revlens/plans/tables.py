"""Loading raw and cleaned tables from a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.cleaning import CLEANERS
from revlens.sources.exports import export_path, read_export


EXPORT_FORMATS = ("parquet", "csv")


def export_format(spark: SparkSession, data_dir: str, table: str) -> str:
    """``parquet`` when ``<table>.parquet`` exists in the folder, else ``csv`` when
    ``<table>.csv`` does; parquet otherwise, so the read reports the missing path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for fmt in EXPORT_FORMATS:
        path = jvm.org.apache.hadoop.fs.Path(export_path(data_dir, table, fmt))
        if path.getFileSystem(conf).exists(path):
            return fmt
    return "parquet"


def raw_table(
    spark: SparkSession, data_dir: str, table: str, fmt: str | None = None
) -> DataFrame:
    """One export as read: every column text. ``fmt`` defaults to the format
    found in the folder (:func:`export_format`)."""
    fmt = fmt or export_format(spark, data_dir, table)
    return read_export(spark, export_path(data_dir, table, fmt), table, fmt)


def clean_table(
    spark: SparkSession, data_dir: str, table: str, fmt: str | None = None
) -> DataFrame:
    """One export after its cleaning step."""
    return CLEANERS[table](raw_table(spark, data_dir, table, fmt))


def deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "crm_deals")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "finance_payments")


def touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "marketing_touches")


def all_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current touches and those archived with lost deals."""
    archived = CLEANERS["marketing_touches"](raw_table(spark, data_dir, "lost_deal_touches"))
    return touches(spark, data_dir).unionByName(archived)


def ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir, "ad_spend")
