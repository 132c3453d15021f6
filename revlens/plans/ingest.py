"""Ingest jobs: read an export with its declared schema, type it, and report
what cleaning dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.cleaning import CLEANERS, REQUIRED_NUMBERS, profile_raw_and_clean, rejected_rows
from revlens.operators.labels import label_spellings, standardize
from revlens.plans.tables import clean_table, raw_table
from revlens.plans.workspace import new_work_dir


def ingest_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned CRM deals: usable amounts only, close dates typed."""
    return clean_table(spark, data_dir, "crm_deals")


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments with the deal ID extracted from each description."""
    return clean_table(spark, data_dir, "finance_payments")


def ingest_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned touches: lenient times, ``'MISSING'`` for touches without a deal."""
    return clean_table(spark, data_dir, "marketing_touches")


def ingest_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ad spend: rows with all three measures readable."""
    return clean_table(spark, data_dir, "ad_spend")


def rejected_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input row that cleaning drops, with the failing columns and raw text."""
    parts = [rejected_rows(raw_table(spark, data_dir, t), t) for t in REQUIRED_NUMBERS]
    return reduce(DataFrame.unionByName, parts)


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and non-null count per column of each export, raw and clean."""
    parts = [profile_raw_and_clean(raw_table(spark, data_dir, t), t) for t in CLEANERS]
    return reduce(DataFrame.unionByName, parts)


def write_clean_tables(
    spark: SparkSession, data_dir: str, out_dir: str, fmt: str | None = None
) -> dict[str, str]:
    """Write the four cleaned tables and the quarantine of rejected rows as parquet.

    ``fmt`` is the format of the exports (``parquet`` or ``csv``; found in the
    folder when not given). Returns
    table name -> written location. Each table is written to a new location
    under ``out_dir``; nothing existing is replaced.
    """
    written = {}
    for table in CLEANERS:
        path = f"{out_dir.rstrip('/')}/{table}"
        clean_table(spark, data_dir, table, fmt).write.mode("errorifexists").parquet(path)
        written[table] = path
    path = f"{out_dir.rstrip('/')}/rejected_input_rows"
    rejected = [rejected_rows(raw_table(spark, data_dir, t, fmt), t) for t in REQUIRED_NUMBERS]
    reduce(DataFrame.unionByName, rejected).write.mode("errorifexists").parquet(path)
    written["rejected_input_rows"] = path
    return written


def standardize_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned deals with one spelling per stage, rep, product and lead source, written as a table."""
    deals = clean_table(spark, data_dir, "crm_deals")
    work = new_work_dir(spark, "standardize_deals")
    label_spellings(deals).write.parquet(f"{work}/spellings")
    standardize(deals, spark.read.parquet(f"{work}/spellings")).write.parquet(f"{work}/deals")
    return spark.read.schema(deals.schema).parquet(f"{work}/deals")


def scan_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM export as read: every column text, nothing dropped."""
    return raw_table(spark, data_dir, "crm_deals")


def scan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment export as read."""
    return raw_table(spark, data_dir, "finance_payments")


def scan_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing touch export as read."""
    return raw_table(spark, data_dir, "marketing_touches")


def scan_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad platform export as read."""
    return raw_table(spark, data_dir, "ad_spend")
