"""The stored history of all deals, extended export by export.

Every merge writes one folder ``version=<n>-<attempt>`` that holds the deals' open
versions and, apart from them, the versions it closed. A merge reads the newest open
versions only and never rewrites a closed one, so its cost follows the current deals,
not their history. Spark's commit marker makes a merge visible as a whole; one that
failed half way counts for nothing and is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.history import HISTORY_COLUMNS, merge_versions
from revlens.plans.snapshot import committed_versions

_SCHEMA = (
    "OpportunityID string, AccountName string, Amount double, CloseDate timestamp_ntz, OwnerName string, StageName string, "
    "ProductType string, LeadSource string, ValidFrom date, ValidTo date, version string, IsOpen boolean"
)


def _versions(spark: SparkSession, history_dir: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).option("basePath", history_dir).parquet(*folders)


def merge_into_history(spark: SparkSession, exports: DataFrame, history_dir: str) -> int:
    """Merge dated exports (cleaned deals with ``ExportDay``) into the history; returns the new version."""
    found = committed_versions(spark, history_dir)
    newest = max(found, default=0)
    known = _versions(spark, history_dir, [found[newest]] if found else []).filter("IsOpen")
    merged = merge_versions(known, exports).withColumn("IsOpen", F.col("ValidTo").isNull())
    path = f"{history_dir.rstrip('/')}/version={newest + 1:06d}-{uuid.uuid4().hex}"
    merged.write.partitionBy("IsOpen").parquet(path)
    return newest + 1


def deal_versions(spark: SparkSession, history_dir: str) -> DataFrame:
    """Every version of every deal, with the first and last day it was valid (null: still is)."""
    found = committed_versions(spark, history_dir)
    newest = found[max(found)].rsplit("version=", 1)[1] if found else ""
    rows = _versions(spark, history_dir, list(found.values()))
    return rows.filter(~F.col("IsOpen") | (F.col("version") == newest)).select(HISTORY_COLUMNS)
