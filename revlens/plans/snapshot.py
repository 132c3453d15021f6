"""The current-deals table, kept up to date export by export.

Each merge reads the newest committed snapshot version, merges the new CRM
export into it (newest load wins per opportunity) and writes the result as
the next version, ``version=<n>-<attempt>``. Nothing is overwritten or deleted: a
failed merge leaves no committed version and blocks no later one, and readers always take the newest
committed one.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.snapshot import merge_deals
from revlens.plans import tables as T
from revlens.plans.workspace import new_work_dir

_VERSION = re.compile(r"^version=(\d+)-\w+$")


def committed_versions(spark: SparkSession, snapshot_dir: str) -> dict[int, str]:
    """Version number -> folder of every committed ``version=<n>-<attempt>``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{snapshot_dir.rstrip('/')}/version=*/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    found = {}
    for status in statuses:
        folder = status.getPath().getParent()
        match = _VERSION.match(folder.getName())
        if match:
            found[int(match.group(1))] = str(folder.toString())
    return found


def current_deals(spark: SparkSession, snapshot_dir: str) -> DataFrame | None:
    """The newest committed snapshot, or None before the first merge."""
    versions = committed_versions(spark, snapshot_dir)
    return spark.read.parquet(versions[max(versions)]) if versions else None


def merge_export(spark: SparkSession, data_dir: str, snapshot_dir: str) -> DataFrame:
    """Merge the cleaned CRM export of ``data_dir`` into the snapshot; returns
    the new version as written."""
    versions = committed_versions(spark, snapshot_dir)
    version = max(versions) + 1 if versions else 1
    current = spark.read.parquet(versions[max(versions)]) if versions else None
    merged = merge_deals(current, T.deals(spark, data_dir), version)
    path = f"{snapshot_dir.rstrip('/')}/version={version:06d}-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def deals_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM export merged into a new current-deals table under the session's
    checkpoint root: one row per opportunity."""
    return merge_export(spark, data_dir, new_work_dir(spark, "deals_current_snapshot"))
