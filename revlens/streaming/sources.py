"""Streaming reads of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.exports import EXPORT_SCHEMAS


def landing_glob(data_dir: str, table: str, fmt: str = "parquet") -> str:
    """A glob naming exactly one export (file or folder) of a data folder.

    A streaming file source needs a folder or a glob; the braces make the
    exact export name a glob that matches only itself.
    """
    return f"{data_dir.rstrip('/')}/{table}.{{{fmt}}}"


def stream_export(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Export files under ``path`` (a folder or glob) as a stream, with the declared text schema.

    A CSV file whose header does not name the declared columns in their order fails
    the stream. New files are picked up as they land; ``max_files_per_trigger`` bounds
    the size of each micro-batch.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", False).option("escape", '"').csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported export format {fmt!r}")
