"""Report sinks: CSV folders with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv_report(
    df: DataFrame,
    path: str,
    order_by: list[Column | str] | None = None,
) -> int:
    """Write a report as CSV with a header; returns the number of rows written.

    Strings are written untrimmed and doubled quotes escape quotes, so text
    round-trips. With ``order_by`` the part files hold the rows in that order
    when read by name (a range-partitioned sort, so no task gets the whole report).
    The rows are counted in the files: after an ``observe``, Spark can no longer send
    the session's machine learning models to its tasks.
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )
    return read_csv_report(df.sparkSession, path, df.schema).count()


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A report as :func:`write_csv_report` wrote it."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)
