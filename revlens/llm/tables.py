"""Writing intermediate tables to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.plans.workspace import new_work_dir


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs a re-read and never a different result.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
