"""A keyed table kept current by appending each micro-batch's changed rows.

Every batch writes its rows into a new folder ``batch=<id>/attempt=<uuid>``.
Spark writes ``_SUCCESS`` only after the whole write committed, so a reader
takes only committed attempts. A batch replayed after a failure produces the
same rows again, in another attempt folder; since readers keep the newest
row per key, a replay never counts twice and nothing has to be deleted.

Compaction writes the current rows as a base snapshot ``base=<id>/...``;
readers then start from the newest committed base and only read the batches
after it, so reading stays proportional to the table, not its history.
Superseded folders are left for the storage's retention rules.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"
_ID = re.compile(r"^(batch|base)=(\d+)$")


def _attempt_path(table_dir: str, kind: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{kind}={batch_id:012d}/attempt={uuid.uuid4().hex}"


def append_changes(df: DataFrame, table_dir: str, batch_id: int, kind: str = "batch", partition_by: tuple[str, ...] = ()) -> str:
    """Write one batch of changed rows, or a ``base`` snapshot; returns the attempt folder."""
    path = _attempt_path(table_dir, kind, batch_id)
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.partitionBy(*partition_by).parquet(path)
    return path


def committed_folders(spark: SparkSession, table_dir: str, kind: str) -> dict[int, str]:
    """Batch or base id -> one committed attempt folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{kind}=*/attempt=*/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    found: dict[int, str] = {}
    for status in statuses:
        attempt = status.getPath().getParent()
        match = _ID.match(attempt.getParent().getName())
        if match:
            ident = int(match.group(2))
            path = str(attempt.toString())
            found[ident] = min(found.get(ident, path), path)
    return found


def committed_attempts(spark: SparkSession, table_dir: str, before: int | None = None) -> list[str]:
    """Folders to read for the current rows: the newest base and one committed attempt
    at every batch after it. With ``before``, as they were before that batch."""
    bases, batches = (
        {i: path for i, path in committed_folders(spark, table_dir, kind).items() if before is None or i < before}
        for kind in ("base", "batch")
    )
    newest = max(bases, default=-1)
    return [bases[i] for i in bases if i == newest] + [batches[i] for i in sorted(batches) if i > newest]


def committed_rows(
    spark: SparkSession, table_dir: str, schema: str, before: int | None = None, partitioned: bool = False
) -> DataFrame:
    """All rows in :func:`committed_attempts`, with the batch that wrote each.

    ``schema`` is the DDL of the rows as written (without the batch column). A
    ``partitioned`` table must have no column named base, batch or attempt.
    """
    paths = committed_attempts(spark, table_dir, before)
    full_schema = f"{schema}, {BATCH_COLUMN} bigint"
    if not paths:
        return spark.createDataFrame([], full_schema)
    reader = spark.read.schema(full_schema)
    if not partitioned:
        return reader.parquet(*paths)
    # Spark reads the names of all folders below basePath as columns, which must be alike in one read.
    reader = reader.option("basePath", table_dir)
    bases = [p for p in paths if "base=" in p.split("/")[-2]]
    reads = [reader.parquet(*some) for some in (bases, [p for p in paths if p not in bases]) if some]
    return reduce(DataFrame.unionByName, [r.drop("base", "batch", "attempt") for r in reads])


def current_rows(
    spark: SparkSession, table_dir: str, keys: list[str], schema: str, before: int | None = None
) -> DataFrame:
    """The newest committed row of every key.

    The choice is a ``max_by`` aggregate, combined map-side per key.
    """
    changes = committed_rows(spark, table_dir, schema, before)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return changes.groupBy(*keys).agg(newest.alias("_v")).select(
        *keys, *[F.col("_v")[c].alias(c) for c in values]
    )


def compact(
    spark: SparkSession, table_dir: str, keys: list[str], schema: str, batch_id: int
) -> str:
    """Write the current rows as the base snapshot of ``batch_id``; returns its folder."""
    return append_changes(current_rows(spark, table_dir, keys, schema), table_dir, batch_id, "base")


def due(batch_id: int, compact_every: int) -> bool:
    """Whether a table is compacted after this batch."""
    return bool(compact_every) and batch_id > 0 and batch_id % compact_every == 0


def append_and_compact(
    spark: SparkSession, df: DataFrame, table_dir: str, batch_id: int,
    keys: list[str], schema: str, compact_every: int,
) -> None:
    """Append a batch and, every ``compact_every`` batches, compact the table."""
    append_changes(df, table_dir, batch_id)
    if due(batch_id, compact_every):
        compact(spark, table_dir, keys, schema, batch_id)
