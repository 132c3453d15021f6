"""Token totals by source, language and tokenizer version, kept current by deltas.

Totals are sums, so a change never recounts the corpus: an inserted document adds
its tokens, a deleted one subtracts them, and a revised count does both. Every
batch of changes is rolled up and committed under its id. A batch that is sent
again finds its commit and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tokenization import byte_bpe, readable
from revlens.streaming.changelog import append_changes, committed_folders

KEYS = ["source", "lang", "tokenizer"]
_COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, tokenizer: str) -> DataFrame:
    """Tokens of each whole document (0 for a null text) under the named tokenizer version."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_file)
        for batch in batches:
            n = np.fromiter((len(encoder.encode(readable(t.as_py()))) for t in batch.column(3).cast(pa.binary())), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([tokenizer] * batch.num_rows, pa.string()), pa.array(n)],
                ["doc_id", "source", "lang", "tokenizer", "tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(run, _COUNTS)


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that turn the counts ``before`` into those ``after``.

    Both have the columns of :func:`count_tokens`. Rows only in ``before`` are deletes,
    rows only in ``after`` are inserts, and a document in both is revised.
    """
    sides = [d.select("*", F.lit(s).alias("sign")) for d, s in ((before, -1), (after, 1)) if d is not None]
    return sides[0] if len(sides) == 1 else sides[0].union(sides[1])


class TokenTotals:
    """Committed deltas of one totals table, in the folder ``path``.

    Every attempt at a batch writes a folder of its own. Spark's commit marker makes it
    visible, so a batch that failed half way counts for nothing and can be sent again, and
    of two committed attempts at one batch only one counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch_id: int, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False if the batch was committed before."""
        if batch_id in committed_folders(self.spark, self.path, "batch"):
            return False
        deltas = changes.groupBy(*KEYS).agg(
            F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
        )
        append_changes(deltas.where("documents != 0 or tokens != 0"), self.path, batch_id)
        return True

    def totals(self) -> DataFrame:
        """Current documents and tokens by source, language and tokenizer version."""
        batches = committed_folders(self.spark, self.path, "batch").values()
        deltas = self.spark.read.schema(_DELTAS).parquet(*batches) if batches else self.spark.createDataFrame([], _DELTAS)
        sums = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")
