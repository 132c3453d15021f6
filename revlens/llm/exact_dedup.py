"""Exact duplicates, combined in three steps that no hot text can overload.

1. Every task collapses the copies it reads to one local winner.
2. Local winners meet in salted groups, so that even a text that fills a third
   of the corpus is spread over many tasks.
3. The few salt winners of each text are combined into the global winner.

Texts are compared by their full content in every step; the digest only decides
where they meet. A text whose digest no other local winner has is unique, so it
stays where it is. Documents follow the chain back through their winner's id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import materialize

#: Bytes of text a task keeps to find local copies; past it, it starts afresh and later steps find the rest.
LOCAL_BYTES = 64 << 20
_LOCAL = "doc_id long, local_id long, n long, digest binary"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _local_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its local winner's id and text digest; the winners' rows also count their copies."""

    def flush(groups: dict[bytes, list[int]]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for text, ids in groups.items():
            *rest, keep = sorted(ids)
            digest = hashlib.sha256(text).digest()
            rows += [(i, keep, None, digest) for i in rest]
            rows.append((keep, keep, len(ids), digest))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "local_id", "n", "digest"])

    groups: dict[bytes, list[int]] = {}
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = (text.as_py() or b"").lower()
            if text in groups:
                groups[text].append(doc_id)
            else:
                groups[text] = [doc_id]
                held += len(text)
        if held > LOCAL_BYTES:
            yield from flush(groups)
            groups, held = {}, 0
    yield from flush(groups)


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row for each document: ``doc_id``, ``keep_id`` (the largest
    doc_id of its group), ``group_size``, ``kept`` and ``text_sha256`` of the
    lower-cased text. Texts are compared as bytes, valid UTF-8 or not. A null text equals an empty one. Rows without a doc_id are
    left out; a row that repeats a document is returned again and counts again.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    local = materialize(texts.mapInArrow(_local_winners, _LOCAL), "exact_dedup")
    # At most one winner of a text comes from each task, or from each LOCAL_BYTES of a long one.
    shared = F.count("*").over(Window.partitionBy("digest")) > 1
    winners = local.where("n is not null").groupBy("digest", "local_id").agg(F.sum("n").alias("n")).withColumn("shared", shared)
    # Read as Latin-1, every byte is one character, so bytes that are no valid UTF-8 stay as they are.
    letters = F.decode(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), "ISO-8859-1")
    lowered = F.encode(F.translate(letters, _UPPER, _UPPER.lower()), "ISO-8859-1")
    met = (
        texts.join(winners.where("shared"), F.col("doc_id") == F.col("local_id"))
        .select("digest", "local_id", "n", lowered.alias("text"))
        .where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
        .withColumn("salt", F.pmod(F.xxhash64("local_id"), F.lit(salts)))
    )
    salted = met.groupBy("digest", "text", "salt").agg(
        F.max("local_id").alias("keep_id"), F.collect_set(F.struct("local_id", "n")).alias("members")
    )
    combined = salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.flatten(F.collect_list("members")).alias("members")
    )
    size = F.aggregate("members", F.lit(0).cast("long"), lambda n, m: n + m["n"])
    chains = combined.select("digest", F.explode("members.local_id").alias("local_id"), "keep_id", size.alias("group_size"))
    alone = winners.where("not shared").select("digest", "local_id", F.col("local_id").alias("keep_id"), F.col("n").alias("group_size"))
    return (
        local.select("doc_id", "local_id", "digest")
        .join(chains.union(alone), ["local_id", "digest"])
        .select(
            "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
        )
    )
