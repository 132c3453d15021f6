"""Token ids of whole documents, computed once and kept in shared storage."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.tables import materialize

#: The usual split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Encoder for a byte-level BPE vocabulary file of the ``tokenizers`` library.

    Ids are those of that library without added special tokens, and a special
    token's name inside a text is ordinary text. The vocabulary is loaded as
    merge ranks into ``tiktoken``, which is about nine times faster on one
    core. The few texts that overflow its regular expression stack (very long
    runs of white space) go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Printable Latin-1 bytes stand for themselves, the others for 256, 257, ...
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.path = path

    def encode(self, text: str) -> np.ndarray:
        try:
            return np.asarray(self.fast.encode_to_numpy(text, disallowed_special=()), np.uint32)
        except ValueError:  # the pattern's stack is full
            pass
        slow = Tokenizer.from_file(self.path)
        slow.encode_special_tokens = True
        return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each worker process and vocabulary file."""
    return ByteBpe(path)


def readable(text: bytes | None) -> str:
    """The text to encode: null is empty, and what is no valid UTF-8 becomes U+FFFD."""
    return (text or b"").decode("utf-8", "replace")


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Ids of every document followed by ``end_id``, written to the shared work folder.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; a null text is empty and so has the
    end id only; bytes that are no valid UTF-8 count as U+FFFD. Repeated rows and rows without
    a doc_id are documents like any other. ``tokenizer_file`` must be readable on every executor. Returns ``doc_id``,
    ``source``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and the document's place
    among those of its source: the writing task ``part`` and the tokens before it there,
    ``part_start``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, sent = byte_bpe(tokenizer_file), TaskContext.get().partitionId(), {}
        end = np.array([end_id], "<u4")
        for batch in batches:
            ids, counts, starts = [], [], []
            for source, text in zip(batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
                found = np.concatenate((encoder.encode(readable(text.as_py())), end)).astype("<u4")
                starts.append(sent.get(source, 0))
                sent[source] = starts[-1] + len(found)
                counts.append(len(found))
                ids.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([part] * len(ids), pa.int64()), pa.array(starts, pa.int64())],
                ["doc_id", "source", "n_tokens", "ids", "part", "part_start"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    schema = "doc_id long, source string, n_tokens long, ids binary, part long, part_start long"
    return materialize(columns.mapInArrow(run, schema), "tokens")
