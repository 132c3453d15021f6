"""Packing all documents into fixed windows that hold a target mixture of sources.

Every source is a queue of tokens, served in turns by deficit round-robin: after
each turn every source is owed its target share of the tokens just placed, and
the next turn goes to the source that is owed most. What a window could not
serve is carried into the next one, so each window holds every source's target
share to within about a turn, and only the last window is padded. A queue that
runs out leaves its share to the others, in proportion to their targets.

A source is owed its turn j when (j + 1/2) turns' worth of its share have come due,
wherever its tokens lie. A task can therefore work out the deficits carried to any
point, and place its own documents, without waiting for the tasks before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import materialize
from revlens.llm.tokenization import tokenize

_PIECES = "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class RoundRobin:
    """The service order of all queues, given each queue's length in tokens and target share.

    Without targets every queue is owed its share of all tokens, and all end together.
    """

    def __init__(self, lengths: np.ndarray, turn: int, targets: np.ndarray | None = None):
        self.lengths, self.turn = lengths, turn
        self.turns = -(-lengths // turn)
        self.rates = np.maximum(self.turns, 1).astype(float) if targets is None else targets / targets.sum()

    def starts(self, queue: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Tokens that all queues have placed before each of these turns of its ``queue``."""
        due = (turns + 0.5) / self.rates[queue]
        placed = np.zeros(len(turns), np.int64)
        for other, (n, rate) in enumerate(zip(self.turns.tolist(), self.rates.tolist())):
            if not n:
                continue
            served = np.clip(due * rate - 0.5, 0, n).astype(np.int64)
            # The estimate may be a turn off; ties go to the queue listed first.
            for _ in range(2):
                first = (served + 0.5) / rate
                served += (served < n) & ((first < due) | ((first == due) & (other < queue)))
            last = (served - 0.5) / rate
            served -= (served > 0) & ((last > due) | ((last == due) & (other > queue)))
            served = np.where(queue == other, turns, served)
            placed += np.minimum(served * self.turn, self.lengths[other])
        return placed


def pack_mixture(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = 2048, turn: int = 256,
    targets: dict[str | None, float] | None = None,
) -> DataFrame:
    """Place every token of every document in exactly one window.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. A
    document is its ids and ``end_id``; a null text is empty, a null source a queue of
    its own. ``turn`` trades mixture against fragments: a document is cut where its turn
    or the window ends. Sources, one queue each, are expected to number in the thousands
    at most; their lengths are the only table sent to all tasks.

    ``targets`` gives each source's share of every window, as positive numbers of any sum;
    without it the windows hold the corpus's own mixture. No token is left over: once a
    source has run out, the others fill the windows at their targets.

    Returns one row for each piece: ``doc_id``, ``source``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    tokens = tokenize(docs, tokenizer_file, end_id)
    parts = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    ordered = Window.partitionBy("source").orderBy("part")
    offsets = materialize(parts.select("source", "part", (F.sum("n").over(ordered) - F.col("n")).alias("before"), "n"), "packing")
    totals = offsets.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.col("source").asc_nulls_first()).collect()
    queue_of = {r.source: i for i, r in enumerate(totals)}
    if targets is not None and (wrong := [s for s in queue_of if not targets.get(s, 0) > 0]):
        raise ValueError(f"no positive target for sources {wrong[:5]}")
    shares = None if targets is None else np.array([targets[s] for s in queue_of], float)
    order = RoundRobin(np.array([r.n for r in totals], np.int64), turn, shares)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, sources, buffers, starts = (batch.column(i).to_pylist() for i in range(4))
            begin = np.array(starts, np.int64)
            size = np.array([len(b) // 4 for b in buffers], np.int64)
            queue = np.array([queue_of[s] for s in sources], np.int64)
            # Documents are cut where a turn ends ...
            first = begin // turn
            n = (begin + size - 1) // turn - first + 1
            doc = np.repeat(np.arange(len(begin)), n)
            turns = np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(doc))
            low = np.maximum(turns * turn, begin[doc])
            high = np.minimum((turns + 1) * turn, begin[doc] + size[doc])
            at = low - turns * turn + order.starts(queue[doc], turns)
            # ... and where a window ends; neighbouring pieces that stay adjacent are one.
            room = window - at % window
            over = np.flatnonzero(high - low > room)
            doc, low = np.concatenate((doc, doc[over])), np.concatenate((low, low[over] + room[over]))
            at, tail = np.concatenate((at, at[over] + room[over])), high[over]
            high[over] = low[over] + room[over]
            high = np.concatenate((high, tail))
            sort = np.lexsort((low, doc))
            doc, low, high, at = doc[sort], low[sort], high[sort], at[sort]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + high[:-1] - low[:-1]) | (at[1:] % window == 0)
            heads = np.flatnonzero(new)
            high = high[np.append(heads[1:], len(doc)) - 1]
            doc, at = doc[heads], at[heads]
            start, length = low[heads] - begin[doc], high - low[heads]
            crc = [zlib.crc32(memoryview(buffers[d])[4 * s : 4 * (s + k)]) for d, s, k in zip(doc.tolist(), start.tolist(), length.tolist())]
            owner = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64()), pa.array(size[doc]), pa.array(at // window), pa.array(at % window)],
                ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    offsets = offsets.withColumnsRenamed({"source": "queue", "part": "queue_part"})
    placed = tokens.join(offsets, (F.col("part") == F.col("queue_part")) & F.col("source").eqNullSafe(F.col("queue")))
    return placed.select("doc_id", "source", "ids", (F.col("before") + F.col("part_start")).alias("start")).mapInArrow(place, _PIECES)
