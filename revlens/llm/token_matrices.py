"""Packed token-id matrices in binary form, by best-fit decreasing.

Documents longer than a row are split without loss into full rows and a rest.
The pieces of a shard are placed longest first, each into the row with the least
room that still holds it. A segment tree over the possible amounts of room finds
that row in log2(width) steps, however many rows are open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from revlens.llm.tokenization import tokenize

#: Tokens a task packs together; more lets short pieces fill more gaps and takes more memory.
SHARD_TOKENS = 8 << 20


class RoomTree:
    """Open rows by their room, 0 to ``width``, over a segment tree of row counts."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``need``, if any."""
        node = need + self.leaves
        if not self.count[node]:
            # Climb until a subtree to the right holds a row, then descend to its leftmost one.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Rows of piece indices, none longer than ``width`` in total."""
    tree, rows = RoomTree(width), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        if found := tree.take(need):
            room, row = found
        else:
            room, row = width, len(rows)
            rows.append([])
        rows[row].append(piece)
        if room > need:
            tree.add(room - need, row)
    return rows


def _matrix_rows(part: int, first: int, docs: list[tuple[int, np.ndarray]], width: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    pieces = [(d, s, ids[s : s + width]) for d, ids in docs for s in range(0, len(ids), width)]
    rows = best_fit(np.array([len(p[2]) for p in pieces], np.int64), width)
    for at in range(0, len(rows), 1024):
        out: list[tuple] = []
        for k, row in enumerate(rows[at : at + 1024], first + at):
            ids, positions, lengths = np.full(width, pad_id, "<u4"), np.zeros(width, "<u2" if width <= 1 << 16 else "<u4"), [0]
            for i in row:
                piece, low = pieces[i][2], lengths[-1]
                ids[low : low + len(piece)] = piece
                positions[low : low + len(piece)] = np.arange(len(piece))
                lengths.append(low + len(piece))
            out.append(((part << 32) + k, [pieces[i][0] for i in row], [pieces[i][1] for i in row], lengths, ids.tobytes(), positions.tobytes()))
        longs = pa.list_(pa.int64())
        kinds = [pa.int64(), longs, longs, pa.list_(pa.int32()), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], _NAMES)


_NAMES = ["row_id", "doc_ids", "starts", "cu_seqlens", "input_ids", "position_ids"]


def packed_matrices(docs: DataFrame, tokenizer_file: str, end_id: int, width: int = 2048, pad_id: int = 0) -> DataFrame:
    """Every document's ids, packed into rows of ``width`` ids.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored and a
    null text is empty. Each row of the result is one matrix row: ``input_ids`` (``width``
    little-endian unsigned 32-bit ids, padded with ``pad_id``), ``position_ids`` (as many
    unsigned 16-bit positions, back to 0 at each segment; 32-bit for widths over 65,536),
    ``cu_seqlens`` (cumulative segment lengths from 0), and for each segment its document
    in ``doc_ids`` and the ids of that document before it in ``starts``. ``row_id`` is
    unique, not gapless. Write the result as a table to feed a training job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, np.frombuffer(ids.as_py(), "<u4")))
                size += len(held[-1][1])
                if size >= SHARD_TOKENS:
                    for out in _matrix_rows(part, first, held, width, pad_id):
                        first += out.num_rows
                        yield out
                    held, size = [], 0
        yield from _matrix_rows(part, first, held, width, pad_id)

    tokens = tokenize(docs, tokenizer_file, end_id)
    schema = "row_id long, doc_ids array<long>, starts array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary"
    return tokens.select("doc_id", "ids").mapInArrow(run, schema)
