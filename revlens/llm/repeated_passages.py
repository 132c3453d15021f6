"""Removing passages of ``length`` bytes or more that occur elsewhere in the corpus.

Equal passages are found from a suffix order of the corpus with its common-prefix
lengths, built column by column: each round puts one more symbol in front of every
document's suffix, so that the new order follows from the last one by a stable
sort on that symbol, and each common prefix grows by one or starts again.

To run this on many machines, the text is first cut so that equal passages meet
and stand in the same column. Every window of ``length`` bytes picks the
smallest-hashed 32-byte gram inside it as its anchor. Equal windows pick equal
grams at equal distances, so only documents that share an anchor can share a
window. Segments around equal anchors are lined up at them and ordered together;
anchors that occur once are left out before any text moves.

A text that repeats itself every few bytes, such as a long rule of dashes, would have
an anchor every few bytes. All its windows are repeats of the first few, which alone
look for partners elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import materialize

GRAM = 32
#: Segments ordered together in one task; an anchor with more of them is cut into slices.
SLICE_ROWS = 32768
#: Longest distance at which a text is taken to repeat itself throughout.
PERIOD = 64
#: Bytes of one document that are hashed at a time.
CHUNK = 4 << 20
_LOW = np.uint64((1 << 23) - 1)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_ANCHORS = "doc_id long, anchor long, first int, last int, at int"


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window start, and anchor position, for runs of windows."""
    parts = []
    for low in range(0, len(text) - length + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - low), low)
        gram = _CODES[data]
        for i in range(GRAM.bit_length() - 1):
            gram = gram[: -(1 << i)] * np.uint64(0x9E3779B97F4A7C15 + 2 * i) + gram[1 << i :]
        gram ^= gram >> np.uint64(29)
        gram *= np.uint64(0xBF58476D1CE4E5B9)
        # The rightmost of equal grams wins: the position, counted down, fills the low bits.
        best = (gram & ~_LOW) | (_LOW - np.arange(len(gram), dtype=np.uint64))
        reach, span = length - GRAM + 1, 1
        while 2 * span <= reach:
            best = np.minimum(best[:-span], best[span:])
            span *= 2
        if span < reach:
            best = np.minimum(best[: span - reach], best[reach - span :])
        at = (_LOW - (best & _LOW)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], len(at)) - 1
        parts.append((gram[at[first]].view(np.int64), first + low, last + low, at[first] + low))
    if not parts:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(p) for p in zip(*parts))


def without_periods(text: bytes, found: tuple[np.ndarray, ...], length: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The anchors without windows that repeat an earlier one ``PERIOD`` bytes or less before, and the spans these repeats cover.

    Texts with few anchors are left as they are: lining them up costs less than the search.
    """
    spans = np.zeros((0, 2), np.int64)
    if len(found[0]) * PERIOD <= len(text):
        return found, spans
    data, repeats = np.frombuffer(text, np.uint8), np.zeros(len(text) + 1, np.int32)
    for period in range(1, min(PERIOD, len(text) - length) + 1):
        breaks = np.flatnonzero(data[period:] != data[:-period])
        bounds = np.concatenate(([-1], breaks, [len(text) - period]))
        at = np.flatnonzero(np.diff(bounds) > length)
        start, stop = bounds[at] + 1, bounds[at + 1] + period
        spans = np.concatenate((spans, np.stack((start, stop), axis=1)))
        np.add.at(repeats, start + period, 1)
        np.add.at(repeats, stop - length + 1, -1)
    # The windows that stay, as stretches that each lie within one anchor's windows.
    kept = np.append(np.cumsum(repeats[:-1])[: len(text) - length + 1] == 0, False)
    anchor = np.repeat(np.arange(len(found[0])), found[2] - found[1] + 1)
    new = kept[:-1] & (np.append(True, ~kept[:-2]) | np.append(True, anchor[1:] != anchor[:-1]))
    first = np.flatnonzero(new)
    ends = kept[:-1] & (~kept[1:] | np.append(anchor[1:] != anchor[:-1], True))
    last, of = np.flatnonzero(ends), anchor[first]
    return (found[0][of], first, last, found[3][of]), spans


class AlignedSuffixes:
    """Suffix order and common prefixes of segments that are lined up at their anchors."""

    def __init__(self, data: list[bytes], lead: np.ndarray, group: np.ndarray, length: int):
        self.length, self.group = length, group
        self.width = 2 * length - GRAM
        self.begin = length - GRAM - lead
        self.end = self.begin + np.fromiter(map(len, data), np.int64, len(data))
        padded = b"".join(bytes(b) + d + bytes(self.width - e) for b, d, e in zip(self.begin.tolist(), data, self.end.tolist()))
        self.columns = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(len(data), self.width).T)

    def rounds(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(column, order, common) from the last column to the first.

        ``common[i]`` is the length of the prefix that suffix ``order[i]`` shares with the
        one before it; segments of different anchors share none.
        """
        order = np.arange(len(self.group))
        common = np.zeros(len(order), np.int64)
        for column in range(self.width - 1, -1, -1):
            real = (self.begin[order] <= column) & (column < self.end[order])
            # Padding is a symbol of its own, before a NUL byte.
            key = self.group[order] * 257 + (self.columns[column][order] + np.int64(1)) * real
            moved = np.argsort(key, kind="stable")
            key, order, real = key[moved], order[moved], real[moved]
            before, here = moved[:-1], moved[1:]
            same = np.flatnonzero((key[1:] == key[:-1]) & real[1:] & real[:-1])
            low, high = before[same] + 1, here[same]
            shared = common[high]
            if len(wide := np.flatnonzero(low < high)):
                # Suffixes that stood between the two now lie elsewhere: the smallest common prefix holds.
                bounds = np.stack((low[wide], high[wide]), axis=1).ravel()
                shared[wide] = np.minimum(shared[wide], np.minimum.reduceat(common, bounds)[::2])
            common = np.zeros(len(order), np.int64)
            common[same + 1] = shared + 1
            yield column, order, common

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """For each segment and possible window start, whether that window occurs twice, and whether it stands for its equals."""
        starts = self.width - self.length + 1
        twice, head = np.zeros((2, starts, len(self.group)), bool)
        for column, order, common in self.rounds():
            if column < starts:
                equal = common >= self.length
                twice[column][order[equal]] = True
                twice[column][order[np.flatnonzero(equal) - 1]] = True
                head[column][order[~equal]] = True
        inside = (np.arange(starts)[:, None] >= self.begin) & (np.arange(starts)[:, None] + self.length <= self.end)
        return (twice & inside).T, (head & inside).T


_FOUND = "doc_id long, start long, stop long, digest binary, twice boolean"


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans among the segments of each anchor; slices of a hot anchor also give one row for each distinct window."""
    held: list[pa.RecordBatch] = []
    size = 0

    def changes(table: pa.Table) -> np.ndarray:
        """Whether each row but the first starts another anchor or slice."""
        anchor, share = table.column(0).to_numpy(), table.column(1).to_numpy()
        return (anchor[1:] != anchor[:-1]) | (share[1:] != share[:-1])

    def flush(table: pa.Table) -> Iterator[pa.RecordBatch]:
        slices, doc, first, lead = (table.column(i).to_numpy() for i in range(2, 6))
        data = table.column(6).to_pylist()
        new = np.append(True, changes(table))
        block = AlignedSuffixes(data, lead.astype(np.int64), np.cumsum(new) - 1, length)
        twice, head = block.repeats()
        edge = np.diff(np.pad(twice, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edge == 1)
        stop = np.nonzero(edge == -1)[1]
        base = first[row] - block.begin[row]
        yield _found(doc[row], base + start, base + stop - 1 + length)
        row, start = np.nonzero(head & (slices > 1)[:, None])
        for at in range(0, len(row), 1 << 16):
            r, c = row[at : at + (1 << 16)], start[at : at + (1 << 16)]
            digests = [xxhash.xxh3_128_digest(data[i][s : s + length]) for i, s in zip(r.tolist(), (c - block.begin[r]).tolist())]
            begin = first[r] - block.begin[r] + c
            yield _found(doc[r], begin, begin + length, digests, twice[r, c])

    for batch in batches:
        if held and size + batch.num_rows > SLICE_ROWS:
            table = pa.Table.from_batches([*held, batch])
            if len(cuts := np.flatnonzero(changes(table))):
                cut = int(cuts[-1]) + 1
                yield from flush(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = table.num_rows - cut
                continue
        held.append(batch)
        size += batch.num_rows
    if size:
        yield from flush(pa.Table.from_batches(held))


def _found(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, digests: list[bytes] | None = None, twice: np.ndarray | None = None) -> pa.RecordBatch:
    nothing = [None] * len(doc)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc), pa.array(start, pa.int64()), pa.array(stop, pa.int64()),
         pa.array(nothing if digests is None else digests, pa.binary()), pa.array(nothing if twice is None else twice, pa.bool_())],
        ["doc_id", "start", "stop", "digest", "twice"],
    )


def _cut(text: bytes, starts: list[int], stops: list[int]) -> tuple[list[dict], bytes]:
    """Maximal removed runs and the bytes that stay."""
    runs: list[dict] = []
    for start, stop in sorted(zip(starts, stops)):
        if runs and start <= runs[-1]["stop"]:
            runs[-1]["stop"] = max(stop, runs[-1]["stop"])
        else:
            runs.append({"start": start, "stop": stop})
    edges = [0, *(e for r in runs for e in (r["start"], r["stop"])), len(text)]
    return runs, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated_passages(docs: DataFrame, length: int = 400, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    ``docs`` needs ``doc_id`` (unique, repeated rows give undefined results; rows without one are left out) and ``text``; other
    columns are ignored.
    Texts are compared as UTF-8 bytes, a null text is empty, and no match crosses from
    one document into the next. Strings are judged on the input, and every occurrence
    goes, the first one and those within one document included. ``length`` must be at
    least 64. Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed runs as
    start and stop) and ``kept`` (the remaining bytes, which may cut a character).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.where("doc_id is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found, spans = without_periods(text.as_py(), anchors(text.as_py(), length), length)
                if len(spans):  # rows without an anchor are spans already known to be repeated
                    first, last = spans.T.astype(np.int32)
                    nothing = pa.nulls(len(spans), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(spans), doc_id)), nothing, pa.array(first), pa.array(last), pa.array(first)],
                        ["doc_id", "anchor", "first", "last", "at"],
                    )
                for at in range(0, len(found[0]), 1 << 16):
                    hashes, first, last, place = (x[at : at + (1 << 16)] for x in found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(hashes), doc_id)), pa.array(hashes), *(pa.array(x.astype(np.int32)) for x in (first, last, place))],
                        ["doc_id", "anchor", "first", "last", "at"],
                    )

    found = materialize(texts.where(F.length("text") >= length).mapInArrow(find, _ANCHORS), "passages")
    # A window can occur twice within one run of windows only if its anchor does, too.
    slices = F.ceil(F.col("n") / slice_rows).cast("int").alias("slices")
    repeated = found.where("anchor is not null").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", slices)
    # Read back as a table of its own, it lets Spark split the join of an anchor that very many texts hold.
    wanted = found.join(materialize(repeated, "passages"), "anchor")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "slices", "first", "last", "at")).alias("runs"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text, runs = text.as_py(), runs.values
                for at in range(0, len(runs), 1 << 14):
                    anchor, slices, first, last, place = (runs.field(i).slice(at, 1 << 14) for i in range(5))
                    data = [text[a : b + length] for a, b in zip(first.to_pylist(), last.to_pylist())]
                    lead = place.to_numpy() - first.to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [anchor, slices, pa.array(np.full(len(data), doc_id)), first, pa.array(lead), pa.array(data, pa.binary())],
                        ["anchor", "slices", "doc_id", "first", "lead", "data"],
                    )

    lined_up = texts.join(wanted, "doc_id").mapInArrow(
        segments, "anchor long, slices int, doc_id long, first int, lead int, data binary"
    )
    share = F.pmod(F.xxhash64("doc_id", "first"), F.col("slices")).cast("int").alias("share")
    spans = (
        lined_up.select("anchor", share, "slices", "doc_id", "first", "lead", "data")
        .repartition("anchor", "share")
        .sortWithinPartitions("anchor", "share")
        .mapInArrow(lambda batches: _compare(batches, length), _FOUND)
    )
    spans = materialize(spans, "passages")
    # Windows of a hot anchor that are single in their slice, but not over all slices.
    distinct = spans.where("digest is not null")
    several = distinct.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    across = distinct.where("not twice").join(several, "digest")
    spans = spans.where("digest is null").select("doc_id", "start", "stop").union(across.select("doc_id", "start", "stop"))
    spans = spans.union(found.where("anchor is null").selectExpr("doc_id", "cast(first as bigint)", "cast(last as bigint)"))
    per_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                runs, rest = _cut(text, [s["start"] for s in spans or ()], [s["stop"] for s in spans or ()])
                sizes.append(len(text))
                removed.append(runs)
                kept.append(rest)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    schema = "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"
    return texts.join(per_doc, "doc_id", "left").mapInArrow(cut, schema)
