"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint takes, bit by bit, the majority over the hashes
of its word shingles. Two documents are near-duplicates when their fingerprints
differ in at most ``radius`` bits.

Fingerprints are compared inside shards. The 64 bits are cut into ``radius + 2``
blocks; ``radius`` differing bits leave at least two blocks untouched, so two
linked fingerprints agree on some pair of blocks, and one shard is kept for each
pair and its value. No link is lost and no shard sees more than a sliver of the
corpus. Each shard is a BK-tree: a node's children are keyed by their integer
Hamming distance to it, and a search follows only the edges within the radius
of the distance just measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import materialize
from revlens.llm.unions import connected_components, unite

#: A shard with more fingerprints is cut into slices before it is shuffled, and each pair of slices is compared on its own.
SLICE_ROWS = 8192
#: Tree visits held in memory at once.
VISITS = 2_000_000
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    A text shorter than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[k - 1 :].tolist())],
        dtype="<u8",
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed bigint ``bits``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return known.mapInArrow(run, "doc_id long, bits long")


def shard_masks(radius: int) -> list[int]:
    """Bit masks, one for each pair of blocks that two linked fingerprints may agree on."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


class BkForest:
    """One BK-tree for each shard over arrays sorted by shard.

    ``root[i]`` is the first row of i's shard. Rows descend level by level:
    among those that stand at the same node with the same distance to it, the
    first becomes the child for that distance and the others move on to it.
    """

    def __init__(self, bits: np.ndarray, root: np.ndarray):
        self.bits, self.root = bits, root
        keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        rows = np.flatnonzero(root != np.arange(len(root)))
        at = root[rows]
        while len(rows):
            edge = at * 65 + np.bitwise_count(bits[rows] ^ bits[at])
            key, first, same = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(key)
            children.append(rows[first])
            rest = np.ones(len(rows), bool)
            rest[first] = False
            at, rows = rows[first][same[rest]], rows[rest]
        keys, children = np.concatenate(keys), np.concatenate(children)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def search(self, bits: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, row) index pairs within the radius, for queries that start at ``root``."""
        waiting = [(np.arange(len(bits)), root)]
        while waiting:
            query, node = waiting.pop()
            if len(query) > VISITS:
                half = len(query) // 2
                waiting += [(query[half:], node[half:]), (query[:half], node[:half])]
                continue
            far = np.bitwise_count(bits[query] ^ self.bits[node]).astype(np.int64)
            near = far <= radius
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(far - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(far + radius, 64), "right")
            n = high - low
            if total := int(n.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
                waiting.append((np.repeat(query, n), self.children[np.repeat(low, n) + step]))


def _by_group(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Columns of whole groups from batches sorted by their first ``keys`` columns."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        changed = np.zeros(batch.num_rows, bool)
        changed[0] = bool(held) and any(h[-1] != c[0] for h, c in zip(held[-1][:keys], columns))
        for c in columns[:keys]:
            changed[1:] |= c[1:] != c[:-1]
        cut = int(np.flatnonzero(changed)[-1]) if changed.any() else -1
        if cut >= 0:
            held.append([c[:cut] for c in columns])
            yield [np.concatenate(x) for x in zip(*held)]
            held, columns = [], [c[cut:] for c in columns]
        held.append(columns)
    if held:
        yield [np.concatenate(x) for x in zip(*held)]


def _starts(*keys: np.ndarray) -> np.ndarray:
    """For each row of sorted arrays, the index of the first row of its group."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _links(bits: np.ndarray, owner: np.ndarray, root: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside each shard, as pairs of owners."""
    sets = np.arange(len(bits))
    for a, b in BkForest(bits, root).search(bits, root, radius):
        unite(sets, a, b)
    linked = np.flatnonzero(sets != np.arange(len(sets)))
    return owner[linked], owner[sets[linked]]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. Rows without a
    doc_id are left out, repeated rows are returned as often. An empty table gives an
    empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash")
    owners = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("owner")), "simhash")
    signed = [m - (1 << 64) if m >> 63 else m for m in shard_masks(radius)]
    shards = owners.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m).cast("long")).alias("value")) for i, m in enumerate(signed)])).alias("s"),
        "bits",
        "owner",
    ).select("s.mask", "s.value", "bits", "owner")
    slices = F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices")
    # Read back as a table of its own, it lets Spark split the join of a shard that very many fingerprints fall into.
    crowded = materialize(shards.groupBy("mask", "value").agg(slices).where("slices > 1"), "simhash")
    sliced = shards.join(crowded, ["mask", "value"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("owner"), "slices").cast("int").alias("own")
    cells = sliced.select("*", own, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")).select(
        "mask", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "owner", "bits"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *cell, owner, bits in _by_group(batches, 4):
            links = _links(bits.view(np.uint64), owner, _starts(*cell), radius)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["a", "b"])

    cell = ["mask", "value", "low", "high"]
    links = cells.repartition(*cell).sortWithinPartitions(*cell, "owner").mapInArrow(compare, "a long, b long")
    groups = connected_components(links)
    classes = owners.join(groups, owners.owner == groups.node, "left").select(
        "bits", F.coalesce("component_id", "owner").alias("component_id")
    )
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
