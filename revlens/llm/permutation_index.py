"""Nearest vectors by largest inner product, through the order of their nearest pivots.

Some vectors of each shard are its pivots. A vector is represented by the order in which
it sees them, nearest first, and posted in every pivot's file with the pivot's place in
that order. Vectors that see the pivots in nearly the same order are near each other: a
query adds up how far apart each pivot's places are (the footrule distance), and only the
vectors with the smallest sums are compared by their components.

How many that takes depends on the data, so every shard measures it: some queries are also
answered by brute force, and the share of vectors compared doubles until enough of the true
neighbours are found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import materialize

#: Vectors of one shard, and queries that one copy of it answers.
SHARD_ROWS, ASKED_ROWS = 16384, 65536
PIVOTS = 128
#: Queries answered by brute force in each shard, and the share of their neighbours to be found.
AUDITS, RECALL = 64, 0.97
#: Share of a shard's vectors compared at first.
FIRST_SHARE = 1 / 32


class PermutationIndex:
    """The pivot files of one shard; ``vectors`` are in the order of their ids."""

    def __init__(self, vectors: np.ndarray, k: int, pivots: int = PIVOTS):
        self.vectors, self.k = vectors, k
        self.compared = min(len(vectors), max(4 * k, int(len(vectors) * FIRST_SHARE)))
        # With this extra component all vectors are equally long, so that the largest inner product is the smallest angle.
        squares = (vectors * vectors).sum(axis=1)
        self.longest = squares.max()
        self.extra = np.sqrt(np.maximum(self.longest - squares, 0))
        chosen = np.random.default_rng(17).permutation(len(vectors))[:pivots]
        self.pivots, self.pivot_extra = vectors[chosen], self.extra[chosen]
        self.files = np.ascontiguousarray(self._places(vectors, self.extra).T)

    def _places(self, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Place of every pivot in the order in which each vector sees them."""
        near = vectors @ self.pivots.T + extra[:, None] * self.pivot_extra
        return np.argsort(np.argsort(-near, axis=1, kind="stable"), axis=1).astype(np.int16)

    def _best(self, query: np.ndarray, rows: np.ndarray, own: int) -> np.ndarray:
        """The k nearest of these rows, nearest first, equally near ones by id."""
        rows = rows[rows != own]
        score = (self.vectors[rows] * query).sum(axis=1)
        if len(rows) > self.k:
            least = np.partition(score, len(rows) - self.k)[len(rows) - self.k]
            rows, score = rows[score >= least], score[score >= least]
        return rows[np.lexsort((rows, -score))[: self.k]]

    def _candidates(self, places: np.ndarray) -> np.ndarray:
        if self.compared >= len(self.vectors):
            return np.arange(len(self.vectors))
        footrule = np.zeros(len(self.vectors), np.int16)  # at most half the square of PIVOTS
        for file, place in zip(self.files, places):
            footrule += np.abs(file - place)
        # Of equal sums the smaller ids come first, so that copies of a vector are taken in order.
        ranked = footrule.astype(np.int64) * len(footrule) + np.arange(len(footrule))
        return np.sort(np.argpartition(ranked, self.compared)[: self.compared])

    def search(self, queries: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
        """Rows of the nearest vectors to each query but the row ``own`` (-1: none)."""
        places = self._places(queries, np.zeros(len(queries)))
        return [self._best(q, self._candidates(p), o) for q, p, o in zip(queries, places, own.tolist())]

    def audit(self, queries: np.ndarray, own: np.ndarray) -> None:
        """Compare more vectors until these queries find enough of their true neighbours."""
        everything = np.arange(len(self.vectors))
        true = [set(self._best(q, everything, o).tolist()) for q, o in zip(queries, own.tolist())]
        while self.compared < len(self.vectors):
            found = self.search(queries, own)
            if sum(len(t.intersection(f.tolist())) for t, f in zip(true, found)) >= RECALL * sum(map(len, true)):
                return
            self.compared *= 2


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors of ``rows`` with the largest inner product to each query, found by the index.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. A query does not find the row with its own id. Vectors that are null, empty or
    zero, or hold a null, NaN or infinite component, and rows without an id take no part;
    vectors of different lengths are not compared. A repeated row is one vector. Of equal
    vectors only the ``k + 1`` smallest ids can ever be among the ``k`` nearest, so no more
    of them are indexed. An empty table gives an empty result.

    Returns ``query_id``, ``rank`` (from 1; equally near vectors by id), ``vec_id`` and
    ``score``, the inner product in double precision.
    """
    usable = "vec_id is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"

    def vectors(df: DataFrame) -> DataFrame:
        picked = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
        return picked.where(usable).withColumn("dims", F.size("embedding")).dropDuplicates(["vec_id", "embedding"])

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    members = materialize(vectors(rows).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "nearest")
    asked = materialize(vectors(queries), "nearest")
    # Numbers of shards and of their copies, from two counts.
    shards, copies = (max(1, -(-df.count() // size)) for df, size in ((members, shard_rows), (asked, ASKED_ROWS)))

    def dealt(df: DataFrame, own: str, own_of: int, other: str, other_of: int) -> DataFrame:
        """Each row in its own slice of one kind and in all slices of the other."""
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_of - 1)))
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_of)).cast("int").alias(own), everywhere.alias(other))

    cell = ["dims", "shard", "part"]

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        if not members.num_rows or not asked.num_rows:
            return _found([], [], [])
        members, asked = members.sort_by("vec_id"), asked.sort_by("vec_id")
        ids, query_ids = members["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        queries = _matrix(asked["embedding"])
        index = PermutationIndex(_matrix(members["embedding"]), k)
        own = np.searchsorted(ids, query_ids)
        own = np.where(ids[np.minimum(own, len(ids) - 1)] == query_ids, own, -1)
        some = np.linspace(0, len(queries) - 1, min(AUDITS, len(queries))).astype(int)
        index.audit(queries[some], own[some])
        found = index.search(queries, own)
        query = np.repeat(np.arange(len(queries)), [len(f) for f in found])
        row = np.concatenate(found)
        return _found(query_ids[query], ids[row], (index.vectors[row] * queries[query]).sum(axis=1))

    near = (
        dealt(members, "shard", shards, "part", copies).groupBy(*cell)
        .cogroup(dealt(asked, "part", copies, "shard", shards).groupBy(*cell))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _found(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(row, pa.int64()), "score": pa.array(score, pa.float64())})
