"""Near-duplicate embeddings through navigable small-world graphs.

Vectors are compared within their label. Equal vectors are first collapsed to one.
Each label is dealt into shards, every shard gets a hierarchical navigable
small-world graph, and every vector searches every shard of its label (each pair of
shards in one direction). Whatever a search finds is followed on through all
neighbours that are close enough, and its cosine is checked in double precision.
Audits compare some searches with all vectors of the shard, and the beam doubles until
each of them finds what it should. Where no beam does, vectors are compared with the
whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import materialize
from revlens.llm.unions import connected_components, unite

#: Vectors of one graph.
SHARD_ROWS = 8192
#: Shards whose vectors search one copy of a graph; more of them get further copies, in tasks of their own.
GUEST_SHARDS = 8
#: Searches that are checked against the whole shard, and the share of its true links that each must find.
AUDITS, RECALL = 64, 0.995
#: Vectors among which an audit looks for some that have links.
CANDIDATES = 1024
#: With a beam this wide, a search takes longer than a comparison with the whole shard.
WIDEST = 256
#: Vectors compared with a whole shard at once.
BLOCK = 256


class SmallWorld:
    """A graph over unit vectors; each level holds about a twelfth of the one below."""

    def __init__(self, vectors: np.ndarray, degree: int = 12, beam: int = 40):
        self.vectors, self.degree = vectors, degree
        self.links: list[dict[int, list[int]]] = []
        self.entry = 0
        levels = (-np.log(np.random.default_rng(5).random(len(vectors))) / np.log(degree)).astype(int)
        for i, top in enumerate(levels.tolist()):
            near = [self.entry]
            for level in range(len(self.links) - 1, -1, -1):
                found = self.search(vectors[i], near, beam if level <= top else 1, level)
                near = [j for _, j in found]
                if level <= top:
                    self._connect(i, found, level)
            while len(self.links) <= top:
                self.links.append({i: []})
                self.entry = i

    def search(self, query: np.ndarray, entries: list[int], beam: int, level: int) -> list[tuple[float, int]]:
        """The ``beam`` nearest vectors that a best-first walk finds, nearest first."""
        links, seen = self.links[level], set(entries)
        best = sorted(zip((self.vectors[entries] @ query).tolist(), entries))
        open_ = [(-s, i) for s, i in reversed(best)]
        while open_:
            far, i = heappop(open_)
            if len(best) >= beam and -far < best[0][0]:
                break
            fresh = [j for j in links[i] if j not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for s, j in zip((self.vectors[fresh] @ query).tolist(), fresh):
                if len(best) < beam:
                    heappush(best, (s, j))
                    heappush(open_, (-s, j))
                elif s > best[0][0]:
                    heappushpop(best, (s, j))
                    heappush(open_, (-s, j))
        return sorted(best, reverse=True)

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours in different directions: none closer to a chosen one than to the vector itself."""
        ids = [j for _, j in found]
        among = self.vectors[ids] @ self.vectors[ids].T
        closest = np.full(len(ids), -np.inf, among.dtype)  # cosine to the nearest chosen one
        chosen: list[int] = []
        rest: list[int] = []
        for k, (s, j) in enumerate(found):
            if len(chosen) < most and closest[k] < s:
                chosen.append(j)
                closest = np.maximum(closest, among[k])
            else:
                rest.append(j)
        return (chosen + rest)[:most]

    def _connect(self, i: int, found: list[tuple[float, int]], level: int) -> None:
        links, most = self.links[level], self.degree * (1 + (level == 0))
        links[i] = self._spread(found, self.degree)
        for j in links[i]:
            links[j].append(i)
            if len(links[j]) > most + self.degree:  # thinned out once in a while, not at every new link
                near = self.vectors[links[j]] @ self.vectors[j]
                links[j] = self._spread(sorted(zip(near.tolist(), links[j]), reverse=True), most)

    def within(self, query: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Vectors with a cosine of ``least`` or more: the beam's, and all that are linked to them."""
        near = [self.entry]
        for level in range(len(self.links) - 1, 0, -1):
            near = [self.search(query, near, 1, level)[0][1]]
        hits = [j for s, j in self.search(query, near, beam, 0) if s >= least]
        seen, edge = set(hits), hits
        while edge:
            fresh = list({k for j in edge for k in self.links[0][j]} - seen)
            if not fresh:
                break
            seen.update(fresh)
            edge = [fresh[k] for k in np.flatnonzero(self.vectors[fresh] @ query >= least)]
            hits += edge
        return np.array(hits, np.int64)


class Shard:
    """The vectors of one graph, with a beam that its audits have passed."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, least: float):
        self.ids, self.copies, self.least, self.beam = ids, copies, least, 16
        self.exact = _unit(vectors)
        self.graph = SmallWorld(self.exact.astype(np.float32))
        self.audit(self.exact, 1)

    def audit(self, exact: np.ndarray, trivial: int = 0) -> None:
        """Widen the beam until every audited vector finds its links.

        Vectors with more than ``trivial`` links are audited first: a member's link to itself proves little.
        """
        some = exact[_spaced(len(exact), CANDIDATES)]
        true = self._compared(some)
        linked = [k for k, t in enumerate(true) if len(t) > trivial] or [k for k, t in enumerate(true) if len(t)]
        audited = [(some[linked[k]].astype(np.float32), true[linked[k]]) for k in _spaced(len(linked), AUDITS)]
        while self._searches() and not all(len(np.intersect1d(t, self._walk(q))) >= RECALL * len(t) for q, t in audited):
            self.beam *= 2

    def _searches(self) -> bool:
        """Whether the graph is searched; otherwise vectors are compared with the whole shard."""
        return self.beam < min(len(self.ids), WIDEST)

    def _walk(self, query: np.ndarray) -> np.ndarray:
        return self.graph.within(query, self.least - 1e-5, self.beam)

    def _compared(self, exact: np.ndarray) -> list[np.ndarray]:
        """For each vector, all members that are close enough, or short of it by a rounding error."""
        return [np.flatnonzero(row) for at in range(0, len(exact), BLOCK) for row in exact[at : at + BLOCK] @ self.exact.T >= self.least - 1e-12]

    def links(self, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, member) pairs of unit vectors whose cosine in double precision reaches the limit."""
        hits = [self._walk(q) for q in exact.astype(np.float32)] if self._searches() else self._compared(exact)
        query, member = np.repeat(np.arange(len(hits)), [len(h) for h in hits]), np.concatenate(hits)
        keep = np.zeros(len(query), bool)
        for at in range(0, len(query), 1 << 16):
            part = slice(at, at + (1 << 16))
            keep[part] = np.einsum("ij,ij->i", exact[query[part]], self.exact[member[part]]) >= self.least
        return query[keep], member[keep]


def _spaced(n: int, most: int) -> np.ndarray:
    """At most ``most`` positions, evenly spread over ``n``."""
    return np.unique(np.linspace(0, n - 1, min(n, most)).astype(int))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _report(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Link counts of both ends (rows without ``b``) and a spanning forest of the links."""
    sets = np.arange(len(ids))
    unite(sets, a, b)
    joined = np.flatnonzero(sets != np.arange(len(sets)))
    n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    counted = np.flatnonzero(n)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((ids[joined], ids[counted]))),
         pa.array([*ids[sets[joined]].tolist(), *[None] * len(counted)], pa.int64()),
         pa.array(np.concatenate((np.zeros(len(joined)), n[counted])).astype(np.int64))],
        ["a", "b", "n"],
    )


def linked_embeddings(rows: DataFrame, least: float = 0.98, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``rows`` needs ``vec_id`` (unique; rows without one are left out), ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored. Vectors that are null, empty, zero or hold a null,
    NaN or infinite component link with nothing, and neither do those without a label or of
    another length. Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept``.
    """
    rows = rows.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where("vec_id is not null")
    usable = "label is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    valid = rows.where(usable)
    key = ["label", F.size("embedding").alias("dims")]
    owners = materialize(
        valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("owner"), F.count("*").alias("copies")), "embeddings"
    )
    # Read back as a table of its own, it lets Spark split the join of a label that very many vectors have.
    shards = materialize(owners.groupBy(*key).agg(F.ceil(F.count("*") / shard_rows).alias("shards")), "embeddings")
    dealt = owners.select(*key, "embedding", "owner", "copies").join(shards, ["label", "dims"])
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("owner"), "shards"))
    # A vector is a guest in every shard before its own, and a member in each copy of its own shard's graph.
    guest = "transform(filter(sequence(0L, own), s -> s < own), s -> struct(s as shard, own div {0} as copy, true as guest))"
    member = "transform(sequence(own div {0}, (shards - 1) div {0}), c -> struct(own as shard, c as copy, false as guest))"
    asked = dealt.withColumn("at", F.explode(F.expr(f"concat({guest}, {member})".format(GUEST_SHARDS))))
    asked = asked.select(F.xxhash64("label", "dims").alias("space"), "at.shard", "at.copy", "at.guest", "owner", "copies", "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come shard by shard, its own vectors before those of other shards."""
        at, members, shard = None, [], None
        for here, guest, ids, copies, vectors in _stretches(batches):
            if here != at or guest:
                if members:
                    shard = Shard(*map(np.concatenate, zip(*members)), least)
                    if at[2] == at[1] // GUEST_SHARDS:  # the first copy also links the members
                        query, member = shard.links(shard.exact)
                        # A pair that either end found counts for both.
                        pairs = np.unique(np.minimum(query, member) * len(shard.ids) + np.maximum(query, member))
                        a, b = np.divmod(pairs, len(shard.ids))
                        yield _report(shard.ids, shard.copies, a[a != b], b[a != b])
                    members = []
                if here != at:
                    shard = None
            if here is None:
                break
            at = here
            if not guest:
                members.append((ids, copies, vectors))
            elif shard is not None:
                guests = _unit(vectors)
                shard.audit(guests)
                query, member = shard.links(guests)
                both = np.concatenate((shard.ids, ids)), np.concatenate((shard.copies, copies))
                yield _report(*both, member, query + len(shard.ids))

    found = materialize(
        asked.repartition("space", "shard", "copy").sortWithinPartitions("space", "shard", "copy", "guest", "owner").mapInArrow(run, "a long, b long, n long"),
        "embeddings",
    )
    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    classes = (
        owners.join(counts, owners["owner"] == counts["a"], "left")
        .join(groups, owners["owner"] == groups["node"], "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "owner").alias("component_id"))
    )
    linked = valid.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(f"not coalesce({usable}, false)").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Neighbouring rows of one graph and role, at most a batch at a time; then an empty end mark."""
    for batch in batches:
        if not batch.num_rows:
            continue
        space, shard, copy, guest, ids, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        changed = np.any([x[1:] != x[:-1] for x in (space, shard, copy, guest)], axis=0)
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            vectors = batch.column(6).slice(low, high - low).flatten().to_numpy().reshape(high - low, -1)
            yield (space[low], shard[low], copy[low]), bool(guest[low]), ids[low:high], copies[low:high], vectors
    yield None, False, None, None, None
