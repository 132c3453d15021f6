"""Union-find over numpy arrays, and connected components over link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import materialize


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` for all i, in place.

    ``root`` starts as ``arange(n)``; afterwards ``root[x]`` is the smallest
    member of x's set. Each pass hooks the larger root of every remaining pair
    under the smaller one, then flattens the trees.
    """
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b = ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node``, ``component_id`` (smallest node).

    ``links`` has two non-null bigint columns ``a`` and ``b``; nodes without a
    link are not returned. Alternates the large-star and small-star steps: a
    node's neighbours are re-linked to the smallest one until every component
    is a star. Each step is an aggregation and a join, so a node with very many
    links is combined before the shuffle and its join can be split. The table
    of each pass is written to shared storage.
    """
    current = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct(),
        "components",
    )
    state = _fingerprint(current)
    while True:
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.distinct(), "components")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = materialize(small.union(low).distinct(), "components")
        before, state = state, _fingerprint(current)
        if state == before:
            break
    roots = current.select("b").distinct()
    return current.toDF("node", "component_id").union(roots.select("b", "b"))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of a link table."""
    hashed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())
