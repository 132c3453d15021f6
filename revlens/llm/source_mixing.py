"""Mixing sources to target weights by repeating whole documents.

Sizes are summed per source, targets follow from the weights, and their ratio is
the source's repetition rate. A document enters the mix floor(rate) times, plus
once more when a hash of its id, a Bernoulli draw that reruns repeat, falls
below the fraction.

A few very long documents could carry one draw far from its target. So every
source is drawn under ``SEEDS`` hash seeds in the same aggregation, and the seed
whose total lies nearest to the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import materialize

SEEDS = 32
WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target size for each row of (source, source_size).

    Weights repeat over the sources in code-point order, null last. The targets
    share ``share`` times the total by weight and stop at ``most`` times their
    source's size; what is cut off goes to the other sources, again by weight.

    Sources fill up in the order of limit to weight. The level at which source k
    would fill is compared with what is left for it and all later ones, so one
    pass in that order finds who is full. The table has one row for each source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("turn", (F.row_number().over(named) - 1) % len(weights))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1)
    listed = listed.select("source", "source_size", weight.alias("w"), (F.col("source_size") * float(most)).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    left = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = listed.withColumn("level", F.greatest(left, F.lit(0.0)) / F.sum("w").over(after))
    level = level.withColumn("full", F.col("level") * F.col("w") >= F.col("cap"))
    open_level = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("w"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("cap")).otherwise(open_level * F.col("w"))
    return level.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, seed: Column | int) -> Column:
    """floor(rate), plus one if the document's hash under ``seed`` falls below the fraction."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.pmod(F.xxhash64("doc_id", seed.cast("int")), F.lit(1 << 52)) / float(1 << 52)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often each document enters a mix whose sources meet their target sizes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    A size is the number of words, 0 for a null text; a null source is a source of
    its own. Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    (the source's), ``copies`` and ``taken`` (copies x size). Documents of a source
    without words are taken 0 times. Repeated rows are drawn alike.
    """
    sized = materialize(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "source_mixing",
    )
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(source_targets(sums, weights, share, most).withColumn("rate", rate), "source_mixing")
    same = sized["source"].eqNullSafe(targets["source"])
    rated = sized.join(targets, same).drop(targets["source"])
    trials = rated.groupBy("source").agg(
        F.first("target").alias("target"), *[F.sum(F.col("size") * _copies(F.col("rate"), s)).alias(f"t{s}") for s in range(SEEDS)]
    )
    miss = F.array(*[F.struct(F.abs(F.col(f"t{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    seeds = trials.select("source", F.array_min(miss)["seed"].alias("seed"))
    rules = materialize(targets.join(seeds, targets["source"].eqNullSafe(seeds["source"])).drop(seeds["source"]), "source_mixing")
    drawn = sized.join(rules, sized["source"].eqNullSafe(rules["source"])).drop(rules["source"])
    drawn = drawn.withColumn("copies", _copies(F.col("rate"), F.col("seed")))
    return drawn.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
