"""Customer names that probably mean the same customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_core(name: Column | str) -> Column:
    """The name in lower case, letters and digits only."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def similar_cores(cores: DataFrame) -> DataFrame:
    """Pairs ``A < B`` of the distinct texts in column ``Core`` that are one edit apart.

    An edit inserts, deletes or replaces one character or swaps two neighbours. Two such
    texts become equal when the right character is left out of one or both, so every text
    is looked up under itself and under each of its shortenings. Only texts that agree in
    all other characters meet there, however common the names' words are.
    """
    def left_out(i: Column) -> Column:
        return F.concat(F.substring("Core", F.lit(1), i - 1), F.substring("Core", i + 1, F.length("Core")))

    def entry(i: Column) -> Column:
        return F.struct(F.xxhash64(left_out(i)).alias("Key"), i.alias("At"))

    # A text has an entry for each character, so entries name it by its 64-bit hash and texts are fetched for the
    # few that meet. (A pair with equal hashes would be missed: one chance in 2^64.) Both sides of the join are the
    # same rows and shuffled once, as long as no condition below filters one side alone.
    texts = cores.select("Core", F.xxhash64("Core").alias("Id"))
    whole = F.array(F.struct(F.col("Id").alias("Key"), F.lit(0).alias("At")))
    shortened = F.transform(F.sequence(F.lit(1), F.length("Core")), entry)
    keyed = texts.select("Id", F.explode(F.concat(whole, shortened)).alias("e")).select("Id", "e.*")
    a, b = (keyed.toDF(f"{side}Id", "Key", f"{side}At") for side in "AB")
    met = a.join(b, "Key").filter("AId < BId AND (AAt = 0 OR BAt = 0 OR BAt - AAt IN (0, 1))")
    for side in "AB":
        met = met.join(texts.toDF(side, f"{side}Id"), f"{side}Id")
    # The key is a hash, so each kind of edit is checked on the texts themselves. Each pair is found once:
    # a repeated letter can be left out at several places, of which the first counts.
    replaced = "AAt = BAt AND length(A) = length(B) AND levenshtein(A, B, 1) = 1"
    swapped = (
        "BAt = AAt + 1 AND length(A) = length(B) AND "
        "B = concat(substring(A, 1, AAt - 1), substring(A, AAt + 1, 1), substring(A, AAt, 1), substring(A, AAt + 2))"
    )
    one_more = (
        "{x}At = 0 AND {y}At > 0 AND levenshtein(A, B, 1) = 1 AND "
        "({y}At = 1 OR substring({y}, {y}At - 1, 1) <> substring({y}, {y}At, 1))"
    )
    kinds = [replaced, swapped, one_more.format(x="A", y="B"), one_more.format(x="B", y="A")]
    return met.filter(" OR ".join(f"({k})" for k in kinds)).select(F.least("A", "B").alias("A"), F.greatest("A", "B").alias("B"))


def account_name_duplicates(deals: DataFrame) -> DataFrame:
    """Pairs of account names whose cores (:func:`name_core`) are equal or one edit apart.

    Names without a letter or digit are left out. ``DealsA`` and ``DealsB`` count the
    opportunities under each name. Every pair is returned once, the smaller name first.
    """
    names = (
        deals.filter("AccountName IS NOT NULL").select("AccountName", "OpportunityID").distinct()
        .groupBy("AccountName").agg(F.count("OpportunityID").alias("Deals"))
        .withColumn("Core", name_core("AccountName")).filter("Core <> ''")
    )
    a, b = (names.toDF(f"Name{s}", f"Deals{s}", s) for s in "AB")
    same = a.join(b, F.col("A") == F.col("B")).filter("NameA < NameB").select("NameA", "NameB", F.lit(True).alias("SameCore"), "DealsA", "DealsB")
    near = similar_cores(names.select("Core").distinct()).join(a, "A").join(b, "B")
    swap = F.col("NameA") > F.col("NameB")

    def ordered(first: str, second: str) -> Column:
        return F.when(swap, F.col(second)).otherwise(F.col(first))

    near = near.select(
        ordered("NameA", "NameB").alias("NameA"), ordered("NameB", "NameA").alias("NameB"), F.lit(False).alias("SameCore"),
        ordered("DealsA", "DealsB").alias("DealsA"), ordered("DealsB", "DealsA").alias("DealsB"),
    )
    return same.unionByName(near)
