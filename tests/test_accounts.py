"""Similar account names against all pairs of made-up names."""

from __future__ import annotations

import random
import re

from revlens.operators.accounts import account_name_duplicates, similar_cores


def _one_edit(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_pairs_equal_all_pairs(spark):
    rng = random.Random(6)
    names = {"".join(rng.choices("aabBß𝒜 .", k=rng.randint(1, 6))) for _ in range(250)} | {"...", "", "Ab" * 300, "aB" * 299 + "a"}
    deals = [(n, f"o{i % 7}") for i, n in enumerate([*sorted(names), *sorted(names)[:40]])] + [(None, "o1")]
    cores = {n: "".join(c for c in n.lower() if c.isalpha()) for n in names}
    opportunities = {n: len({o for m, o in deals if m == n}) for n in names}
    expected = {
        (a, b, cores[a] == cores[b], opportunities[a], opportunities[b])
        for a in names for b in names
        if a.encode() < b.encode() and cores[a] and cores[b] and (cores[a] == cores[b] or _one_edit(cores[a], cores[b]))
    }
    got = [tuple(r) for r in account_name_duplicates(spark.createDataFrame(deals, "AccountName string, OpportunityID string")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_similar_texts_with_nulls_and_repeated_letters(spark):
    texts = [(t,) for t in (None, "aab", "aaab", "aba", "ab", "ba", "zz", "x")]
    got = sorted(tuple(r) for r in similar_cores(spark.createDataFrame(texts, "Core string")).collect())
    assert got == [("aaab", "aab"), ("aab", "ab"), ("aab", "aba"), ("ab", "aba"), ("ab", "ba"), ("aba", "ba")]


def test_shortened_texts_are_shuffled_once_and_without_their_text(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        cores = spark.range(9).selectExpr("CAST(id AS STRING) AS Core")
        plan = similar_cores(cores)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("Generate explode") == 1
    assert re.search(r"ReusedExchange \[BId#\d+L, Key#\d+L, BAt#\d+\]", plan)
