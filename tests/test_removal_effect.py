"""Campaign removal effects against dense matrices built from made-up touch paths."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from revlens.operators import removal_effect
from revlens.operators.removal_effect import campaign_removal_effect

DEALS = "OpportunityID string, Amount double, CloseDate timestamp_ntz, StageName string"
TOUCHES = "AssociatedOpportunityID string, TouchpointDate timestamp_ntz, CampaignSource string, ContactEmail string"


def _made_up(seed, n=60, names="ABCDE", outcomes=("Closed Won", "Closed Lost")):
    rng = random.Random(seed)
    deals = [(f"o{i}", float(rng.randint(1, 99)), dt.datetime(2025, 6, 1), rng.choice(outcomes)) for i in range(n)]
    touches = [
        (f"o{rng.randrange(n + 5)}", dt.datetime(2025, 5, 28) + dt.timedelta(hours=rng.randrange(130)), rng.choice([*names, None]), "x")
        for _ in range(5 * n)
    ]
    return deals, touches


def _by_matrix(deals, touches):
    paths = {d[0]: (d, sorted({(t[1], t[2]) for t in touches if t[0] == d[0] and t[2] and t[1] < dt.datetime(2025, 6, 2)})) for d in deals}
    paths = {i: (d, path) for i, (d, path) in paths.items() if path}
    names = sorted({c for _, path in paths.values() for _, c in path})
    state = {None: 0, **{c: i + 1 for i, c in enumerate(names)}}
    steps, wins = np.zeros((len(state), len(state))), np.zeros(len(state))
    total = Counter()
    for d, path in paths.values():
        walk = [0, *(state[c] for _, c in path)]
        for a, b in zip(walk, walk[1:]):
            steps[a, b] += 1
            total[a] += 1
        total[walk[-1]] += 1
        wins[walk[-1]] += d[3] == "Closed Won"
    n = np.array([total[i] for i in range(len(state))], float)
    steps, wins = steps / n[:, None], wins / n

    def probability(without=None):
        chain = steps.copy()
        if without is not None:
            chain[:, without] = 0
        return np.linalg.solve(np.eye(len(state)) - chain, wins)[0]

    effect = {c: 1 - probability(state[c]) / probability() if probability() else 0.0 for c in names}
    revenue = sum(d[1] for d, _ in paths.values() if d[3] == "Closed Won")
    return {c: (e, revenue * e / sum(effect.values()) if revenue else 0.0) for c, e in effect.items()}


@pytest.mark.parametrize("seed, blocks", [(1, 32), (2, 1), (3, 3)])
def test_effects_equal_the_matrix_solution(spark, seed, blocks):
    deals, touches = _made_up(seed)
    expected = _by_matrix(deals, touches)
    frame = spark.createDataFrame(touches + touches[:20], TOUCHES).repartition(3)  # repeated touches change nothing
    got = campaign_removal_effect(frame, spark.createDataFrame(deals, DEALS), blocks).collect()
    assert {r.CampaignName: (r.RemovalEffect, r.CreditedRevenue) for r in got} == {c: pytest.approx(e, abs=1e-9) for c, e in expected.items()}


def test_without_wins_nothing_is_credited(spark):
    deals, touches = _made_up(4, outcomes=("Closed Lost",))
    got = campaign_removal_effect(spark.createDataFrame(touches, TOUCHES), spark.createDataFrame(deals, DEALS)).collect()
    assert len(got) == 5 and {(r.RemovalEffect, r.CreditedRevenue) for r in got} == {(0.0, 0.0)}


@pytest.mark.parametrize("hubs", [1024, 4, 1])
def test_walks_beside_the_hubs_equal_the_matrix_solution(monkeypatch, hubs):
    # A made-up chain: few campaigns take most steps, many others a few each.
    monkeypatch.setattr(removal_effect, "HUBS", hubs)
    rng, n = np.random.default_rng(5), 80
    chain = rng.poisson(3 / np.arange(1, n + 2), (n + 1, n + 1)).astype(float)
    chain[0, 1:] += 1
    chain[:, 0] = 0
    np.fill_diagonal(chain, 0)
    ends = 1 + rng.integers(0, 5, n + 1)
    total = chain.sum(axis=1) + ends
    chain, wins = chain / total[:, None], rng.random(n + 1) * ends / total

    def probability(without=None):
        steps = chain.copy()
        if without is not None:
            steps[:, without] = 0
        return np.linalg.solve(np.eye(n + 1) - steps, wins)[0]

    source, target = np.nonzero(chain)
    got = removal_effect.removal_effects(source, target, chain[source, target], wins, np.arange(1, n + 1))
    assert got == pytest.approx([1 - probability(c) / probability() for c in range(1, n + 1)], abs=1e-11)
