"""Campaign credit by removal effect: how many wins would be lost without each campaign.

The touch paths of won and lost opportunities become a Markov chain over campaigns. Only
the counts of its steps are kept, at most one row for each pair of campaigns, however
many touches there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.money import to_money
from revlens.functions.rules import alias_campaign
from revlens.operators.reconciliation import WON_STAGE

LOST_STAGE = "Closed Lost"
#: Campaigns solved as one dense matrix: all, or of more than these the most visited ones.
HUBS = 1024
#: Products of steps and columns held at a time.
PRODUCTS = 1 << 18
#: Groups in which campaigns are numbered.
PARTS = 1024


def _campaign() -> F.Column:
    """Name of the campaign that a touch is credited to."""
    return F.coalesce(alias_campaign(F.col("CampaignSource")), "CampaignSource")


def campaign_steps(touches: DataFrame, deals: DataFrame) -> DataFrame:
    """How often each campaign directly follows another on the way to a win or a loss.

    Columns ``Source`` (null: the start), ``Target`` (null: the end), ``Won`` (for steps to
    the end), ``Steps`` and ``Revenue``, the won amounts of paths that end so. A path is an
    opportunity's touches with a campaign up to the day of its last close, ordered by time
    and campaign; repeated touches count once. Touches are ordered day by day, and the days
    then joined up, so an opportunity with very many touches is ordered in many tasks.
    """
    won, lost = (F.max(F.col("StageName") == F.lit(s)) for s in (WON_STAGE, LOST_STAGE))
    outcomes = (
        deals.groupBy(F.col("OpportunityID").alias("AssociatedOpportunityID"))
        .agg(
            won.alias("Won"), lost.alias("Lost"), F.to_date(F.max("CloseDate")).alias("Closed"),
            F.sum(F.when(F.col("StageName") == F.lit(WON_STAGE), to_money("Amount"))).alias("Revenue"),
        )
        .filter("Won OR Lost")
    )
    touched = touches.filter("CampaignSource IS NOT NULL AND TouchpointDate IS NOT NULL").select(
        "AssociatedOpportunityID", F.col("TouchpointDate").alias("At"), _campaign().alias("Campaign")
    )
    # Touches of one campaign at one time follow each other without a step to elsewhere, so one row stands for them.
    path = touched.distinct().join(outcomes, "AssociatedOpportunityID").filter(F.to_date("At") <= F.col("Closed"))
    path = path.withColumn("Day", F.to_date("At"))
    opportunity = ["AssociatedOpportunityID", "Won", "Revenue"]
    in_day = Window.partitionBy("AssociatedOpportunityID", "Day").orderBy("At", "Campaign")
    within = path.select(F.lag("Campaign").over(in_day).alias("Source"), F.col("Campaign").alias("Target")).filter("Source IS NOT NULL")
    days = path.groupBy(*opportunity, "Day").agg(
        F.min(F.struct("At", "Campaign"))["Campaign"].alias("First"), F.max(F.struct("At", "Campaign"))["Campaign"].alias("Last")
    )
    by_day = Window.partitionBy("AssociatedOpportunityID").orderBy("Day")
    days = days.withColumns({"Before": F.lag("Last").over(by_day), "Next": F.lead("Day").over(by_day)})
    none = F.lit(None)
    steps = (
        within.select("Source", "Target", none.cast("boolean").alias("Won"), none.cast("decimal(38,8)").alias("Revenue"))
        .unionByName(days.select(F.col("Before").alias("Source"), F.col("First").alias("Target"), none.alias("Won"), none.alias("Revenue")))
        .unionByName(days.filter("Next IS NULL").select(F.col("Last").alias("Source"), none.alias("Target"), "Won", "Revenue"))
    )
    return steps.groupBy("Source", "Target", "Won").agg(F.count("*").alias("Steps"), F.sum("Revenue").alias("Revenue"))


def accumulated(source: np.ndarray, target: np.ndarray, share: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``first``, plus the matrix with ``share`` at (``source``, ``target``) times it, plus that matrix squared times it, and so on."""
    if not len(source):
        return first
    order = np.argsort(source, kind="stable")
    source, target, share = source[order], target[order], share[order, None]
    starts = np.flatnonzero(np.append(True, source[1:] != source[:-1]))
    total, width = first.copy(), max(1, PRODUCTS // len(source))
    for at in range(0, first.shape[1], width):
        term = first[:, at : at + width]
        while term.max(initial=0) > 1e-18:
            ahead = np.zeros_like(term)
            ahead[source[starts]] = np.add.reduceat(term[target] * share, starts)
            total[:, at : at + width] += ahead
            term = ahead
    return total


def _step(chances: np.ndarray, states: int, source: np.ndarray, target: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Chances of each walk, ``states`` places for each, one step on; follows only places with a chance. ``source`` is sorted."""
    taken = np.flatnonzero(chances)
    place = taken % states
    ends = np.searchsorted(source, np.arange(states + 1))
    ways = ends[place + 1] - ends[place]
    edge = np.arange(ways.sum()) + np.repeat(ends[place] - np.cumsum(ways) + ways, ways)
    return np.bincount(np.repeat(taken - place, ways) + target[edge], np.repeat(chances[taken], ways) * share[edge], len(chances))


def expected_returns(source: np.ndarray, target: np.ndarray, share: np.ndarray, states: int, asked: np.ndarray) -> np.ndarray:
    """How often a walk from each state in ``asked`` is there, its start included.

    A way back of 2k steps is k steps from the state that meet k steps towards it, and most
    walks soon leave these states, so few places have to be followed.
    """
    ahead, back = np.argsort(source, kind="stable"), np.argsort(target, kind="stable")
    ahead, back = (source[ahead], target[ahead], share[ahead]), (target[back], source[back], share[back])
    times, width = [np.zeros(0)], max(1, PRODUCTS // max(1, states, len(source)))
    for at in range(0, len(asked), width):
        some = asked[at : at + width]
        shape = len(some), states
        away = home = np.bincount(np.arange(len(some)) * states + some, minlength=len(some) * states).astype(float)
        total, forward = np.ones(len(some)), True
        # No later return is likelier than all walks still here times the likeliest way home.
        while (away.reshape(shape).sum(axis=1) * home.reshape(shape).max(axis=1)).max() > 1e-12:
            if forward:
                away = _step(away, states, *ahead)
            else:
                home = _step(home, states, *back)
            total += np.einsum("ij,ij->i", away.reshape(shape), home.reshape(shape))
            forward = not forward
        times.append(total)
    return np.concatenate(times)


def removal_effects(source: np.ndarray, target: np.ndarray, share: np.ndarray, wins: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Share of the wins from state 0 that is lost when every step to a state is a loss, for each state in ``asked``.

    The steps between states are ``source`` to ``target`` with probability ``share``, none
    from a state to itself; ``wins`` holds each state's probability to win with its next step.

    The wins lost are those of walks that pass the state: the visits expected there, divided
    by those of a walk that starts there, times its own probability to win. Start and most
    visited states (hubs) are solved as one dense matrix, the others by their walks from hub to hub.
    """
    n = len(wins)
    # States by visits, the start first. Hubs are visited more often than the average state.
    visits = np.bincount(target, share, n)
    visits[0] = np.inf
    rank = np.empty(n, int)
    rank[np.argsort(-visits, kind="stable")] = np.arange(n)
    source, target, wins, asked = rank[source], rank[target], wins[np.argsort(rank)], rank[asked]
    hubs = n if n <= HUBS else min(HUBS, 1 + np.count_nonzero(visits[1:] > visits[1:].mean()))
    rest = n - hubs
    inner = (source >= hubs) & (target >= hubs)
    i, j, p = source[inner] - hubs, target[inner] - hubs, share[inner]

    def part(rows: slice, columns: slice, shape: tuple[int, int]) -> np.ndarray:
        mine = (source >= rows.start) & (source < rows.stop) & (target >= columns.start) & (target < columns.stop)
        dense = np.zeros(shape)
        dense[source[mine] - rows.start, target[mine] - columns.start] = share[mine]
        return dense

    hub, other = slice(0, hubs), slice(hubs, n)
    leaving = part(hub, other, (hubs, rest))
    # From every other state: which hub comes next, and the wins before any hub.
    onward = accumulated(i, j, p, np.column_stack([part(other, hub, (rest, hubs)), wins[hubs:]]))
    onward, early = onward[:, :hubs], onward[:, hubs]
    between = np.linalg.inv(np.eye(hubs) - part(hub, hub, (hubs, hubs)) - leaving @ onward)
    won = between @ (wins[:hubs] + leaving @ early)
    if not won[0]:
        return np.zeros(len(asked))
    met = accumulated(j, i, p, leaving.T.copy())  # visits to every other state from each hub until the next one
    won = np.append(won, early + onward @ won)
    visits = np.append(between[0], met @ between[0])
    own = np.diag(between)[np.minimum(asked, hubs - 1)].copy()
    far = asked >= hubs
    at = asked[far] - hubs
    own[far] = expected_returns(i, j, p, rest, at) + ((onward[at] @ between) * met[at]).sum(axis=1)
    return visits[asked] * won[asked] / (own * won[0])


def _effects(steps: pd.DataFrame, blocks: int) -> pd.DataFrame:
    """Removal effects of the campaigns of one block, from all steps of the chain, and the revenue to share."""
    steps = steps.sort_values(["Source", "Target", "Won"], na_position="first", ignore_index=True)
    revenue = float(steps["Revenue"].dropna().sum())
    numbers = pd.Index(steps["Target"].dropna().unique())
    source, target = (numbers.get_indexer(steps[c]) + 1 for c in ("Source", "Target"))
    # A campaign that follows itself changes neither who wins nor who passes it.
    apart = source != target
    won, count, source, target = steps["Won"].eq(True).to_numpy()[apart], steps["Steps"].to_numpy(float)[apart], source[apart], target[apart]
    share = count / np.bincount(source, count)[source]
    wins = np.bincount(source, share * won, len(numbers) + 1)
    inner = target > 0
    mine = np.flatnonzero(numbers.to_numpy(int) % blocks == steps["Block"].iloc[0])
    found = removal_effects(source[inner], target[inner], share[inner], wins, mine + 1)
    return pd.DataFrame({"Campaign": numbers[mine].astype(int), "RemovalEffect": found, "Revenue": revenue})


def numbered_campaigns(touches: DataFrame) -> DataFrame:
    """Every campaign of the touches with a number of its own, in ``CampaignName`` and ``Campaign``."""
    names = touches.filter("CampaignSource IS NOT NULL").select(_campaign().alias("CampaignName")).distinct()
    names = names.withColumn("Part", F.pmod(F.xxhash64("CampaignName"), F.lit(PARTS)))
    place = F.row_number().over(Window.partitionBy("Part").orderBy("CampaignName"))
    return names.select("CampaignName", (place * F.lit(PARTS) + F.col("Part")).alias("Campaign"))


def campaign_removal_effect(touches: DataFrame, deals: DataFrame, blocks: int = 32) -> DataFrame:
    """``RemovalEffect`` and ``CreditedRevenue`` of every campaign on a won or lost path.

    A walk over the chain of :func:`campaign_steps` wins with some probability. The effect
    of removing a campaign is the share of it that is lost when every step to that campaign
    is a loss. Credits are shared out in proportion to the effects and add up to the won
    amounts of all opportunities with a path; without any win all are 0.

    Campaigns are dealt into ``blocks`` tasks. Each gets the counted steps between numbered
    campaigns, not the touches, and works out the effects of its own campaigns.
    """
    names = numbered_campaigns(touches)
    steps = campaign_steps(touches, deals)
    for end in ("Source", "Target"):
        number = names.select(F.col("CampaignName").alias(end), F.col("Campaign").alias(f"{end}Number"))
        steps = steps.join(number, end, "left")
    dealt = steps.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("Block"),
        F.col("SourceNumber").alias("Source"), F.col("TargetNumber").alias("Target"), "Won", "Steps", "Revenue",
    )
    effects = dealt.groupBy("Block").applyInPandas(lambda part: _effects(part, blocks), "Campaign long, RemovalEffect double, Revenue double")
    # One row for each campaign; all have the same revenue.
    all_effects = F.sum("RemovalEffect").over(Window.partitionBy("Revenue"))
    credit = F.when(all_effects > 0, F.col("Revenue") * F.col("RemovalEffect") / all_effects).otherwise(F.lit(0.0))
    effects = effects.select("Campaign", "RemovalEffect", credit.alias("CreditedRevenue"))
    return effects.join(names, "Campaign").select("CampaignName", "RemovalEffect", "CreditedRevenue")
