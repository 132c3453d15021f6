"""Lead activity and rule-based lead scores from marketing touches.

A lead is an exact ContactEmail text. All lead aggregates are plain
``groupBy`` aggregations, so a shared inbox holding a large share of all
touches is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.parsing import parse_touch_time
from revlens.functions.rules import DEFAULT_SCORING, LeadScoring
from revlens.operators.cleaning import MISSING_OPPORTUNITY
from revlens.operators.reconciliation import WON_STAGE, won_deals


def lead_activity(touches: DataFrame, scoring: LeadScoring = DEFAULT_SCORING) -> DataFrame:
    """Per lead: a 0/1 flag per scored action seen at least once, and the touch count.

    Touches counts every row of the lead: repeats, null actions and unreadable
    times included.
    """
    flags = [
        F.max(F.when(F.col("ActionType") == F.lit(action), 1).otherwise(0)).cast("int").alias(flag)
        for action, flag, _ in scoring.actions
    ]
    return (
        touches.filter(F.col("ContactEmail").isNotNull())
        .groupBy("ContactEmail")
        .agg(*flags, F.count(F.lit(1)).alias("Touches"))
    )


def lead_scores(activity: DataFrame, scoring: LeadScoring = DEFAULT_SCORING) -> DataFrame:
    """``ContactEmail, LeadScore`` from a lead activity table."""
    score = scoring.score(F.col("Touches"), [F.col(c) for c in scoring.flag_columns])
    return activity.select("ContactEmail", score.alias("LeadScore"))


def lead_score_report(touches: DataFrame, scoring: LeadScoring = DEFAULT_SCORING) -> DataFrame:
    """Every lead's score. Sort with :func:`lead_order` when writing it out."""
    return lead_scores(lead_activity(touches, scoring), scoring)


def lead_order() -> list:
    """Best first; equal scores in binary order of the address."""
    return [F.col("LeadScore").desc(), F.col("ContactEmail").asc()]


def top_leads(scores: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best leads with their rank (ties broken by address).

    Planned as a per-partition top-k followed by a merge of ``k`` rows per
    partition, never a full sort; the rank is numbered over those ``k`` rows.
    """
    top = scores.orderBy(*lead_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*lead_order())).cast("int")
    return top.select(rank.alias("Rank"), "ContactEmail", "LeadScore")


def lead_score_distribution(scores: DataFrame) -> DataFrame:
    """Number of leads at each score."""
    return scores.groupBy("LeadScore").agg(F.count(F.lit(1)).alias("Leads"))


def action_type_counts(touches: DataFrame, scoring: LeadScoring = DEFAULT_SCORING) -> DataFrame:
    """Every ActionType value (null included): touches, distinct leads and weight."""
    return touches.groupBy("ActionType").agg(
        F.count(F.lit(1)).alias("Touches"),
        F.count_distinct("ContactEmail").cast("long").alias("Leads"),
    ).withColumn("Weight", scoring.weight(F.col("ActionType")).cast("int"))


def touch_date_failures(raw_touches: DataFrame) -> DataFrame:
    """Raw TouchpointDate texts that do not parse, with their row counts."""
    return (
        raw_touches.filter(
            F.col("TouchpointDate").isNotNull() & parse_touch_time("TouchpointDate").isNull()
        )
        .groupBy("TouchpointDate")
        .agg(F.count(F.lit(1)).alias("Rows"))
    )


def _touches_per_opportunity(touches: DataFrame) -> DataFrame:
    return (
        touches.filter(F.col("AssociatedOpportunityID") != F.lit(MISSING_OPPORTUNITY))
        .groupBy("AssociatedOpportunityID")
        .agg(
            F.count(F.lit(1)).alias("Touches"),
            F.count_distinct("ContactEmail").cast("long").alias("Contacts"),
            F.min("TouchpointDate").alias("FirstTouch"),
            F.max("TouchpointDate").alias("LastTouch"),
        )
    )


def orphan_touch_opportunities(touches: DataFrame, deals: DataFrame) -> DataFrame:
    """Opportunity IDs on touches that name no deal at all (any stage)."""
    per_opp = _touches_per_opportunity(touches)
    ids = deals.select("OpportunityID")
    return per_opp.join(
        ids, per_opp["AssociatedOpportunityID"] == ids["OpportunityID"], "left_anti"
    ).select("AssociatedOpportunityID", "Touches", "Contacts")


def opportunity_touch_summary(touches: DataFrame, deals: DataFrame) -> DataFrame:
    """Marketing engagement behind each won deal: touches, contacts, first and last touch."""
    per_opp = _touches_per_opportunity(touches)
    ids = won_deals(deals).select("OpportunityID")
    return per_opp.join(
        ids, per_opp["AssociatedOpportunityID"] == ids["OpportunityID"], "left_semi"
    ).select("AssociatedOpportunityID", "Touches", "Contacts", "FirstTouch", "LastTouch")


# Sketch size for approximate distinct counts: 2^14 buckets, about 0.8%
# relative standard error; small sets are counted exactly by the sketch.
HLL_LG_K = 14


def approx_contacts_per_source(touches: DataFrame) -> DataFrame:
    """Estimated distinct leads per campaign source, with the exact touch count.

    An empty address is one lead; the sketch skips empty text, so every address
    is counted behind a fixed character. Uses a mergeable HyperLogLog sketch per source, so the estimate can also
    be kept up to date by merging sketches of new loads.
    """
    return (
        touches.filter(F.col("CampaignSource").isNotNull())
        .groupBy("CampaignSource")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("@"), "ContactEmail"), HLL_LG_K)).alias("ApproxContacts"),
            F.count(F.lit(1)).alias("Touches"),
        )
    )


LOST_STAGE = "Closed Lost"


def action_win_rates(touches: DataFrame, deals: DataFrame, scoring: LeadScoring = DEFAULT_SCORING) -> DataFrame:
    """Won and lost opportunities touched by each action, beside the weight the score gives it.

    An opportunity counts once per action, and as won if any of its CRM rows is won.
    """
    won, lost = (F.max(F.col("StageName") == F.lit(s)) for s in (WON_STAGE, LOST_STAGE))
    outcomes = deals.groupBy("OpportunityID").agg(won.alias("IsWon"), lost.alias("IsLost")).filter("IsWon OR IsLost")
    touched = touches.filter(F.col("ActionType").isNotNull()).select("AssociatedOpportunityID", "ActionType").distinct()
    weight = F.lit(0)
    for action, _, points in scoring.actions:
        weight = F.when(F.col("ActionType") == F.lit(action), F.lit(points)).otherwise(weight)
    return (
        touched.join(outcomes, touched["AssociatedOpportunityID"] == outcomes["OpportunityID"])
        .groupBy("ActionType")
        .agg(F.count_if("IsWon").alias("Won"), F.count_if(~F.col("IsWon")).alias("Lost"))
        .select("ActionType", "Won", "Lost", (F.col("Won") / (F.col("Won") + F.col("Lost"))).alias("WinRate"), weight.alias("Weight"))
    )


#: Actions that show a lead about to buy.
HIGH_INTENT = ("Demo Requested", "Pricing Page Viewed", "Contact Us Form Submitted", "Trial Started")
ENGAGEMENT_GAP = dt.timedelta(days=7)


def lead_engagement_periods(touches: DataFrame, gap: dt.timedelta = ENGAGEMENT_GAP) -> DataFrame:
    """Each lead's touches split into periods; a pause of ``gap`` or longer starts a new one.

    Touches in one stretch of the calendar that is as long as the gap always belong
    together. They are combined before the shuffle, so even an address with very many
    touches is then a few rows, one for each such stretch.
    """
    stretch = F.window("TouchpointDate", f"{gap // dt.timedelta(microseconds=1)} microseconds")
    parts = (
        touches.filter("ContactEmail IS NOT NULL AND TouchpointDate IS NOT NULL")
        .groupBy("ContactEmail", stretch["start"].alias("Stretch"))
        .agg(
            F.min("TouchpointDate").alias("FirstTouch"), F.max("TouchpointDate").alias("LastTouch"),
            F.count("*").alias("Touches"), F.count_if(F.col("ActionType").isin(*HIGH_INTENT)).alias("HighIntentTouches"),
        )
        .drop("Stretch")
    )
    lead = Window.partitionBy("ContactEmail").orderBy("FirstTouch")
    pause = F.col("FirstTouch") - F.lag("LastTouch").over(lead)
    opens = F.coalesce(pause >= F.lit(gap), F.lit(True)).cast("long")
    return (
        parts.withColumn("Opens", opens).withColumn("Period", F.sum("Opens").over(lead))
        .groupBy("ContactEmail", "Period")
        .agg(
            F.min("FirstTouch").alias("FirstTouch"), F.max("LastTouch").alias("LastTouch"),
            F.sum("Touches").alias("Touches"), F.sum("HighIntentTouches").alias("HighIntentTouches"),
        )
        .drop("Period")
    )
