"""Ad spend, campaign attribution and return on ad spend.

Attribution is single-source and on booked value: a won deal is credited to
the campaign its LeadSource names, either through one of the generic channel
aliases or by naming a campaign exactly (case and spaces matter). Spend and
revenue are each aggregated before they are joined, so the joins only ever
see one row per campaign name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import quarter_end
from revlens.functions.money import cost_per_click, money_sum, round_ratio, safe_ratio, to_money
from revlens.functions.rules import alias_campaign
from revlens.operators.reconciliation import won_deals

DEAL_COLUMNS = [
    "OpportunityID", "AccountName", "Amount", "CloseDate",
    "OwnerName", "StageName", "ProductType", "LeadSource",
]


def campaign_names(ads: DataFrame) -> DataFrame:
    """Distinct campaign names that have ad rows."""
    return ads.select("CampaignName").distinct()


def campaign_spend(ads: DataFrame) -> DataFrame:
    """Spend, impressions, clicks and cost per click per exact campaign name."""
    return (
        ads.groupBy("CampaignName")
        .agg(
            money_sum("Spend").alias("TotalSpend"),
            F.sum("Impressions").cast("long").alias("TotalImpressions"),
            F.sum("Clicks").cast("long").alias("TotalClicks"),
        )
        .withColumn("AvgCPC", cost_per_click("TotalSpend", "TotalClicks"))
    )


def campaign_spend_daily(ads: DataFrame) -> DataFrame:
    """Spend, impressions and clicks per campaign name and day (rows with a Date)."""
    return (
        ads.filter(F.col("Date").isNotNull())
        .groupBy("CampaignName", "Date")
        .agg(
            money_sum("Spend").alias("Spend"),
            F.sum("Impressions").cast("long").alias("Impressions"),
            F.sum("Clicks").cast("long").alias("Clicks"),
        )
    )


def spend_by_platform(ads: DataFrame) -> DataFrame:
    """Spend, impressions, clicks, cost per click and campaign count per platform."""
    return (
        ads.groupBy("SourcePlatform")
        .agg(
            money_sum("Spend").alias("TotalSpend"),
            F.sum("Impressions").cast("long").alias("TotalImpressions"),
            F.sum("Clicks").cast("long").alias("TotalClicks"),
            F.count_distinct("CampaignName").alias("Campaigns"),
        )
        .select(
            "SourcePlatform", "TotalSpend", "TotalImpressions", "TotalClicks",
            cost_per_click("TotalSpend", "TotalClicks").alias("AvgCPC"),
            F.col("Campaigns").cast("long").alias("Campaigns"),
        )
    )


def ad_sourced_deals(deals: DataFrame, ads: DataFrame) -> DataFrame:
    """Won deals credited to a paid campaign, with that campaign's name.

    Aliased channels count even without ad rows; any other LeadSource must
    equal a campaign name with ad rows. ``Google Search CPC`` and unknown
    labels are left out; repeated deal rows stay.
    """
    return _credited(won_deals(deals), ads).filter(F.col("CampaignName").isNotNull()).select(*DEAL_COLUMNS, "CampaignName")


def _credited(rows: DataFrame, ads: DataFrame) -> DataFrame:
    """Adds ``CampaignName``, the campaign each LeadSource is credited to, or null.

    The name's hash is a second join key: with it Spark shuffles both sides for
    this join alone and can split a lead source that very many deals share.
    """
    names = campaign_names(ads).select(F.col("CampaignName").alias("Direct"))
    same = (rows["LeadSource"] == names["Direct"]) & (F.xxhash64(rows["LeadSource"]) == F.xxhash64(names["Direct"]))
    credited = F.coalesce(alias_campaign(F.col("LeadSource")), F.col("Direct"))
    return rows.join(names, same, "left").withColumn("CampaignName", credited).drop("Direct")


def campaign_revenue(deals: DataFrame, ads: DataFrame) -> DataFrame:
    """Booked revenue and deal count per attributed campaign, with or without spend."""
    per_source = won_deals(deals).groupBy("LeadSource").agg(
        F.sum(to_money("Amount")).alias("Revenue"), F.count("OpportunityID").alias("Deals")
    )
    return _credited(per_source, ads).filter(F.col("CampaignName").isNotNull()).groupBy("CampaignName").agg(
        F.sum("Revenue").cast("double").alias("TotalRevenue"), F.sum("Deals").alias("TotalDeals")
    )


def _revenue_by_credited_name(deals: DataFrame) -> DataFrame:
    """Won revenue per credited name (alias target or the LeadSource itself)."""
    credited = F.coalesce(alias_campaign(F.col("LeadSource")), F.col("LeadSource"))
    return (
        won_deals(deals)
        .filter(F.col("LeadSource").isNotNull())
        .groupBy(credited.alias("CampaignName"))
        .agg(
            F.sum(to_money("Amount")).alias("Revenue"),
            F.count("OpportunityID").alias("Deals"),
        )
    )


def marketing_roi_report(deals: DataFrame, ads: DataFrame) -> DataFrame:
    """Spend, clicks, revenue, CPC, ROAS and CPA for every campaign with ad rows.

    Revenue credited to names without ad rows is dropped by the left join
    from spend; ROAS and CPA are 0 when their denominator is not positive.
    """
    spend = campaign_spend(ads)
    revenue = _revenue_by_credited_name(deals)
    j = spend.join(revenue, "CampaignName", "left")
    total_revenue = F.coalesce(F.col("Revenue"), F.lit(0)).cast("double")
    total_deals = F.coalesce(F.col("Deals"), F.lit(0)).cast("long")
    return j.select(
        "CampaignName", "TotalSpend", "TotalImpressions", "TotalClicks", "AvgCPC",
        total_revenue.alias("TotalRevenue"),
        total_deals.alias("TotalDeals"),
        safe_ratio(total_revenue, F.col("TotalSpend")).alias("ROAS"),
        safe_ratio(F.col("TotalSpend"), total_deals).alias("AvgCPA"),
    )


def multi_touch_campaign_roi(touches: DataFrame, deals: DataFrame, ads: DataFrame) -> DataFrame:
    """Won revenue shared equally by all touches up to the close, against ad spend.

    Every touch of a deal dated on or before its close day gets the same share of the
    deal's amount, credited to the campaign its CampaignSource stands for. Repeated
    touches count each time, and repeated deal rows each share out their own amount.
    Touches are counted per deal, campaign and day, and deals summed per close day,
    before they meet, so a deal with very many touches is a few rows by then.
    """
    credited = F.coalesce(alias_campaign(F.col("CampaignSource")), F.col("CampaignSource"))
    daily = (
        touches.filter(F.col("CampaignSource").isNotNull() & F.col("TouchpointDate").isNotNull())
        .groupBy(
            F.col("AssociatedOpportunityID").alias("OpportunityID"),
            credited.alias("CampaignName"),
            F.to_date("TouchpointDate").alias("Day"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    closed = (
        won_deals(deals).filter(F.col("CloseDate").isNotNull())
        .groupBy("OpportunityID", F.to_date("CloseDate").alias("Closed"))
        .agg(F.sum(to_money("Amount")).cast("double").alias("Amount"), F.count(F.lit(1)).alias("Copies"))
    )
    per_deal = (
        daily.join(closed, "OpportunityID").filter(F.col("Day") <= F.col("Closed"))
        .groupBy("OpportunityID", "Closed", "Amount", "Copies", "CampaignName")
        .agg(F.sum("n").alias("n"))
    )
    all_touches = F.sum("n").over(Window.partitionBy("OpportunityID", "Closed"))
    revenue = (
        per_deal.select("CampaignName", (F.col("n") * F.col("Copies")).alias("n"), (F.col("Amount") * F.col("n") / all_touches).alias("share"))
        .groupBy("CampaignName")
        .agg(F.sum("n").alias("Touches"), money_sum("share").alias("Revenue"))
    )
    spend = ads.groupBy("CampaignName").agg(money_sum("Spend").alias("Spend"))
    total_revenue, total_spend = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("Revenue", "Spend"))
    return spend.join(revenue, "CampaignName", "full_outer").select(
        "CampaignName",
        F.coalesce("Touches", F.lit(0)).cast("long").alias("Touches"),
        total_revenue.alias("CreditedRevenue"),
        total_spend.alias("TotalSpend"),
        safe_ratio(total_revenue, total_spend).alias("ROAS"),
    )


def roas_by_campaign(roi: DataFrame) -> DataFrame:
    """ROAS of each campaign that actually spent money."""
    return roi.filter(F.col("TotalSpend") > 0).select("CampaignName", "ROAS")


def lead_source_revenue(deals: DataFrame, ads: DataFrame) -> DataFrame:
    """Won deals and revenue per lead source, with the campaign credited, if any."""
    per_source = (
        won_deals(deals)
        .filter(F.col("LeadSource").isNotNull())
        .groupBy("LeadSource")
        .agg(F.count(F.lit(1)).alias("Deals"), F.sum(to_money("Amount")).alias("Revenue"))
    )
    names = campaign_names(ads).withColumnRenamed("CampaignName", "Direct")
    j = per_source.join(names, per_source["LeadSource"] == names["Direct"], "left")
    return j.select(
        "LeadSource",
        F.col("Deals").cast("long").alias("Deals"),
        F.col("Revenue").cast("double").alias("Revenue"),
        F.coalesce(alias_campaign(F.col("LeadSource")), F.col("Direct")).alias("CampaignName"),
    )


def unattributed_ad_revenue(deals: DataFrame, ads: DataFrame) -> DataFrame:
    """Won revenue the ROI report drops, per LeadSource (null is its own row).

    A deal is unattributed when its LeadSource is null or the campaign it is
    credited to has no ad rows.
    """
    per_source = (
        won_deals(deals)
        .groupBy("LeadSource")
        .agg(F.count(F.lit(1)).alias("Deals"), F.sum(to_money("Amount")).alias("Revenue"))
        .withColumn(
            "Credited", F.coalesce(alias_campaign(F.col("LeadSource")), F.col("LeadSource"))
        )
    )
    names = campaign_names(ads)
    out = per_source.join(names, per_source["Credited"] == names["CampaignName"], "left_anti")
    return out.select(
        "LeadSource",
        F.col("Deals").cast("long").alias("Deals"),
        F.col("Revenue").cast("double").alias("Revenue"),
    )


def lead_source_win_rate(deals: DataFrame) -> DataFrame:
    """Won and lost deals per lead source and close quarter, with the win rate.

    One row per exact LeadSource (null is its own row) and quarter of
    CloseDate (rows without a close date are left out). ``Won`` counts rows
    with StageName exactly ``'Closed Won'``, ``Lost`` those exactly
    ``'Closed Lost'``, ``Other`` any other stage text; ``WinRate`` is
    ``Won / (Won + Lost)`` rounded half-even to cents, null without decided
    deals. Repeated rows count each time.
    """
    stage = F.col("StageName")
    grouped = (
        deals.filter(F.col("CloseDate").isNotNull())
        .groupBy("LeadSource", quarter_end("CloseDate").alias("CloseQuarter"))
        .agg(
            F.count_if(stage == F.lit("Closed Won")).alias("Won"),
            F.count_if(stage == F.lit("Closed Lost")).alias("Lost"),
            F.count_if(~stage.isin("Closed Won", "Closed Lost")).alias("Other"),
            F.sum(F.when(stage == F.lit("Closed Won"), to_money("Amount"))).alias("won_amount"),
        )
    )
    decided = F.col("Won") + F.col("Lost")
    return grouped.select(
        "LeadSource",
        "CloseQuarter",
        F.col("Won").cast("long").alias("Won"),
        F.col("Lost").cast("long").alias("Lost"),
        F.col("Other").cast("long").alias("Other"),
        F.coalesce(F.col("won_amount"), F.lit(0)).cast("double").alias("WonAmount"),
        F.when(decided > 0, round_ratio(F.col("Won") / decided)).alias("WinRate"),
    )


def campaign_roi_by_quarter(deals: DataFrame, ads: DataFrame) -> DataFrame:
    """Spend, clicks and credited won revenue per campaign and calendar quarter.

    Campaigns are the names with ad rows. Spend and clicks come from dated ad
    rows of the quarter; revenue and deals from won deals credited to the
    campaign (alias or exact name) whose CloseDate falls in the quarter. A
    quarter appears when it has either. ``ROAS`` is the quarter's revenue over
    its spend, rounded half-even to cents, 0 without spend.
    """
    spend = (
        ads.filter(F.col("Date").isNotNull())
        .groupBy("CampaignName", quarter_end("Date").alias("Quarter"))
        .agg(
            F.sum(to_money("Spend")).alias("spend"),
            F.sum("Clicks").alias("clicks"),
        )
    )
    credited = F.coalesce(alias_campaign(F.col("LeadSource")), F.col("LeadSource"))
    revenue = (
        won_deals(deals)
        .filter(F.col("LeadSource").isNotNull() & F.col("CloseDate").isNotNull())
        .groupBy(credited.alias("CampaignName"), quarter_end("CloseDate").alias("Quarter"))
        .agg(F.sum(to_money("Amount")).alias("revenue"), F.count("OpportunityID").alias("deals"))
    )
    revenue = revenue.join(campaign_names(ads), "CampaignName", "left_semi")
    j = spend.join(revenue, ["CampaignName", "Quarter"], "full_outer")
    total_spend = F.coalesce(F.col("spend"), F.lit(0)).cast("double")
    total_revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    return j.select(
        "CampaignName",
        "Quarter",
        total_spend.alias("Spend"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("long").alias("Clicks"),
        total_revenue.alias("Revenue"),
        F.coalesce(F.col("deals"), F.lit(0)).cast("long").alias("Deals"),
        safe_ratio(total_revenue, total_spend).alias("ROAS"),
    )
