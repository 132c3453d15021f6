"""Marketing and ad spend jobs over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import marketing as M
from revlens.operators import removal_effect as E
from revlens.plans import tables as T


def campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, impressions, clicks and CPC per campaign name."""
    return M.campaign_spend(T.ad_spend(spark, data_dir))


def campaign_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend, impressions and clicks per campaign name."""
    return M.campaign_spend_daily(T.ad_spend(spark, data_dir))


def spend_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, impressions, clicks, CPC and campaigns per platform."""
    return M.spend_by_platform(T.ad_spend(spark, data_dir))


def ad_sourced_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won deals credited to a paid campaign."""
    return M.ad_sourced_deals(T.deals(spark, data_dir), T.ad_spend(spark, data_dir))


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and deals per credited campaign, with or without spend."""
    return M.campaign_revenue(T.deals(spark, data_dir), T.ad_spend(spark, data_dir))


def marketing_roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, revenue, CPC, ROAS and CPA per campaign with ad rows."""
    return M.marketing_roi_report(T.deals(spark, data_dir), T.ad_spend(spark, data_dir))


def multi_touch_campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue shared by all touches before the close, per campaign, with spend and ROAS."""
    return M.multi_touch_campaign_roi(T.touches(spark, data_dir), T.deals(spark, data_dir), T.ad_spend(spark, data_dir))


def campaign_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue credited to campaigns by how many wins would be lost without each."""
    return E.campaign_removal_effect(T.all_touches(spark, data_dir), T.deals(spark, data_dir))


def roas_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROAS per campaign that spent money."""
    return M.roas_by_campaign(marketing_roi_report(spark, data_dir))


def lead_source_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue per lead source with its credited campaign."""
    return M.lead_source_revenue(T.deals(spark, data_dir), T.ad_spend(spark, data_dir))


def unattributed_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue the ROI report drops, per lead source."""
    return M.unattributed_ad_revenue(T.deals(spark, data_dir), T.ad_spend(spark, data_dir))


def campaigns_with_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the marketing ROI report whose campaign actually spent money."""
    return marketing_roi_report(spark, data_dir).filter(F.col("TotalSpend") > 0)


def lead_source_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won and lost deals and win rate per lead source and close quarter."""
    return M.lead_source_win_rate(T.deals(spark, data_dir))


def campaign_roi_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, clicks, credited revenue and ROAS per campaign and quarter."""
    return M.campaign_roi_by_quarter(T.deals(spark, data_dir), T.ad_spend(spark, data_dir))
