"""Lead scoring and touch analysis jobs over a folder of exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import approximate as A
from revlens.operators import leads as L
from revlens.operators import validation as V
from revlens.operators.accounts import account_name_duplicates as account_duplicates
from revlens.operators.modeling import learned_lead_scores
from revlens.plans import tables as T


def lead_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead: scored actions seen and touch count."""
    return L.lead_activity(T.touches(spark, data_dir))


def lead_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead with its rule-based score."""
    return L.lead_score_report(T.touches(spark, data_dir))


def top_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best leads, ranked."""
    return L.top_leads(lead_score_report(spark, data_dir), 20)


def lead_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per score value."""
    return L.lead_score_distribution(lead_score_report(spark, data_dir))


def action_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches, leads and weight per ActionType value."""
    return L.action_type_counts(T.touches(spark, data_dir))


def touch_date_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable touch time texts and how often each occurs."""
    return L.touch_date_failures(T.raw_table(spark, data_dir, "marketing_touches"))


def orphan_touch_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity IDs on touches that name no CRM deal."""
    return L.orphan_touch_opportunities(T.touches(spark, data_dir), T.deals(spark, data_dir))


def opportunity_touch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches, contacts and touch span behind each won deal."""
    return L.opportunity_touch_summary(T.touches(spark, data_dir), T.deals(spark, data_dir))


def approx_contacts_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct leads per campaign source."""
    return L.approx_contacts_per_source(T.touches(spark, data_dir))


def approx_deal_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile won deal size per rep."""
    return A.approx_deal_amount_quantiles(T.deals(spark, data_dir))


def deal_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """OpportunityIDs repeated in the CRM export."""
    return V.deal_id_conflicts(T.raw_table(spark, data_dir, "crm_deals"))


def payment_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """PaymentIDs repeated in the payment export."""
    return V.payment_id_conflicts(T.raw_table(spark, data_dir, "finance_payments"))


def preview_deals(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first cleaned deals by OpportunityID, then the other columns."""
    return V.preview(T.deals(spark, data_dir), n, ["OpportunityID"])


def learned_lead_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads scored by a model trained on which touched opportunities closed won."""
    return learned_lead_scores(
        T.touches(spark, data_dir), T.deals(spark, data_dir), history=T.all_touches(spark, data_dir)
    )


def sort_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead's score, best first; equal scores in binary order of the address."""
    return lead_score_report(spark, data_dir).orderBy(*L.lead_order())


def action_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often opportunities touched by each marketing action closed won, beside the action's score weight."""
    return L.action_win_rates(T.all_touches(spark, data_dir), T.deals(spark, data_dir))


def lead_engagement_periods(spark: SparkSession, data_dir: str, gap: dt.timedelta = L.ENGAGEMENT_GAP) -> DataFrame:
    """Each lead's touches split into periods of activity."""
    return L.lead_engagement_periods(T.touches(spark, data_dir), gap)


def account_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names in the CRM that probably mean the same customer."""
    return account_duplicates(T.deals(spark, data_dir))
