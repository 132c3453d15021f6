"""Commission jobs over a folder of exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.rules import DATED_PLAN, PROPOSED_PLAN, CommissionPlan, DatedCommissionPlan
from revlens.operators import commissions as C
from revlens.operators import reconciliation as R
from revlens.operators.cleaning import clean_payments
from revlens.operators.matching import fuzzy_payment_matches
from revlens.plans import tables as T


def commission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission statement per rep and quarter: paid, base, bonus, refunds, clawback."""
    return C.commission_report(T.payments(spark, data_dir), T.deals(spark, data_dir))


def rep_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash and base commission per rep and quarter."""
    return C.rep_quarter_totals(T.payments(spark, data_dir), T.deals(spark, data_dir))


def rep_quarter_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds per rep and refund quarter."""
    return C.rep_quarter_refunds(T.payments(spark, data_dir), T.deals(spark, data_dir))


def rep_quarter_clawbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clawed-back base commission per rep and payment quarter."""
    return C.rep_quarter_clawbacks(T.payments(spark, data_dir), T.deals(spark, data_dir))


def commission_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final commission per rep over all quarters."""
    return C.commission_by_rep(commission_report(spark, data_dir))


def clawback_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refunded deal: clawed commission against refunds."""
    return C.clawback_detail(T.payments(spark, data_dir), T.deals(spark, data_dir))


def commission_as_of(
    spark: SparkSession, data_dir: str, cutoff: dt.date = C.DEFAULT_CUTOFF
) -> DataFrame:
    """The statement as it stood on a cutoff day."""
    return C.commission_as_of(T.payments(spark, data_dir), T.deals(spark, data_dir), cutoff)


def commission_by_dated_rates(spark: SparkSession, data_dir: str, plan: DatedCommissionPlan = DATED_PLAN) -> DataFrame:
    """The commission statement when every payment earns the rate in force on its day."""
    return C.commission_report(T.payments(spark, data_dir), T.deals(spark, data_dir), plan)


def commission_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission cost by rep, product and quarter with every subtotal and the grand total."""
    return C.commission_subtotals(T.payments(spark, data_dir), T.deals(spark, data_dir))


def commission_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each rep is paid per quarter, later refunds taken back from the next payout."""
    return C.commission_payouts(T.payments(spark, data_dir), T.deals(spark, data_dir))


def commission_overpayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What replayed payments and repeated deal rows add to each rep's commission."""
    once = clean_payments(T.raw_table(spark, data_dir, "finance_payments").distinct())
    return C.commission_overpayments(T.payments(spark, data_dir), T.deals(spark, data_dir), once)


def commission_plan_comparison(
    spark: SparkSession, data_dir: str, proposed: CommissionPlan = PROPOSED_PLAN
) -> DataFrame:
    """What a proposed commission plan would pay each rep and quarter, against the current one."""
    return C.commission_plan_comparison(T.payments(spark, data_dir), T.deals(spark, data_dir), proposed)


def rep_refund_exposure(
    spark: SparkSession, data_dir: str, statement_date: dt.date = dt.date(2025, 9, 30), days: int = 90
) -> DataFrame:
    """Per rep, commission paid on deals refunded shortly before a statement date."""
    return C.rep_refund_exposure(T.payments(spark, data_dir), T.deals(spark, data_dir), statement_date, days)


def commission_restatements(
    spark: SparkSession, data_dir: str, cutoff: dt.date = C.DEFAULT_CUTOFF
) -> DataFrame:
    """Rep-quarters whose final commission changed after a cutoff."""
    return C.commission_restatements(T.payments(spark, data_dir), T.deals(spark, data_dir), cutoff)


def dropped_refund_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund totals in rep-quarters the statement does not show."""
    return C.dropped_refund_quarters(T.payments(spark, data_dir), T.deals(spark, data_dir))


def commission_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal lines behind each statement row."""
    return C.commission_statement_lines(T.payments(spark, data_dir), T.deals(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Succeeded payments joined to the won deals they name, unmatched ones kept."""
    return R.reconcile(T.payments(spark, data_dir), T.deals(spark, data_dir))


def payment_commission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base commission and refund flag per reconciled payment."""
    return R.payment_audit(T.payments(spark, data_dir), T.deals(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Succeeded payments that no won deal claims."""
    return R.unmatched_payments(T.payments(spark, data_dir), T.deals(spark, data_dir))


def reconciliation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed, unmatched and refund-flagged payment counts."""
    return R.reconciliation_counts(T.payments(spark, data_dir), T.deals(spark, data_dir))


def reconciliation_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of succeeded payments reconciled, per quarter."""
    return R.reconciliation_by_quarter(T.payments(spark, data_dir), T.deals(spark, data_dir))


def refunded_deal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal IDs named by at least one refund."""
    return R.refunded_deal_ids(T.payments(spark, data_dir))


def payments_per_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched deal: total paid, owner and payment quarters."""
    return R.payments_per_deal(T.payments(spark, data_dir), T.deals(spark, data_dir))


def deal_collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per won deal row: booked against collected and refunded cash."""
    return R.deal_collection_status(T.payments(spark, data_dir), T.deals(spark, data_dir))


def unattributed_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds that no won deal claims."""
    return R.unattributed_refunds(T.payments(spark, data_dir), T.deals(spark, data_dir))


def opportunity_id_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payment description with the deal ID extracted from it."""
    return R.opportunity_id_extraction(T.payments(spark, data_dir))


def refund_payment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refund: candidate earlier payments it refunds, and its REFUND depth."""
    return R.refund_payment_links(T.payments(spark, data_dir))


def fuzzy_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without a usable deal ID matched to won deals by reference, account and date."""
    return fuzzy_payment_matches(T.payments(spark, data_dir), T.deals(spark, data_dir))


def matched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled payments that found a won deal."""
    return R.matched_payments(T.payments(spark, data_dir), T.deals(spark, data_dir))


def attribute_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds paired with the won deals they name, with the deal's owner."""
    return R.attribute_refunds(T.payments(spark, data_dir), T.deals(spark, data_dir))


def clawback_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited payments whose deal had a refund: the rows a clawback takes back."""
    return R.payment_audit(T.payments(spark, data_dir), T.deals(spark, data_dir)).filter(
        F.col("DealHasRefund")
    )


def payment_delay_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from close to first and last payment per rep and close quarter."""
    return R.payment_delay_by_rep(T.payments(spark, data_dir), T.deals(spark, data_dir))
