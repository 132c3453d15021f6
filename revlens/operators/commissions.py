"""Commission statements per sales rep and calendar quarter.

Every statement is an aggregate of one *deal-quarter ledger*: payments are
summed per (deal ID, quarter) before they meet the deals, with the base
commission pre-computed for each possible rate. The join therefore moves at
most one row per deal and quarter however many payments a deal has, and the
per-deal refund flag is a window over a handful of rows per deal.

Business rules kept on purpose:

* a refund of any size or date claws back the base commission of every
  succeeded payment of its deal, in the payments' quarters;
* refund totals land in the refund's own quarter and are informational;
* the tier bonus uses gross cash and is never clawed back;
* a rep-quarter appears only when it has a matched succeeded payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import quarter_end_of_index, quarter_index
from revlens.functions.money import MONEY_TYPE, cents_to_money, cents_value, money_sum, to_money
from revlens.functions.rules import DEFAULT_PLAN, CommissionPlan
from revlens.operators.reconciliation import (
    REFUNDED,
    SUCCEEDED,
    matched_payments,
    refunded_deal_ids,
    refunded_payments,
    won_deals,
)

REPORT_COLUMNS = [
    "OwnerName", "PaymentDate", "TotalPaid", "TotalBaseCommission", "TierBonus",
    "TotalRefundAmount", "TotalClawback", "FinalCommission",
]
REP_QUARTER = ["OwnerName", "PaymentDate"]
DEFAULT_CUTOFF = dt.date(2025, 9, 30)
#: Quarter index of undated refunds: they count from the start.
UNDATED_QUARTER = 0


def _zero_money():
    return F.lit(0).cast(MONEY_TYPE)


def payment_quarter_sums(
    payments: DataFrame, plan: CommissionPlan = DEFAULT_PLAN, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Succeeded and refunded payments summed per (ExtractedOppID, quarter).

    One row per deal ID named by payments and payment quarter (``Quarter``, a
    :func:`~revlens.functions.dates.quarter_index`; null for undated rows): ``Paid, Payments`` over succeeded rows, ``Refunded,
    Refunds`` over refunds, and ``base_<i>``, the succeeded rows' rounded base
    commission in whole cents at each entry of the plan's price list,
    because the deal's product is not known yet. Money sums are exact
    (decimal amounts, whole cents) and may be null when no row contributes. The aggregate combines map-side, so it also runs as a
    streaming aggregation whose state is one row per deal and quarter.
    ``extra_keys`` adds grouping columns of the payments, such as a version
    tag that keeps several variants of the sums apart.
    """
    paid = F.col("Status") == F.lit(SUCCEEDED)
    refund = F.col("Status") == F.lit(REFUNDED)
    prices = [rate for rate, _ in plan.price_list()]
    # Each row's rates, money and base commissions are computed once, before the aggregate.
    priced = payments.filter(
        F.col("ExtractedOppID").isNotNull() & F.col("Status").isin(SUCCEEDED, REFUNDED)
    ).withColumns({f"rate_{i}": F.expr(rate) for i, rate in enumerate(prices)})
    rows = priced.select(
        "ExtractedOppID",
        quarter_index("PaymentDate").alias("Quarter"),
        *extra_keys,
        "Status",
        to_money("Amount").alias("Money"),
        *[
            F.when(paid, cents_value(f"Amount * rate_{i}")).alias(f"cents_{i}")
            for i in range(len(prices))
        ],
    )
    return rows.groupBy("ExtractedOppID", "Quarter", *extra_keys).agg(
        F.sum(F.when(paid, F.col("Money"))).alias("Paid"),
        F.count_if(paid).alias("Payments"),
        F.sum(F.when(refund, F.col("Money"))).alias("Refunded"),
        F.count_if(refund).alias("Refunds"),
        *[F.sum(f"cents_{i}").alias(f"base_{i}") for i in range(len(prices))],
    )


def ledger_from_sums(
    sums: DataFrame,
    deals: DataFrame,
    plan: CommissionPlan = DEFAULT_PLAN,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Attach won deals to per-(ID, quarter) payment sums and flag refunded deals.

    See :func:`deal_quarter_ledger` for the columns. ``extra_keys`` are
    columns of ``sums`` that split it into independent versions (such as
    "as of a cutoff" and "now"); they are kept and the refund flag is taken
    within each version.
    """
    # The first refund is found over the deal's sums before the join: a handful of rows
    # per deal (one per quarter), however often the CRM export repeats the deal.
    refunded = F.when(F.col("Refunds") > 0, F.coalesce("Quarter", F.lit(UNDATED_QUARTER)))
    flagged = sums.withColumn("RefundedIn", F.min(refunded).over(Window.partitionBy("ExtractedOppID", *extra_keys)))
    deal_side = won_deals(deals).select("OpportunityID", "OwnerName", "ProductType")
    joined = flagged.join(
        deal_side, flagged["ExtractedOppID"] == deal_side["OpportunityID"], "inner"
    )
    *listed, _ = plan.price_list()
    base_cents = F.col(f"base_{len(listed)}")
    for i, (_, products) in enumerate(listed):
        base_cents = F.when(F.col("ProductType").isin(*products), F.col(f"base_{i}")).otherwise(base_cents)
    base = cents_to_money(base_cents)
    ledger = joined.select(
        "OpportunityID",
        "OwnerName",
        "ProductType",
        "Quarter",
        quarter_end_of_index("Quarter").alias("PaymentDate"),
        *extra_keys,
        F.coalesce(F.col("Paid"), _zero_money()).alias("Paid"),
        F.coalesce(base, _zero_money()).alias("Base"),
        F.col("Payments"),
        F.coalesce(F.col("Refunded"), _zero_money()).alias("Refunded"),
        F.col("Refunds"),
        F.col("RefundedIn"),
        F.col("RefundedIn").isNotNull().alias("DealHasRefund"),
    )
    return ledger.withColumn(
        "Clawed", F.when(F.col("DealHasRefund"), F.col("Base")).otherwise(_zero_money())
    )


def deal_quarter_ledger(
    payments: DataFrame, deals: DataFrame, plan: CommissionPlan = DEFAULT_PLAN
) -> DataFrame:
    """One row per won deal row and payment quarter with matched payments or refunds.

    Columns: ``OpportunityID, OwnerName, ProductType, Quarter`` (a quarter index) and
    ``PaymentDate`` (its last day; both null for undated rows), ``Paid, Base, Payments`` over succeeded payments, ``Refunded,
    Refunds`` over refunds, ``RefundedIn`` (the quarter index of the deal's first refund),
    ``DealHasRefund`` (any refund names the deal, in any quarter) and ``Clawed`` (Base when flagged). Money columns are exact
    decimals. Repeated deal rows each get their own ledger rows, so sums
    multiply exactly as a row-level join would.
    """
    return ledger_from_sums(payment_quarter_sums(payments, plan), deals, plan)


def rep_quarter_sums(ledger: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact sums of ledger rows per rep and quarter; sums of parts of a ledger add up to its own."""
    return (
        ledger.filter(F.col("OwnerName").isNotNull() & F.col("PaymentDate").isNotNull())
        .groupBy(*REP_QUARTER, *extra_keys)
        .agg(
            F.sum("Paid").alias("Paid"),
            F.sum("Base").alias("Base"),
            F.sum("Clawed").alias("Clawed"),
            F.sum("Refunded").alias("Refunded"),
            F.sum("Payments").alias("Payments"),
            F.sum("Refunds").alias("Refunds"),
            F.sum(F.when(F.col("DealHasRefund"), F.col("Payments")).otherwise(0)).alias("Flagged"),
        )
    )


def rep_quarter_totals(payments, deals, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """Cash and base commission per rep and payment quarter, before bonus and clawback."""
    s = rep_quarter_sums(deal_quarter_ledger(payments, deals, plan))
    return s.filter(F.col("Payments") > 0).select(
        *REP_QUARTER,
        F.col("Paid").cast("double").alias("TotalPaid"),
        F.col("Base").cast("double").alias("TotalBaseCommission"),
    )


def rep_quarter_refunds(payments, deals, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """Refunded amounts per rep and the refund's quarter, through the won deal named.

    Unlike the statement, quarters with no matched payment are kept.
    """
    s = rep_quarter_sums(deal_quarter_ledger(payments, deals, plan))
    return s.filter(F.col("Refunds") > 0).select(
        *REP_QUARTER, F.col("Refunded").cast("double").alias("TotalRefundAmount")
    )


def rep_quarter_clawbacks(payments, deals, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """Base commission clawed back per rep and payment quarter."""
    s = rep_quarter_sums(deal_quarter_ledger(payments, deals, plan))
    return s.filter(F.col("Flagged") > 0).select(
        *REP_QUARTER, F.col("Clawed").cast("double").alias("TotalClawback")
    )


def statement_from_sums(
    sums: DataFrame, plan: CommissionPlan, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Commission statement rows from :func:`rep_quarter_sums`."""
    total_paid = F.col("Paid").cast("double")
    bonus = plan.tier_bonus("CAST(Paid AS DOUBLE)")
    final = (F.col("Base") + bonus.cast(MONEY_TYPE) - F.col("Clawed")).cast("double")
    return sums.filter(F.col("Payments") > 0).select(
        *REP_QUARTER,
        *extra_keys,
        total_paid.alias("TotalPaid"),
        F.col("Base").cast("double").alias("TotalBaseCommission"),
        bonus.alias("TierBonus"),
        F.col("Refunded").cast("double").alias("TotalRefundAmount"),
        F.col("Clawed").cast("double").alias("TotalClawback"),
        final.alias("FinalCommission"),
    )


def commission_report(
    payments: DataFrame, deals: DataFrame, plan: CommissionPlan = DEFAULT_PLAN
) -> DataFrame:
    """The commission statement: one row per rep and quarter with matched payments.

    ``FinalCommission = TotalBaseCommission + TierBonus - TotalClawback``;
    TotalRefundAmount is shown but not subtracted.
    """
    return statement_from_ledger(deal_quarter_ledger(payments, deals, plan), plan)


def statement_from_ledger(
    ledger: DataFrame, plan: CommissionPlan = DEFAULT_PLAN, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Commission statement rows from a deal-quarter ledger (per version, with
    ``extra_keys``)."""
    return statement_from_sums(rep_quarter_sums(ledger, extra_keys), plan, extra_keys)


def dropped_refund_quarters(payments, deals, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """Refund totals of rep-quarters that the statement never shows (no matched payment)."""
    s = rep_quarter_sums(deal_quarter_ledger(payments, deals, plan))
    return s.filter((F.col("Refunds") > 0) & (F.col("Payments") == 0)).select(
        *REP_QUARTER, F.col("Refunded").cast("double").alias("TotalRefundAmount")
    )


def commission_statement_lines(payments, deals, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """Deal lines behind each statement row: paid, base and clawed per deal."""
    ledger = deal_quarter_ledger(payments, deals, plan)
    return (
        ledger.filter(
            F.col("OwnerName").isNotNull()
            & F.col("PaymentDate").isNotNull()
            & (F.col("Payments") > 0)
        )
        .groupBy(*REP_QUARTER, "OpportunityID")
        .agg(
            F.sum("Paid").cast("double").alias("Paid"),
            F.sum("Base").cast("double").alias("Base"),
            F.sum("Clawed").cast("double").alias("Clawed"),
            F.sum("Payments").cast("long").alias("Payments"),
        )
    )


def commission_by_rep(report: DataFrame) -> DataFrame:
    """Final commission per rep over all quarters of a statement."""
    return report.groupBy("OwnerName").agg(
        F.sum(to_money("FinalCommission")).cast("double").alias("FinalCommission")
    )


def clawback_detail(payments, deals, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """Per refunded deal: commission clawed back against the refunds themselves.

    ClawedPayments and ClawedCommission come from the ledger; Refunds,
    RefundedAmount and the first and last refund time from the refund rows
    naming the deal (not multiplied by repeated deal rows).
    """
    ledger = deal_quarter_ledger(payments, deals, plan)
    clawed = (
        ledger.filter(F.col("DealHasRefund"))
        .groupBy("OpportunityID")
        .agg(
            F.sum("Payments").alias("ClawedPayments"),
            F.sum("Clawed").alias("ClawedCommission"),
        )
        .filter(F.col("ClawedPayments") > 0)
    )
    refunds = (
        payments.filter(
            (F.col("Status") == F.lit(REFUNDED)) & F.col("ExtractedOppID").isNotNull()
        )
        .groupBy("ExtractedOppID")
        .agg(
            F.count(F.lit(1)).alias("Refunds"),
            F.sum(to_money("Amount")).alias("RefundedAmount"),
            F.min("PaymentDate").alias("FirstRefund"),
            F.max("PaymentDate").alias("LastRefund"),
        )
    )
    j = clawed.join(refunds, clawed["OpportunityID"] == refunds["ExtractedOppID"], "left")
    return j.select(
        "OpportunityID",
        F.col("ClawedPayments").cast("long").alias("ClawedPayments"),
        F.col("ClawedCommission").cast("double").alias("ClawedCommission"),
        F.coalesce(F.col("Refunds"), F.lit(0)).cast("long").alias("Refunds"),
        F.coalesce(F.col("RefundedAmount"), _zero_money()).cast("double").alias("RefundedAmount"),
        "FirstRefund",
        "LastRefund",
    )


def payments_as_of(payments: DataFrame, cutoff: dt.date) -> DataFrame:
    """Payments dated on or before the cutoff day; undated rows stay."""
    next_day = F.date_add(F.lit(cutoff), 1).cast("timestamp_ntz")
    return payments.filter(F.col("PaymentDate").isNull() | (F.col("PaymentDate") < next_day))


def commission_as_of(
    payments: DataFrame,
    deals: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    plan: CommissionPlan = DEFAULT_PLAN,
) -> DataFrame:
    """The statement as it stood on a cutoff day: later payments and refunds unseen."""
    return commission_report(payments_as_of(payments, cutoff), deals, plan)


def commission_restatements(
    payments: DataFrame,
    deals: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    plan: CommissionPlan = DEFAULT_PLAN,
) -> DataFrame:
    """Rep-quarters ending by the cutoff whose final commission changed after it.

    ``AsOf`` and ``Now`` are the two FinalCommission values (null where the row
    is missing) and ``Delta = Now - AsOf`` with a missing value taken as 0.
    """
    in_span = F.col("PaymentDate") <= F.lit(cutoff)
    next_day = F.date_add(F.lit(cutoff), 1).cast("timestamp_ntz")
    late = F.coalesce(F.col("PaymentDate") >= next_day, F.lit(False))
    # One pass over the payments: every payment counts now, and as of the
    # cutoff unless it is dated later. The copy happens before the map-side
    # aggregation, so only one row per deal, quarter and version is shuffled.
    versions = F.when(late, F.array(F.lit("now"))).otherwise(F.array(F.lit("now"), F.lit("asof")))
    tagged = payment_quarter_sums(
        payments.withColumn("Version", F.explode(versions)), plan, ("Version",)
    )
    both = statement_from_ledger(
        ledger_from_sums(tagged, deals, plan, ("Version",)), plan, ("Version",)
    ).filter(in_span)
    j = both.groupBy(*REP_QUARTER).agg(
        F.max(F.when(F.col("Version") == "asof", F.col("FinalCommission"))).alias("AsOf"),
        F.max(F.when(F.col("Version") == "now", F.col("FinalCommission"))).alias("Now"),
    )

    delta = (
        F.coalesce(to_money("Now"), _zero_money()) - F.coalesce(to_money("AsOf"), _zero_money())
    ).cast("double")
    return j.filter(~F.col("AsOf").eqNullSafe(F.col("Now"))).select(
        *REP_QUARTER, "AsOf", "Now", delta.alias("Delta")
    )


def commission_subtotals(payments: DataFrame, deals: DataFrame, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """Paid cash, base commission and clawback by rep, product and quarter, with every subtotal.

    One row for each group of each of the eight levels. ``Level`` names the columns that
    the row is grouped by, joined with a comma, and is empty for the grand total; it tells
    the group of deals without a product from a subtotal over all products. The levels are
    built from one row per rep, product and quarter, so no payment is counted eight times.
    """
    keys = ["OwnerName", "ProductType", "Quarter"]
    ledger = deal_quarter_ledger(payments, deals, plan)
    ledger = ledger.filter("Payments > 0 AND OwnerName IS NOT NULL AND PaymentDate IS NOT NULL")
    finest = ledger.groupBy("OwnerName", "ProductType", F.col("PaymentDate").alias("Quarter")).agg(
        *[F.sum(c).alias(c) for c in ("Paid", "Base", "Clawed")]
    )
    level = F.array_join(F.array_compact(F.array(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])), ",")
    return (
        finest.cube(*keys)
        .agg(level.alias("Level"), *[F.sum(c).cast("double").alias(c) for c in ("Paid", "Base", "Clawed")])
        .select("Level", *keys, "Paid", "Base", "Clawed")
    )


def commission_payouts(payments: DataFrame, deals: DataFrame, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """What each rep is paid at every quarter's end, later refunds taken back from the next payout.

    ``Earned`` is the quarter's commission in the statement of its last day. A refund that
    comes in a later quarter claws back commission that was already paid out; it is taken
    from the payout of the refund's quarter, as ``Adjustment``. Payouts never change later,
    and up to any quarter's end they add up to that day's statement. Quarters without
    either leave no row.

    A deal's commission is clawed back when its first refund comes, so one pass over the
    deal-quarter ledger gives both parts, without a statement for every quarter.
    """
    ledger = deal_quarter_ledger(payments, deals, plan).filter(
        "Payments > 0 AND OwnerName IS NOT NULL AND PaymentDate IS NOT NULL"
    )
    late = F.col("RefundedIn") > F.col("Quarter")
    on_time = ledger.withColumn("DealHasRefund", F.col("DealHasRefund") & ~late).withColumn(
        "Clawed", F.when(F.col("DealHasRefund"), F.col("Base")).otherwise(_zero_money())
    )
    earned = statement_from_ledger(on_time, plan).select(
        "OwnerName", F.col("PaymentDate").alias("PayoutDate"), to_money("FinalCommission").alias("Earned"), _zero_money().alias("Adjustment")
    )
    taken_back = ledger.filter(late).select(
        "OwnerName", quarter_end_of_index("RefundedIn").alias("PayoutDate"), _zero_money().alias("Earned"), (-F.col("Base")).alias("Adjustment")
    )
    both = earned.unionByName(taken_back).groupBy("OwnerName", "PayoutDate").agg(F.sum("Earned").alias("Earned"), F.sum("Adjustment").alias("Adjustment"))
    return both.filter("Earned <> 0 OR Adjustment <> 0").select(
        "OwnerName", "PayoutDate",
        *[F.round(c, 2).cast("double").alias(name) for name, c in (
            ("Earned", F.col("Earned")), ("Adjustment", F.col("Adjustment")), ("Payout", F.col("Earned") + F.col("Adjustment")))],
    )


def commission_overpayments(
    payments: DataFrame, deals: DataFrame, payments_once: DataFrame, plan: CommissionPlan = DEFAULT_PLAN
) -> DataFrame:
    """Rep-quarters whose final commission counts a payment or a deal more than once.

    ``payments_once`` holds the payments without replayed rows. Deal rows of equal
    opportunity, owner and product are one deal. ``Overpaid`` is what the statement
    reports less what it would report without the repeats.
    """
    deals_once = won_deals(deals).dropDuplicates(["OpportunityID", "OwnerName", "ProductType"])
    reported = commission_report(payments, deals, plan).select(*REP_QUARTER, to_money("FinalCommission").alias("Reported"))
    corrected = commission_report(payments_once, deals_once, plan).select(*REP_QUARTER, to_money("FinalCommission").alias("Corrected"))
    # Leaving out repeats never empties a rep-quarter, so both sides hold the same ones.
    both = reported.join(corrected, REP_QUARTER).withColumn("Overpaid", F.col("Reported") - F.col("Corrected"))
    return both.filter(F.abs("Overpaid") >= 0.01).select(
        *REP_QUARTER, *[F.round(c, 2).cast("double").alias(c) for c in ("Reported", "Corrected", "Overpaid")]
    )


def commission_plan_comparison(payments: DataFrame, deals: DataFrame, proposed: CommissionPlan, current: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """Final commission of every statement row under two plans, and what the proposed one adds."""
    now = commission_report(payments, deals, current).select(*REP_QUARTER, F.col("FinalCommission").alias("CurrentCommission"))
    then = commission_report(payments, deals, proposed).select(*REP_QUARTER, F.col("FinalCommission").alias("ProposedCommission"))
    difference = F.round(F.col("ProposedCommission") - F.col("CurrentCommission"), 2)
    return now.join(then, REP_QUARTER).withColumn("Difference", difference)


def rep_refund_exposure(
    payments: DataFrame, deals: DataFrame, statement_date: dt.date, days: int, plan: CommissionPlan = DEFAULT_PLAN
) -> DataFrame:
    """Per rep, base commission paid on deals refunded in the ``days`` before a statement date.

    Payments after the statement date do not count. The few recently refunded deals
    are found first, and only their payments are joined.
    """
    last = F.lit(statement_date)
    refunded_on = F.col("PaymentDate").cast("date")
    recent = refunded_payments(payments).filter((refunded_on <= last) & (refunded_on >= F.date_sub(last, days)))
    exposed = matched_payments(payments, deals).filter((refunded_on <= last) & F.col("OwnerName").isNotNull())
    exposed = exposed.join(refunded_deal_ids(recent), "ExtractedOppID", "left_semi")
    return (
        exposed.withColumn("BaseCommission", plan.base_commission("Amount_payment", "ProductType"))
        .groupBy("OwnerName")
        .agg(F.count_distinct("OpportunityID").alias("RefundedDeals"), money_sum("BaseCommission").alias("ExposedCommission"))
    )
