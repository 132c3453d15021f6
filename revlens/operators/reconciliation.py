"""Reconciliation of payments to CRM deals through IDs found in descriptions.

Row-level outputs (the reconciled table, the audit, unmatched payments) keep
every payment row. Summaries aggregate payments *before* joining them to
deals, so a deal ID named by a huge share of payments, or the mass of
payments with no ID at all, never becomes one oversized shuffle partition.

Rows without an extracted ID cannot match, but a null join key would send all
of them to one partition. Row-level joins therefore join on a *spread key*:
the ID where there is one, else a hash bucket of the row, with the join
condition also requiring a real ID. Keyless rows spread evenly, never match,
and the payments are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import (
    quarter_end,
    quarter_end_of_index,
    quarter_index,
    quarter_label_of_index,
)
from revlens.functions.ids import extract_opportunity_id
from revlens.functions.money import money_times, round_ratio, to_money
from revlens.functions.rules import DEFAULT_PLAN, CommissionPlan

WON_STAGE = "Closed Won"
SUCCEEDED = "succeeded"
REFUNDED = "refunded"

RECONCILED_COLUMNS = [
    "PaymentID", "Amount_payment", "PaymentDate", "Description", "Status", "ExtractedOppID",
    "OpportunityID", "AccountName", "Amount_deal", "CloseDate", "OwnerName", "StageName",
    "ProductType", "LeadSource",
]


def won_deals(deals: DataFrame) -> DataFrame:
    """Deals whose StageName is exactly ``'Closed Won'``."""
    return deals.filter(F.col("StageName") == F.lit(WON_STAGE))


def succeeded_payments(payments: DataFrame) -> DataFrame:
    """Payments whose Status is exactly ``'succeeded'``."""
    return payments.filter(F.col("Status") == F.lit(SUCCEEDED))


def refunded_payments(payments: DataFrame) -> DataFrame:
    """Payments whose Status is exactly ``'refunded'`` (``failed`` is in neither set)."""
    return payments.filter(F.col("Status") == F.lit(REFUNDED))


def refunded_deal_ids(payments: DataFrame) -> DataFrame:
    """Distinct non-null deal IDs named by at least one refund."""
    return (
        refunded_payments(payments)
        .select("ExtractedOppID")
        .filter(F.col("ExtractedOppID").isNotNull())
        .distinct()
    )


def with_spread_key(df: DataFrame, key: str) -> DataFrame:
    """Adds ``_spread``, a hash of the key, or of the whole row when the key is null.

    Joined on the key and this hash together, rows without a key are dealt evenly
    over all partitions. Two join keys also make Spark shuffle both sides anew for
    this join, and only then can it split a partition that one hot key fills.
    """
    return df.withColumn("_spread", F.when(F.col(key).isNull(), F.xxhash64(*df.columns)).otherwise(F.xxhash64(key)))


def _spread_join(left: DataFrame, key: str, right: DataFrame, right_key: str, how: str) -> DataFrame:
    cond = (left[key] == right[right_key]) & (left["_spread"] == F.xxhash64(right[right_key]))
    return left.join(right, cond, how)


def _deal_side(deals: DataFrame) -> DataFrame:
    return won_deals(deals).select(
        "OpportunityID", "AccountName", F.col("Amount").alias("Amount_deal"), "CloseDate",
        "OwnerName", "StageName", "ProductType", "LeadSource",
    )


def reconcile(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Every succeeded payment joined to the won deal rows its ExtractedOppID names.

    A payment matching no won deal keeps one row with null deal columns;
    repeated payment or deal rows multiply as a join does. The payment's
    Amount becomes ``Amount_payment`` and the deal's ``Amount_deal``.
    """
    pays = with_spread_key(
        succeeded_payments(payments).withColumnRenamed("Amount", "Amount_payment"), "ExtractedOppID"
    )
    return _spread_join(pays, "ExtractedOppID", _deal_side(deals), "OpportunityID", "left").select(RECONCILED_COLUMNS)


def matched_payments(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Reconciled rows that found a won deal (an inner join: keyless rows are
    dropped before the shuffle)."""
    pays = succeeded_payments(payments).withColumnRenamed("Amount", "Amount_payment")
    keyed = pays.filter(F.col("ExtractedOppID").isNotNull())
    deal_side = _deal_side(deals)
    joined = keyed.join(deal_side, keyed["ExtractedOppID"] == deal_side["OpportunityID"], "inner")
    return joined.select(RECONCILED_COLUMNS)


def attribute_refunds(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Refunds paired with every won deal row their ExtractedOppID names, to find
    the rep who owns each refund; refunds without a pair are left out."""
    refunds = refunded_payments(payments).withColumnRenamed("Amount", "Amount_payment")
    keyed = refunds.filter(F.col("ExtractedOppID").isNotNull())
    deal_side = _deal_side(deals)
    joined = keyed.join(deal_side, keyed["ExtractedOppID"] == deal_side["OpportunityID"], "inner")
    return joined.select(RECONCILED_COLUMNS)


def payment_audit(
    payments: DataFrame, deals: DataFrame, plan: CommissionPlan = DEFAULT_PLAN
) -> DataFrame:
    """Per reconciled payment: its base commission and whether its deal had a refund.

    BaseCommission is 0 for unmatched payments, else ``round_cents(amount * rate)``.
    DealHasRefund is true when some refund names the matched deal; never null.
    The refund mark is put on the deals first, so the payments are shuffled once.
    """
    pays = with_spread_key(
        succeeded_payments(payments).withColumnRenamed("Amount", "Amount_payment"), "ExtractedOppID"
    )
    refunded = refunded_deal_ids(payments).select(
        F.col("ExtractedOppID").alias("RefundedID"), F.lit(True).alias("AnyRefund")
    )
    won = won_deals(deals).select("OpportunityID", "OwnerName", "ProductType")
    deal_side = won.join(refunded, won["OpportunityID"] == refunded["RefundedID"], "left").drop("RefundedID")
    matched = _spread_join(pays, "ExtractedOppID", deal_side, "OpportunityID", "left")
    has_deal = F.col("OpportunityID").isNotNull()
    return matched.select(
        "PaymentID",
        "OpportunityID",
        "Amount_payment",
        "ProductType",
        F.when(has_deal, plan.base_commission("Amount_payment", "ProductType"))
        .otherwise(F.lit(0.0))
        .alias("BaseCommission"),
        (has_deal & F.coalesce(F.col("AnyRefund"), F.lit(False))).alias("DealHasRefund"),
    )


def unmatched_payments(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Succeeded payments that no won deal row claims, with their payment columns.

    Covers a missing ID, an unknown ID and an ID of a lost or dropped deal.
    """
    cols = ["PaymentID", "Amount", "PaymentDate", "Description", "Status", "ExtractedOppID"]
    pays = with_spread_key(succeeded_payments(payments), "ExtractedOppID")
    won_ids = won_deals(deals).select("OpportunityID")
    return _spread_join(pays, "ExtractedOppID", won_ids, "OpportunityID", "left_anti").select(cols)


def unattributed_refunds(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Refunds whose ExtractedOppID is null or names no won deal."""
    cols = ["PaymentID", "Amount", "PaymentDate", "Description", "ExtractedOppID"]
    refunds = with_spread_key(refunded_payments(payments), "ExtractedOppID")
    won_ids = won_deals(deals).select("OpportunityID")
    return _spread_join(refunds, "ExtractedOppID", won_ids, "OpportunityID", "left_anti").select(cols)


def won_deal_copies(deals: DataFrame) -> DataFrame:
    """Per won OpportunityID: how many won rows carry it and the smallest owner."""
    return won_deals(deals).groupBy("OpportunityID").agg(
        F.count(F.lit(1)).alias("Copies"), F.min("OwnerName").alias("MinOwner")
    )


def reconciliation_counts(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """One row: reconciled rows processed, left unmatched, and flagged for clawback.

    Computed from per-ID payment counts, so no payment row is shuffled: a
    payment contributes ``max(1, copies)`` reconciled rows, unmatched when
    there are no copies, and ``copies`` flagged rows when a refund names it.
    """
    per_id = (
        succeeded_payments(payments)
        .groupBy("ExtractedOppID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    copies = won_deal_copies(deals)
    refunded = refunded_deal_ids(payments).withColumn("AnyRefund", F.lit(True))
    j = per_id.join(copies, per_id["ExtractedOppID"] == copies["OpportunityID"], "left").join(
        refunded, "ExtractedOppID", "left"
    )
    c = F.coalesce(F.col("Copies"), F.lit(0))
    return j.agg(
        F.coalesce(F.sum(F.col("n") * F.greatest(c, F.lit(1))), F.lit(0)).cast("long").alias("Processed"),
        F.coalesce(F.sum(F.when(c == 0, F.col("n"))), F.lit(0)).cast("long").alias("Unmatched"),
        F.coalesce(
            F.sum(F.when(F.col("AnyRefund") & (c > 0), F.col("n") * c)), F.lit(0)
        ).cast("long").alias("RefundFlagged"),
    )


def reconciliation_by_quarter(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Per payment quarter: reconciled rows, matched rows and matched/unmatched amounts.

    Each reconciled row counts as it stands, so a payment matching two copies
    of a deal counts twice. Payments are summed per ID and quarter before the
    join to deal copy counts.
    """
    per_key = (
        succeeded_payments(payments)
        .filter(F.col("PaymentDate").isNotNull())
        .groupBy("ExtractedOppID", quarter_index("PaymentDate").alias("Quarter"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(to_money("Amount")).alias("amount"))
    )
    copies = won_deal_copies(deals)
    j = per_key.join(copies, per_key["ExtractedOppID"] == copies["OpportunityID"], "left")
    c = F.coalesce(F.col("Copies"), F.lit(0))
    matched = c > 0
    return j.groupBy(quarter_end_of_index("Quarter").alias("PaymentDate")).agg(
        F.sum(F.col("n") * F.greatest(c, F.lit(1))).cast("long").alias("Rows"),
        F.coalesce(F.sum(F.when(matched, F.col("n") * c)), F.lit(0)).cast("long").alias("Matched"),
        F.coalesce(F.sum(F.when(matched, money_times(F.col("amount"), c))), F.lit(0)).cast("double").alias("MatchedAmount"),
        F.coalesce(F.sum(F.when(~matched, F.col("amount"))), F.lit(0)).cast("double").alias("UnmatchedAmount"),
    )


def payments_per_deal(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Per matched deal: total paid, smallest owner and the payments' quarter labels.

    PaymentQuarter lists one ``yyyyQn`` label per reconciled row with a date,
    sorted and joined with ``','``. Payments are first counted per deal and
    quarter, so the per-deal list is built from at most one entry per quarter.
    """
    keyed = succeeded_payments(payments).filter(F.col("ExtractedOppID").isNotNull())
    per_key = keyed.groupBy("ExtractedOppID", quarter_index("PaymentDate").alias("Quarter")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_money("Amount")).alias("amount")
    ).withColumn("Label", quarter_label_of_index("Quarter"))
    copies = won_deal_copies(deals)
    j = per_key.join(copies, per_key["ExtractedOppID"] == copies["OpportunityID"], "inner")
    entry = F.when(
        F.col("Label").isNotNull(), F.struct("Label", (F.col("n") * F.col("Copies")).alias("k"))
    )
    grouped = j.groupBy("OpportunityID").agg(
        F.sum(money_times(F.col("amount"), F.col("Copies"))).cast("double").alias("TotalPaid"),
        F.min("MinOwner").alias("OwnerName"),
        F.array_sort(F.collect_list(entry)).alias("labels"),
    )
    quarters = F.array_join(
        F.flatten(F.transform("labels", lambda e: F.array_repeat(e["Label"], e["k"].cast("int")))),
        ",",
    )
    return grouped.select(
        "OpportunityID", "TotalPaid", "OwnerName", F.coalesce(quarters, F.lit("")).alias("PaymentQuarter")
    )


def deal_collection_status(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Per won deal row: booked amount against cash collected and refunded.

    Payment sums are computed per ID first and then attached to every copy
    of the deal, so copies get equal figures.
    """
    per_id = (
        payments.filter(
            F.col("ExtractedOppID").isNotNull() & F.col("Status").isin(SUCCEEDED, REFUNDED)
        )
        .groupBy("ExtractedOppID")
        .agg(
            F.sum(F.when(F.col("Status") == SUCCEEDED, to_money("Amount"))).alias("collected"),
            F.sum(F.when(F.col("Status") == REFUNDED, to_money("Amount"))).alias("refunded"),
            F.count_if(F.col("Status") == SUCCEEDED).alias("n"),
        )
    )
    won = won_deals(deals).select("OpportunityID", "OwnerName", F.col("Amount").alias("BookedAmount"))
    j = won.join(per_id, won["OpportunityID"] == per_id["ExtractedOppID"], "left")
    return j.select(
        "OpportunityID",
        "OwnerName",
        "BookedAmount",
        F.coalesce(F.col("collected"), F.lit(0)).cast("double").alias("Collected"),
        F.coalesce(F.col("refunded"), F.lit(0)).cast("double").alias("Refunded"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("Payments"),
    )


def opportunity_id_extraction(payments: DataFrame) -> DataFrame:
    """Each distinct non-null Description, the ID extracted from it and its row count.

    Grouping comes first, so the regex runs once per distinct text.
    """
    return (
        payments.filter(F.col("Description").isNotNull())
        .groupBy("Description")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .select("Description", extract_opportunity_id("Description").alias("ExtractedOppID"), "Rows")
    )


REFUND_PREFIX = "REFUND "


def refund_payment_links(payments: DataFrame) -> DataFrame:
    """Per refund row: how many earlier payments it can be refunding, and its depth.

    The target text is the Description with one leading ``'REFUND '`` removed.
    Candidates are payments of any status with exactly that Description, the
    same Amount and a PaymentDate not after the refund's. Depth counts the
    leading ``'REFUND '`` prefixes.

    Candidate payments are counted per (text, amount, day), and the refunds'
    (text, amount, day) keys join them in one stream per (text, amount),
    ordered by day with candidates first. A running sum then gives each refund
    day the number of candidates on or before it: no pairs are formed, and a
    window partition holds at most one row per distinct day.
    """
    refunds = refunded_payments(payments).withColumn(
        "Target",
        F.when(
            F.col("Description").startswith(REFUND_PREFIX),
            F.substring(F.col("Description"), len(REFUND_PREFIX) + 1, 1 << 30),
        ),
    )
    candidate_days = (
        payments.filter(F.col("PaymentDate").isNotNull() & F.col("Description").isNotNull())
        .groupBy(F.col("Description").alias("Text"), "Amount", F.col("PaymentDate").alias("Day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("IsRefund", F.lit(False))
    )
    refund_days = (
        refunds.filter(F.col("Target").isNotNull() & F.col("PaymentDate").isNotNull())
        .select(F.col("Target").alias("Text"), "Amount", F.col("PaymentDate").alias("Day"))
        .distinct()
        .withColumns({"n": F.lit(0).cast("long"), "IsRefund": F.lit(True)})
    )
    upto_day = (
        Window.partitionBy("Text", "Amount")
        .orderBy("Day", "IsRefund")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        candidate_days.unionByName(refund_days)
        .withColumn("Candidates", F.sum("n").over(upto_day))
        .filter(F.col("IsRefund"))
        .select(
            F.col("Text").alias("cTarget"),
            F.col("Amount").alias("cAmount"),
            F.col("Day").alias("cRefundDate"),
            "Candidates",
        )
    )
    depth = F.length(F.regexp_extract(F.col("Description"), r"^((REFUND )*)", 1)) / F.lit(
        len(REFUND_PREFIX)
    )
    spread = with_spread_key(refunds, "Target")
    cond = (
        (spread["Target"] == found["cTarget"])
        & (spread["_spread"] == F.xxhash64(found["cTarget"]))
        & (spread["Amount"] == found["cAmount"])
        & (spread["PaymentDate"] == found["cRefundDate"])
    )
    linked = spread.join(found, cond, "left")
    return linked.select(
        "PaymentID",
        "Amount",
        "PaymentDate",
        F.coalesce(F.col("Candidates"), F.lit(0)).cast("long").alias("Candidates"),
        F.coalesce(depth, F.lit(0)).cast("int").alias("Depth"),
    )


def payment_delay_by_rep(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """How quickly won deals get paid, per rep and close quarter.

    One row per OwnerName and quarter of CloseDate over won deal rows with
    both set (repeated rows count each time). ``Deals`` counts them,
    ``PaidDeals`` those with a dated succeeded payment naming them;
    ``AvgDaysToFirstPayment`` averages, over paid rows, the days from close
    to the first payment (negative when paid early), rounded half-even to
    cents, and ``MaxDaysToLastPayment`` is the longest wait for a last
    payment. Payments are reduced to first and last dates per deal ID before
    the join.
    """
    per_id = (
        succeeded_payments(payments)
        .filter(F.col("ExtractedOppID").isNotNull() & F.col("PaymentDate").isNotNull())
        .groupBy("ExtractedOppID")
        .agg(F.min("PaymentDate").alias("first"), F.max("PaymentDate").alias("last"))
    )
    won = won_deals(deals).filter(F.col("OwnerName").isNotNull() & F.col("CloseDate").isNotNull())
    j = won.join(per_id, won["OpportunityID"] == per_id["ExtractedOppID"], "left")
    to_first = F.datediff(F.col("first"), F.col("CloseDate"))
    to_last = F.datediff(F.col("last"), F.col("CloseDate"))
    return j.groupBy("OwnerName", quarter_end("CloseDate").alias("CloseQuarter")).agg(
        F.count(F.lit(1)).alias("Deals"),
        F.count("first").alias("PaidDeals"),
        round_ratio(F.avg(to_first)).alias("AvgDaysToFirstPayment"),
        F.max(to_last).alias("MaxDaysToLastPayment"),
    )
