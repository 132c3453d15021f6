"""Streaming jobs: touches ingest, payment reconciliation, lead scores,
campaign spend and the incremental commission statement.

Each ``start_*`` function starts a query and returns it; ``fmt`` is the
format of the landing files (``parquet`` or ``csv``); ``trigger`` is passed
to ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``
to process what has landed and stop, or ``{"processingTime": "1 minute"}``).
Readers (``current_*``) return the output table as it stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.money import MONEY_TYPE, cost_per_click, to_money
from revlens.functions.rules import DEFAULT_PLAN, DEFAULT_SCORING, CommissionPlan
from revlens.operators import commissions as C
from revlens.operators.cleaning import MISSING_OPPORTUNITY, clean_ad_spend, clean_payments, clean_touches
from revlens.operators.leads import lead_activity, lead_scores
from revlens.operators.reconciliation import reconcile, refunded_payments
from revlens.streaming.changelog import BATCH_COLUMN, append_and_compact, append_changes, committed_rows, current_rows, due
from revlens.streaming.sources import stream_export

DEFAULT_TRIGGER = {"availableNow": True}
# Keyed outputs are compacted into a base snapshot every this many batches.
COMPACT_EVERY = 20


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_touch_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Clean touch export files as they land and append them to a parquet table.

    The file sink's commit log makes every row appear exactly once, even when
    a batch is retried after a restart.
    """
    touches = clean_touches(
        stream_export(spark, source, "marketing_touches", fmt, max_files_per_trigger)
    )
    writer = touches.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, trigger)


def start_payment_reconciliation(
    spark: SparkSession, source: str, deals: DataFrame, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Reconcile payment rows to the fixed won deals as they land, appending each once.

    The batch operator runs unchanged on the stream: a stream-static left
    join on the spread key, so keyless payments never match and never pile
    into one partition. ``deals`` is joined in every micro-batch; pass a
    persisted DataFrame so it is read once per stream.
    """
    pays = clean_payments(
        stream_export(spark, source, "finance_payments", fmt, max_files_per_trigger)
    )
    writer = reconcile(pays, deals).writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, trigger)


def start_refund_touch_links(
    spark: SparkSession, payments_source: str, touches_source: str, target: str, checkpoint: str,
    days: int = 90, max_delay: str | None = None, spread: int = 8,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, fmt: str = "parquet",
) -> StreamingQuery:
    """Link refunds to their deal's marketing touches of the last ``days`` days, as both stream in.

    Either side may come first; both are kept in the join's state, so no link is lost to a
    late row. The state then grows with the input. With ``max_delay`` (such as ``"30
    days"``) Spark drops rows that can find no partner any more, and a row later than that
    may lose its links. Each deal's touches are dealt into ``spread`` parts, which the few
    refunds meet one by one, so that a deal with very many touches fills no single task.
    """
    refunds = refunded_payments(clean_payments(stream_export(spark, payments_source, "finance_payments", fmt, max_files_per_trigger)))
    refunds = refunds.filter("ExtractedOppID IS NOT NULL AND PaymentDate IS NOT NULL")
    touches = clean_touches(stream_export(spark, touches_source, "marketing_touches", fmt, max_files_per_trigger))
    touches = touches.filter((F.col("AssociatedOpportunityID") != MISSING_OPPORTUNITY) & F.col("TouchpointDate").isNotNull())
    refunds = refunds.withColumn("RefundPart", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    touches = touches.withColumn("Part", F.pmod(F.xxhash64("ContactEmail", "TouchpointDate", "CampaignSource", "ActionType"), F.lit(spread)).cast("int"))
    same_deal = (F.col("ExtractedOppID") == F.col("AssociatedOpportunityID")) & (F.col("RefundPart") == F.col("Part"))
    recent = F.expr(f"TouchpointDate >= PaymentDate - INTERVAL {int(days)} DAYS AND TouchpointDate < PaymentDate + INTERVAL 1 DAY")
    if max_delay:
        # Watermarks need an instant; the extra days keep a clock change from dropping a row too early.
        refunds = refunds.withColumn("RefundedAt", F.col("PaymentDate").cast("timestamp")).withWatermark("RefundedAt", max_delay)
        touches = touches.withColumn("TouchedAt", F.col("TouchpointDate").cast("timestamp")).withWatermark("TouchedAt", max_delay)
        recent &= F.expr(f"TouchedAt >= RefundedAt - INTERVAL {int(days) + 1} DAYS AND TouchedAt < RefundedAt + INTERVAL 2 DAYS")
    linked = refunds.join(touches, same_deal & recent).select(
        "PaymentID", F.col("ExtractedOppID").alias("OpportunityID"), "Amount", "PaymentDate",
        "ContactEmail", "TouchpointDate", "CampaignSource", "ActionType",
    )
    return _start(linked.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint, trigger)


LEAD_ACTIVITY_SCHEMA = (
    "ContactEmail string, DemoRequested int, TrialStarted int, ContactUsFormSubmitted int, "
    "PricingPageViewed int, CaseStudyDownloaded int, WebinarAttended int, Touches bigint"
)


def start_lead_scores(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY, fmt: str = "parquet",
) -> StreamingQuery:
    """Keep per-lead activity totals current as touches land.

    A streaming aggregation keeps each lead's flags and touch count in the
    checkpointed state store; every batch appends the leads it changed to a
    changelog, from which :func:`current_lead_scores` reads the scores.
    """
    touches = clean_touches(
        stream_export(spark, source, "marketing_touches", fmt, max_files_per_trigger)
    )
    activity = lead_activity(touches)
    writer = activity.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: append_and_compact(
            spark, df, target, batch_id, ["ContactEmail"], LEAD_ACTIVITY_SCHEMA, compact_every
        )
    )
    return _start(writer, checkpoint, trigger)


def current_lead_scores(spark: SparkSession, target: str) -> DataFrame:
    """``ContactEmail, LeadScore`` over every touch processed so far."""
    activity = current_rows(spark, target, ["ContactEmail"], LEAD_ACTIVITY_SCHEMA)
    return lead_scores(activity, DEFAULT_SCORING)


SPEND_SCHEMA = f"CampaignName string, Spend {MONEY_TYPE}, Impressions bigint, Clicks bigint"


def start_campaign_spend(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY, fmt: str = "parquet",
) -> StreamingQuery:
    """Keep campaign spend totals current as ad rows land (restated days add up)."""
    ads = clean_ad_spend(
        stream_export(spark, source, "ad_spend", fmt, max_files_per_trigger)
    )
    totals = ads.groupBy("CampaignName").agg(
        F.sum(to_money("Spend")).alias("Spend"),
        F.sum("Impressions").alias("Impressions"),
        F.sum("Clicks").alias("Clicks"),
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: append_and_compact(
            spark, df, target, batch_id, ["CampaignName"], SPEND_SCHEMA, compact_every
        )
    )
    return _start(writer, checkpoint, trigger)


def current_campaign_spend(spark: SparkSession, target: str) -> DataFrame:
    """Campaign totals and cost per click over every ad row processed so far."""
    totals = current_rows(spark, target, ["CampaignName"], SPEND_SCHEMA)
    spend = F.col("Spend").cast("double")
    return totals.select(
        "CampaignName",
        spend.alias("TotalSpend"),
        F.col("Impressions").cast("long").alias("TotalImpressions"),
        F.col("Clicks").cast("long").alias("TotalClicks"),
        cost_per_click(spend, F.col("Clicks")).alias("AvgCPC"),
    )


#: Folders that the sums of past payments are dealt into by deal ID, so that a batch reads few of them.
SUM_BUCKETS = 64
SUM_FOLDERS = ("HasRefund", "Bucket")


def _sums_schema(plan: CommissionPlan) -> str:
    bases = ", ".join(f"base_{i} double" for i in range(len(plan.price_list())))
    return (
        f"ExtractedOppID string, Quarter int, Paid {MONEY_TYPE}, Payments bigint, "
        f"Refunded {MONEY_TYPE}, Refunds bigint, {bases}, HasRefund boolean, Bucket int"
    )


TOTALS_SCHEMA = (
    f"OwnerName string, PaymentDate date, Paid {MONEY_TYPE}, Base {MONEY_TYPE}, Clawed {MONEY_TYPE}, "
    f"Refunded {MONEY_TYPE}, Payments bigint, Refunds bigint, Flagged bigint"
)


def _in_folders(sums: DataFrame) -> DataFrame:
    """Payment sums with the columns that name their folder, each folder written by few tasks."""
    return sums.withColumns({
        "HasRefund": F.col("Refunds") > 0,
        "Bucket": F.pmod(F.xxhash64("ExtractedOppID"), F.lit(SUM_BUCKETS)).cast("int"),
    }).hint("rebalance", *[F.col(c) for c in SUM_FOLDERS])


def _ledger_change(batch: DataFrame, past: DataFrame, deals: DataFrame, plan: CommissionPlan) -> DataFrame:
    """What a batch of payment sums adds to the exact sums of each rep and quarter.

    Most deals only add their new payments. The first refund of a deal also claws back
    what it earned before, so for these few deals the ledger of their past payments is
    taken off and put back with the refund. ``past`` holds the sums of earlier batches.
    """
    reached = batch.agg(
        F.collect_set("Bucket").alias("any"), F.collect_set(F.when(F.col("HasRefund"), F.col("Bucket"))).alias("refunds")
    ).first()
    refunded_before = (
        past.filter(F.col("HasRefund") & F.col("Bucket").isin(reached["any"]))
        .join(batch.select("ExtractedOppID"), "ExtractedOppID", "left_semi")
        .select("ExtractedOppID").distinct()
    )
    first_refunds = batch.filter("HasRefund").join(refunded_before, "ExtractedOppID", "left_anti")
    restated = past.filter(~F.col("HasRefund") & F.col("Bucket").isin(reached["refunds"])).join(
        first_refunds, "ExtractedOppID", "left_semi"
    )
    # An undated refund of nothing flags a deal's new payments and lands in no quarter.
    flags = refunded_before.select("ExtractedOppID", F.lit(0).alias("Payments"), F.lit(1).alias("Refunds"), F.lit(1).alias("Sign"))
    parts = (
        batch.withColumn("Sign", F.lit(1))
        .unionByName(restated.withColumn("Sign", F.explode(F.array(F.lit(1), F.lit(-1)))))
        .unionByName(flags, allowMissingColumns=True)
    )
    sums = C.rep_quarter_sums(C.ledger_from_sums(parts, deals, plan, ("Sign",)), ("Sign",))
    values = [c for c in sums.columns if c not in (*C.REP_QUARTER, "Sign")]
    return sums.select(*C.REP_QUARTER, *[F.when(F.col("Sign") > 0, F.col(c)).otherwise(-F.col(c)).alias(c) for c in values])


def _upsert_totals(
    spark: SparkSession, payments: DataFrame, batch_id: int, deals: DataFrame,
    target: str, plan: CommissionPlan, compact_every: int,
) -> None:
    """One micro-batch of the incremental statement.

    The batch's change is added to the totals of the rep-quarters it reaches, as they
    stood before the batch; a batch that is run again so writes the same rows again.
    """
    sums_dir, totals_dir, schema = f"{target}/sums", f"{target}/totals", _sums_schema(plan)
    batch = _in_folders(C.payment_quarter_sums(payments, plan)).persist()
    past = committed_rows(spark, sums_dir, schema, before=batch_id, partitioned=True).drop(BATCH_COLUMN)
    change = _ledger_change(batch, past, deals, plan).withColumn("Reached", F.lit(True))
    totals = current_rows(spark, totals_dir, C.REP_QUARTER, TOTALS_SCHEMA, before=batch_id).withColumn("Reached", F.lit(False))
    values = [c for c in totals.columns if c not in (*C.REP_QUARTER, "Reached")]
    upserted = (
        totals.unionByName(change).groupBy(*C.REP_QUARTER)
        .agg(*[F.sum(c).alias(c) for c in values], F.max("Reached").alias("Reached"))
        .filter("Reached").drop("Reached")
    )
    append_and_compact(spark, upserted, totals_dir, batch_id, C.REP_QUARTER, TOTALS_SCHEMA, compact_every)
    append_changes(batch, sums_dir, batch_id, partition_by=SUM_FOLDERS)
    batch.unpersist()
    if due(batch_id, compact_every):
        added = committed_rows(spark, sums_dir, schema, before=batch_id + 1, partitioned=True)
        added = added.groupBy("ExtractedOppID", "Quarter").agg(
            *[F.sum(c).alias(c) for c in batch.columns if c not in ("ExtractedOppID", "Quarter", *SUM_FOLDERS)]
        )
        append_changes(_in_folders(added), sums_dir, batch_id, "base", SUM_FOLDERS)


def start_incremental_commission(
    spark: SparkSession, source: str, deals: DataFrame, target: str, checkpoint: str,
    plan: CommissionPlan = DEFAULT_PLAN,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY, fmt: str = "parquet",
) -> StreamingQuery:
    """Keep the commission statement current as payment files land.

    Each batch upserts the totals of the rep-quarters that its payments and refunds
    reach, restating earlier quarters when a late refund flags a deal. Of past payments
    it reads which of its deals were refunded, and the sums of deals refunded for the
    first time. ``deals`` is a fixed table, read in every micro-batch; pass a persisted
    DataFrame.
    """
    pays = clean_payments(
        stream_export(spark, source, "finance_payments", fmt, max_files_per_trigger)
    )
    writer = pays.writeStream.foreachBatch(
        lambda df, batch_id: _upsert_totals(
            spark, df, batch_id, deals, target, plan, compact_every
        )
    )
    return _start(writer, checkpoint, trigger)


def current_commission(spark: SparkSession, target: str, plan: CommissionPlan = DEFAULT_PLAN) -> DataFrame:
    """The incremental statement as it stands, under the plan that its stream was started with."""
    return C.statement_from_sums(current_rows(spark, f"{target}/totals", C.REP_QUARTER, TOTALS_SCHEMA), plan)
