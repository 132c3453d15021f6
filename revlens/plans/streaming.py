"""Streaming jobs run over a folder of exports.

Each function streams one export into a new working folder under the
session's checkpoint root (processing everything available, then stopping)
and returns the job's output table as it stands afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from revlens.plans import tables as T
from revlens.plans.workspace import new_work_dir
from revlens.streaming import jobs as J
from revlens.streaming.sources import landing_glob


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fixed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned deals, kept (memory, then disk) while a stream joins every
    micro-batch to them, so they are read and cleaned once per stream."""
    return T.deals(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def _landing(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """The export as a streaming source path, and its file format."""
    fmt = T.export_format(spark, data_dir, table)
    return landing_glob(data_dir, table, fmt), fmt


def ingest_touches_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches cleaned by the streaming ingest and appended to a table."""
    work = new_work_dir(spark, "ingest_touches_streaming")
    source, fmt = _landing(spark, data_dir, "marketing_touches")
    _run(J.start_touch_ingest(spark, source, f"{work}/touches", f"{work}/checkpoint", fmt=fmt))
    return spark.read.parquet(f"{work}/touches")


def payment_reconciliation_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments reconciled by the streaming job."""
    work = new_work_dir(spark, "payment_reconciliation_streaming")
    source, fmt = _landing(spark, data_dir, "finance_payments")
    deals = _fixed_deals(spark, data_dir)
    try:
        _run(J.start_payment_reconciliation(
            spark, source, deals, f"{work}/reconciled", f"{work}/checkpoint", fmt=fmt
        ))
    finally:
        deals.unpersist()
    return spark.read.parquet(f"{work}/reconciled")


def refund_touches_streaming(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Refunds linked to their deal's recent touches, both read as streams."""
    work = new_work_dir(spark, "refund_touches_streaming")
    payments, fmt = _landing(spark, data_dir, "finance_payments")
    touches, _ = _landing(spark, data_dir, "marketing_touches")
    _run(J.start_refund_touch_links(spark, payments, touches, f"{work}/links", f"{work}/checkpoint", days, fmt=fmt))
    return spark.read.parquet(f"{work}/links")


def lead_scores_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead scores kept current by the streaming job."""
    work = new_work_dir(spark, "lead_scores_streaming")
    source, fmt = _landing(spark, data_dir, "marketing_touches")
    _run(J.start_lead_scores(spark, source, f"{work}/activity", f"{work}/checkpoint", fmt=fmt))
    return J.current_lead_scores(spark, f"{work}/activity")


def campaign_spend_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign spend totals kept current by the streaming job."""
    work = new_work_dir(spark, "campaign_spend_streaming")
    source, fmt = _landing(spark, data_dir, "ad_spend")
    _run(J.start_campaign_spend(spark, source, f"{work}/totals", f"{work}/checkpoint", fmt=fmt))
    return J.current_campaign_spend(spark, f"{work}/totals")


def commission_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission statement kept current by the incremental streaming job."""
    work = new_work_dir(spark, "commission_report_incremental")
    source, fmt = _landing(spark, data_dir, "finance_payments")
    deals = _fixed_deals(spark, data_dir)
    try:
        _run(J.start_incremental_commission(
            spark, source, deals, f"{work}/commission", f"{work}/checkpoint", fmt=fmt
        ))
    finally:
        deals.unpersist()
    return J.current_commission(spark, f"{work}/commission")
