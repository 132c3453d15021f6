"""Report sinks as jobs: write one report as CSV into a new folder under the
session's checkpoint root and return what was written, read back with the
report's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.leads import lead_order
from revlens.plans import commission, leads, marketing
from revlens.plans.workspace import new_work_dir
from revlens.sources.reports import read_csv_report, write_csv_report


def _write_and_read_back(spark, df: DataFrame, job: str, order) -> DataFrame:
    path = f"{new_work_dir(spark, job)}/report"
    write_csv_report(df, path, order_by=order)
    return read_csv_report(spark, path, df.schema)


def write_commission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commission statement written as CSV part files, ordered by rep and quarter across the files."""
    df = commission.commission_report(spark, data_dir)
    return _write_and_read_back(spark, df, "write_commission_report", ["OwnerName", "PaymentDate"])


def write_roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing ROI report written as CSV part files, ordered by campaign across the files."""
    df = marketing.marketing_roi_report(spark, data_dir)
    return _write_and_read_back(spark, df, "write_roi_report", ["CampaignName"])


def write_lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lead scores written as CSV part files, best first across the files."""
    df = leads.lead_score_report(spark, data_dir)
    return _write_and_read_back(spark, df, "write_lead_scores", lead_order())


def write_reconciled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every succeeded payment with the won deal it names, written as a parquet table."""
    path = f"{new_work_dir(spark, 'write_reconciled_payments')}/reconciled_payments"
    df = commission.reconcile_payments(spark, data_dir)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
