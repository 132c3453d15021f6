"""The nightly run: ingest the four exports, then write the three reports.

Layout under the output folder::

    runs/<run_id>/clean/<table>/            cleaned tables (parquet)
    runs/<run_id>/clean/rejected_input_rows/  quarantine of dropped rows
    runs/<run_id>/reports/<report>/         CSV with a header row
    published/<run_id>/                     written last: the run is complete

Writing the cleaned tables first validates every input (a malformed date
fails the run there) and cuts the lineage, so the reports read typed
columns instead of re-parsing text. A run becomes visible only when its
``published`` entry exists, and :func:`latest_published_run` always points to
the run published last: a failed run leaves earlier output in place and
its own output unpublished, and can be tried again under its id. Nothing is deleted; old runs can be expired by
the storage's retention rules.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.commissions import commission_report
from revlens.operators.leads import lead_order, lead_score_report
from revlens.operators.marketing import marketing_roi_report
from revlens.plans.ingest import write_clean_tables
from revlens.plans.workspace import new_work_dir
from revlens.sources.reports import write_csv_report

RUN_RESULT_SCHEMA = "Report string, RowsWritten bigint"


def new_run_id() -> str:
    """A name for one run; later runs sort after earlier ones."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def run_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Run the whole nightly job from ``input_dir`` into ``output_dir``.

    ``fmt`` is the exports' format (``parquet`` or ``csv``; found in the folder
    when not given). Returns one row
    per report written: ``Report`` and ``RowsWritten``, the number of data
    rows in its CSV output.
    """
    run_id = run_id or new_run_id()
    if _exists(spark, f"{output_dir.rstrip('/')}/runs/{run_id}"):
        run_id = f"{run_id}.{uuid.uuid4().hex[:8]}"  # another attempt at the same run
    run_dir = f"{output_dir.rstrip('/')}/runs/{run_id}"
    clean = write_clean_tables(spark, input_dir, f"{run_dir}/clean", fmt)
    deals = spark.read.parquet(clean["crm_deals"])
    payments = spark.read.parquet(clean["finance_payments"])
    touches = spark.read.parquet(clean["marketing_touches"])
    ads = spark.read.parquet(clean["ad_spend"])
    reports = {
        "commission_report": (
            commission_report(payments, deals), ["OwnerName", "PaymentDate"]
        ),
        "marketing_roi_report": (marketing_roi_report(deals, ads), ["CampaignName"]),
        "lead_score_report": (lead_score_report(touches), lead_order()),
    }
    counts = []
    for name, (df, order) in reports.items():
        counts.append((name, write_csv_report(df, f"{run_dir}/reports/{name}", order_by=order)))
    result = spark.createDataFrame(counts, RUN_RESULT_SCHEMA)
    result.withColumn("RunId", F.lit(run_id)).coalesce(1).write.parquet(
        f"{output_dir.rstrip('/')}/published/{run_id}"
    )
    return result


def latest_published_run(spark: SparkSession, output_dir: str) -> str | None:
    """Folder of the run published last, whatever its name; None when no run has completed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{output_dir.rstrip('/')}/published/*/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    runs = sorted((s.getModificationTime(), s.getPath().getParent().getName()) for s in statuses)
    return f"{output_dir.rstrip('/')}/runs/{runs[-1][1]}" if runs else None


def full_report_run_in_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run over ``data_dir``, writing into a new folder under the
    session's checkpoint root."""
    return run_reports(spark, data_dir, new_work_dir(spark, "full_report_run"))
