"""The current results at one fixed place, replaced by every run.

Layout under the output folder::

    current/<table>/          what readers use: the results of the last good run
    runs/<run_id>/<table>/    a run that is still writing, or has failed
    replaced/<run_id>/        the results that this run took the place of

A run first writes all its tables into a folder of its own. Only when the last one
is complete does that folder take the place of ``current``, by two renames, so readers
get all tables of one run, and a run that fails before leaves them as they were. Should
a run die between the two renames, the next one first puts the old results back. Nothing
is deleted; replaced and failed runs can be expired by the storage's retention rules.
The storage must be able to rename a folder, as HDFS and local disks can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.money import money_sum
from revlens.operators.commissions import commission_report
from revlens.operators.leads import lead_order, lead_score_report
from revlens.operators.marketing import marketing_roi_report
from revlens.operators.reconciliation import reconcile
from revlens.plans import tables as T
from revlens.plans.nightly import new_run_id
from revlens.plans.workspace import checkpoint_root
from revlens.sources.reports import read_csv_report, write_csv_report

#: Published table -> the column whose total is reported.
TOTALS = {
    "reconcile_payments": "Amount_payment",
    "commission_report": "FinalCommission",
    "marketing_roi_report": "TotalSpend",
    "lead_score_report": "LeadScore",
}


class _Folders:
    """Renames below the output folder, on whatever storage it lies."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(f"{self.root}/{name}"))

    def names(self, pattern: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self._fs.globStatus(self._path(f"{self.root}/{pattern}")) or [])

    def rename(self, old: str, new: str) -> None:
        target = self._path(f"{self.root}/{new}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(f"{self.root}/{old}"), target):
            raise OSError(f"could not rename {old} to {new} in {self.root}")


def _restore(folders: _Folders) -> None:
    """Put the last good results back if a run died while it replaced them."""
    replaced = folders.names("replaced/*")
    if replaced and not folders.exists("current"):
        folders.rename(f"replaced/{replaced[-1]}", "current")


def publish_results(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the reconciled payments and the three reports, and make them the current ones.

    Returns ``TableName, Rows, Total`` for each table as a reader finds it afterwards.
    Runs into one output folder must follow one another.
    """
    folders, run_id = _Folders(spark, output_dir), new_run_id()
    _restore(folders)
    deals, payments = T.deals(spark, data_dir), T.payments(spark, data_dir)
    results = {
        "reconcile_payments": reconcile(payments, deals),
        "commission_report": commission_report(payments, deals),
        "marketing_roi_report": marketing_roi_report(deals, T.ad_spend(spark, data_dir)),
        "lead_score_report": lead_score_report(T.touches(spark, data_dir)),
    }
    orders = {
        "commission_report": ["OwnerName", "PaymentDate"],
        "marketing_roi_report": ["CampaignName"],
        "lead_score_report": lead_order(),
    }
    for name, rows in results.items():
        path = f"{folders.root}/runs/{run_id}/{name}"
        if name in orders:
            write_csv_report(rows, path, order_by=orders[name])
        else:
            rows.write.parquet(path)
    if folders.exists("current"):
        folders.rename("current", f"replaced/{run_id}")
    try:
        folders.rename(f"runs/{run_id}", "current")
    except Exception:
        _restore(folders)
        raise
    found = []
    for name, column in TOTALS.items():
        path, schema = f"{folders.root}/current/{name}", results[name].schema
        table = read_csv_report(spark, path, schema) if name in orders else spark.read.schema(schema).parquet(path)
        found.append((name, *table.agg(F.count(F.lit(1)), F.coalesce(money_sum(column), F.lit(0.0))).first()))
    return spark.createDataFrame(found, "TableName string, Rows bigint, Total double")


def publish_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results over ``data_dir`` at their fixed place under the session's checkpoint root."""
    return publish_results(spark, data_dir, f"{checkpoint_root(spark)}/revlens/results")
