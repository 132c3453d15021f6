"""Receivables jobs over a folder of exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import receivables as R
from revlens.plans import tables as T


def time_to_first_payment(spark: SparkSession, data_dir: str, statement_date: dt.date = R.STATEMENT_DATE) -> DataFrame:
    """Share of won deals still unpaid after each number of days, per quarter of close."""
    return R.time_to_first_payment(T.payments(spark, data_dir), T.deals(spark, data_dir), statement_date)


def receivables_aging(spark: SparkSession, data_dir: str, statement_date: dt.date = R.STATEMENT_DATE) -> DataFrame:
    """What each customer still owes and for how long."""
    return R.receivables_aging(T.payments(spark, data_dir), T.deals(spark, data_dir), statement_date)
