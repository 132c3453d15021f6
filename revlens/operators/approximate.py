"""Approximate aggregates for dashboards that run on every load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.reconciliation import won_deals

# Relative rank error of 1/10000: far inside a 1% rank tolerance, and exact
# for groups small enough that the summary is never compressed.
QUANTILE_ACCURACY = 10000


def approx_deal_amount_quantiles(deals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per rep: won deal count with the approximate median and 90th percentile amount.

    Each value is an Amount of the rep's deals at (about) rank ``ceil(p * n)``.
    The quantile summary is a bounded, mergeable buffer, so a rep owning a large
    share of all deals is summarised map-side like any other.
    """
    q = F.percentile_approx("Amount", [0.5, 0.9], accuracy)
    return (
        won_deals(deals)
        .filter(F.col("OwnerName").isNotNull())
        .groupBy("OwnerName")
        .agg(F.count(F.lit(1)).alias("Deals"), q.alias("q"))
        .select(
            "OwnerName",
            F.col("Deals").cast("long").alias("Deals"),
            F.col("q")[0].alias("P50"),
            F.col("q")[1].alias("P90"),
        )
    )
