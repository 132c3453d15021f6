"""Typing and validation of the raw exports.

Each ``clean_*`` function takes a raw export (all text, as read by
:mod:`revlens.sources.exports`) and returns the typed table the reports use.
Text columns are never trimmed, re-cased or mapped to null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.ids import extract_opportunity_id
from revlens.functions.parsing import (
    count_value,
    day_is_sound,
    day_value,
    is_number,
    number_value,
    parse_count,
    parse_touch_time,
)

MISSING_OPPORTUNITY = "MISSING"

# Columns each table must have as numbers; a row missing any of them is dropped.
REQUIRED_NUMBERS: dict[str, tuple[str, ...]] = {
    "crm_deals": ("Amount",),
    "finance_payments": ("Amount",),
    "ad_spend": ("Spend", "Impressions", "Clicks"),
}

DEAL_COLUMNS = [
    "OpportunityID", "AccountName", "Amount", "CloseDate",
    "OwnerName", "StageName", "ProductType", "LeadSource",
]
PAYMENT_COLUMNS = ["PaymentID", "Amount", "PaymentDate", "Description", "Status", "ExtractedOppID"]
TOUCH_COLUMNS = [
    "ContactEmail", "TouchpointDate", "CampaignSource", "ActionType", "AssociatedOpportunityID",
]
AD_COLUMNS = [
    "CampaignID", "CampaignName", "Date", "Spend", "SourcePlatform", "Impressions", "Clicks",
]


def cleaning_rule(table: str) -> tuple[Column | None, dict[str, Column]]:
    """How one export is cleaned: a row filter (None keeps every row) and the
    cleaned columns as expressions over the raw row, in table order.

    The cleaners apply the filter and then the expressions; the profile
    evaluates both inside one aggregate. Number casts follow a successful
    number test in the filter, so they never see junk text.
    """
    c = F.col
    if table == "crm_deals":
        return day_is_sound("CloseDate", "CloseDate") & is_number("Amount"), {
            "OpportunityID": c("OpportunityID"),
            "AccountName": c("AccountName"),
            "Amount": number_value("Amount"),
            "CloseDate": day_value("CloseDate"),
            "OwnerName": c("OwnerName"),
            "StageName": c("StageName"),
            "ProductType": c("ProductType"),
            "LeadSource": c("LeadSource"),
        }
    if table == "finance_payments":
        return day_is_sound("PaymentDate", "PaymentDate") & is_number("Amount"), {
            "PaymentID": c("PaymentID"),
            "Amount": number_value("Amount"),
            "PaymentDate": day_value("PaymentDate"),
            "Description": c("Description"),
            "Status": c("Status"),
            "ExtractedOppID": extract_opportunity_id("Description"),
        }
    if table == "marketing_touches":
        return None, {
            "ContactEmail": c("ContactEmail"),
            "TouchpointDate": parse_touch_time("TouchpointDate"),
            "CampaignSource": c("CampaignSource"),
            "ActionType": c("ActionType"),
            "AssociatedOpportunityID": F.coalesce(
                c("AssociatedOpportunityID"), F.lit(MISSING_OPPORTUNITY)
            ),
        }
    if table == "ad_spend":
        keep = (
            day_is_sound("Date", "Date")
            & is_number("Spend")
            & parse_count("Impressions").isNotNull()
            & parse_count("Clicks").isNotNull()
        )
        return keep, {
            "CampaignID": c("CampaignID"),
            "CampaignName": c("CampaignName"),
            "Date": day_value("Date"),
            "Spend": number_value("Spend"),
            "SourcePlatform": c("SourcePlatform"),
            "Impressions": count_value("Impressions"),
            "Clicks": count_value("Clicks"),
        }
    raise ValueError(f"unknown export {table!r}")


def _clean(raw: DataFrame, table: str) -> DataFrame:
    keep, columns = cleaning_rule(table)
    rows = raw if keep is None else raw.filter(keep)
    return rows.select([expr.alias(name) for name, expr in columns.items()])


def clean_deals(raw: DataFrame) -> DataFrame:
    """Typed CRM deals: rows whose Amount is a number, CloseDate as midnight.

    Repeated rows and repeated OpportunityIDs are kept. A CloseDate that is
    neither null nor ``yyyy-MM-dd`` fails the query.
    """
    return _clean(raw, "crm_deals")


def clean_payments(raw: DataFrame) -> DataFrame:
    """Typed payments with the deal ID named in each description.

    Rows whose Amount is not a number are dropped; a malformed PaymentDate
    fails the query. ``ExtractedOppID`` is the leftmost opportunity ID in the
    Description, or null.
    """
    return _clean(raw, "finance_payments")


def clean_touches(raw: DataFrame) -> DataFrame:
    """Typed touches: no row is dropped.

    TouchpointDate is parsed leniently (unreadable text becomes null) and a
    null AssociatedOpportunityID becomes ``'MISSING'``.
    """
    return _clean(raw, "marketing_touches")


def clean_ad_spend(raw: DataFrame) -> DataFrame:
    """Typed ad spend: rows whose Spend, Impressions and Clicks are all numbers.

    Counts are truncated toward zero (``'123.0'`` is 123); repeats and restated
    days are kept. A malformed Date fails the query.
    """
    return _clean(raw, "ad_spend")


CLEANERS = {
    "crm_deals": clean_deals,
    "finance_payments": clean_payments,
    "marketing_touches": clean_touches,
    "ad_spend": clean_ad_spend,
}


def _readable(table: str, column: str):
    if table == "ad_spend" and column in ("Impressions", "Clicks"):
        return parse_count(column).isNotNull()
    return is_number(column)


def rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Rows that cleaning drops, with the required columns that failed.

    Returns ``SourceTable, RowKey, FailedColumns, RawValues``: RowKey is the
    row's first column; FailedColumns and RawValues join the failing columns
    and their raw text with ``','`` in table order, null shown as empty.
    """
    required = REQUIRED_NUMBERS[table]
    failed = {c: ~F.coalesce(_readable(table, c), F.lit(False)) for c in required}
    any_failed = reduce(lambda a, b: a | b, failed.values())
    names = F.array_compact(
        F.array(*[F.when(failed[c], F.lit(c)) for c in required])
    )
    values = F.array_compact(
        F.array(*[F.when(failed[c], F.coalesce(F.col(c), F.lit(""))) for c in required])
    )
    return raw.filter(any_failed).select(
        F.lit(table).alias("SourceTable"),
        F.col(raw.columns[0]).alias("RowKey"),
        F.array_join(names, ",").alias("FailedColumns"),
        F.array_join(values, ",").alias("RawValues"),
    )


def profile(df: DataFrame, table: str, stage: str) -> DataFrame:
    """Type, row count and non-null count of every column of one table, in one pass.

    Returns ``TableName, Stage, ColumnName, DataType, Rows, NonNull``.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return _profile_rows(df, table, [(stage, None, {c: F.col(c) for c in df.columns}, types)])


def profile_raw_and_clean(raw: DataFrame, table: str) -> DataFrame:
    """Profile of an export as read and after cleaning, from one aggregate over
    the raw rows: cleaned counts are counted where the row survives cleaning."""
    keep, columns = cleaning_rule(table)
    raw_types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    clean_types = {f.name: f.dataType.simpleString() for f in _clean(raw, table).schema.fields}
    stages = [
        ("raw", None, {c: F.col(c) for c in raw.columns}, raw_types),
        ("clean", keep, columns, clean_types),
    ]
    return _profile_rows(raw, table, stages)


def _profile_rows(df: DataFrame, table: str, stages) -> DataFrame:
    aggs, entries = [], []
    for s_index, (stage, keep, columns, types) in enumerate(stages):
        kept = F.lit(True) if keep is None else keep
        aggs.append(F.count_if(kept).alias(f"__rows{s_index}"))
        for c_index, (name, expr) in enumerate(columns.items()):
            counted = expr if keep is None else F.when(keep, expr)
            aggs.append(F.count(counted).alias(f"__nn{s_index}_{c_index}"))
            entries.append(
                F.struct(
                    F.lit(stage).alias("Stage"),
                    F.lit(name).alias("ColumnName"),
                    F.lit(types[name]).alias("DataType"),
                    F.col(f"__rows{s_index}").alias("Rows"),
                    F.col(f"__nn{s_index}_{c_index}").alias("NonNull"),
                )
            )
    return (
        df.agg(*aggs)
        .select(F.lit(table).alias("TableName"), F.inline(F.array(*entries)))
        .select("TableName", "Stage", "ColumnName", "DataType", "Rows", "NonNull")
    )
