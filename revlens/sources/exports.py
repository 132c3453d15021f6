"""The raw exports, read by column name with declared all-text schemas.

Exports keep every value as text, exactly as the source system wrote it;
typing happens in :mod:`revlens.operators.cleaning`. Parquet binds the declared
schema by column name. CSV is read with a header, every column as text (never
inferred, so IDs keep leading zeros), and then selected by name, so a file
whose columns come in another order still reads correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


EXPORT_SCHEMAS: dict[str, StructType] = {
    "crm_deals": _text_schema(
        "OpportunityID", "AccountName", "Amount", "CloseDate",
        "OwnerName", "StageName", "ProductType", "LeadSource",
    ),
    "finance_payments": _text_schema(
        "PaymentID", "Amount", "PaymentDate", "Description", "Status",
    ),
    "marketing_touches": _text_schema(
        "ContactEmail", "TouchpointDate", "CampaignSource", "ActionType",
        "AssociatedOpportunityID",
    ),
    "lost_deal_touches": _text_schema(
        "ContactEmail", "TouchpointDate", "CampaignSource", "ActionType",
        "AssociatedOpportunityID",
    ),
    "ad_spend": _text_schema(
        "CampaignID", "CampaignName", "Date", "Spend", "SourcePlatform",
        "Impressions", "Clicks",
    ),
}


def export_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one export under a data folder: ``<dir>/<table>.<fmt>``."""
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def read_export(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Read one export with its declared text schema.

    ``fmt`` is ``parquet`` or ``csv``. For CSV, doubled quotes are escapes and
    only the empty field is null; ``multi_line`` allows quoted line breaks but
    stops Spark from splitting a file, so it is off unless asked for.
    """
    schema = EXPORT_SCHEMAS[table]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("inferSchema", False)
            .csv(path)
        )
        missing = [f.name for f in schema if f.name not in df.columns]
        if missing:
            raise ValueError(f"{table} export at {path} lacks columns {missing}")
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in schema])


def read_exports(
    spark: SparkSession, data_dir: str, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """All four exports of a data folder, keyed by table name."""
    return {
        table: read_export(spark, export_path(data_dir, table, fmt), table, fmt)
        for table in EXPORT_SCHEMAS
    }
