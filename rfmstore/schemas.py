"""Declared schemas and column checks for the raw inputs and the feature views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw invoice lines as the shop system exports them.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)
RAW_LINE_COLUMNS = [f.name for f in RAW_LINE_SCHEMA.fields]

CLEAN_LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "revenue",
    "invoice_year",
    "invoice_month",
    "invoice_day",
]

RFM_COLUMNS = [
    "customer_id",
    "frequency",
    "monetary",
    "std_order_value",
    "max_order_value",
    "recency_days",
    "avg_order_value",
    "purchase_span_days",
    "snapshot_date",
]
SCORE_COLUMNS = ["r_score", "f_score", "m_score", "rfm_score", "segment"]
SCORED_RFM_COLUMNS = RFM_COLUMNS + SCORE_COLUMNS
STATS_COLUMNS = [
    "customer_id",
    "total_items",
    "unique_products",
    "avg_unit_price",
    "unique_countries",
    "avg_basket_size",
    "weekend_purchase_rate",
]
FEATURE_COLUMNS = SCORED_RFM_COLUMNS + STATS_COLUMNS[1:]

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("std_order_value", T.DoubleType()),
        T.StructField("max_order_value", T.DoubleType()),
        T.StructField("recency_days", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("purchase_span_days", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("r_score", T.LongType()),
        T.StructField("f_score", T.LongType()),
        T.StructField("m_score", T.LongType()),
        T.StructField("rfm_score", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("total_items", T.LongType()),
        T.StructField("unique_products", T.LongType()),
        T.StructField("avg_unit_price", T.DoubleType()),
        T.StructField("unique_countries", T.LongType()),
        T.StructField("avg_basket_size", T.DoubleType()),
        T.StructField("weekend_purchase_rate", T.DoubleType()),
    ]
)

# Metrics a top-N request may rank by; recency ranks ascending, the rest descending.
TOP_METRICS = ("monetary", "frequency", "recency_days", "rfm_score")


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail before any work starts when an input lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def view_schema(columns: list[str]) -> T.StructType:
    by_name = {f.name: f for f in FEATURE_SCHEMA.fields}
    return T.StructType([by_name[c] for c in columns])
