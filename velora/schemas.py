"""Declared schemas of the layers.

Raw events are read as text and typed by the cleaning rules, so a junk value
never turns a whole record into a corrupt one.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_EVENT_TEXT = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("vin_number", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("sale_timestamp", T.StringType()),
        T.StructField("is_electric", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("vin_number", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("sale_timestamp", T.StringType()),
        T.StructField("is_electric", T.BooleanType()),
        T.StructField("processed_timestamp", T.TimestampType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("cars_sold", T.LongType()),
    ]
)

FUNNEL_COLUMNS = (
    "input_count",
    "removed_by_price",
    "removed_by_required_fields",
    "removed_as_duplicates",
    "final_count",
)

# Column order of the cleaned-sales table as stored by earlier runs (the ledger).
LEDGER_COLUMNS = (
    "vin_number",
    "sale_id",
    "model_name",
    "price",
    "currency",
    "country",
    "sale_timestamp",
    "is_electric",
    "processed_timestamp",
)
