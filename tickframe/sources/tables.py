"""Explicit schemas and readers of the raw research tables.

Every reader names its schema, so a vendor file that drifts fails loudly
instead of being re-inferred, and only the selected columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickframe.session import table_path

BARS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LISTING_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

FINANCIALS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("item", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("filed_at", T.TimestampNTZType()),
])

COMPANY_INFO_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("info", T.StringType()),
])

INDEX_LEVELS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

FACTOR_RETURNS_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("mkt_rf", T.DoubleType()),
    T.StructField("smb", T.DoubleType()),
    T.StructField("hml", T.DoubleType()),
    T.StructField("rmw", T.DoubleType()),
    T.StructField("cma", T.DoubleType()),
    T.StructField("rf", T.DoubleType()),
])

SCHEMAS = {
    "bars": BARS_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "financials": FINANCIALS_SCHEMA,
    "company_info": COMPANY_INFO_SCHEMA,
    "index_levels": INDEX_LEVELS_SCHEMA,
    "factor_returns": FACTOR_RETURNS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The delivered bars of a folder of raw tables."""
    return read_table(spark, root, "bars")
