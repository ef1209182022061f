"""Landed daily price bars.

Every fetch of a bar lands as its own row, so the table holds several
versions per (ticker, trade_date) plus whole-row repeats.  The schema is
declared, never inferred, so a drifting file fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PRICE_COLUMNS = ("open", "high", "low", "close")
DOUBLE_COLUMNS = ("open", "high", "low", "close", "dividends", "stock_splits")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan landed bars with the declared schema (Parquet by default, any batch format)."""
    return spark.read.schema(BAR_SCHEMA).format(fmt).load(path)
