"""Instrument master and sector dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INSTRUMENT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("lot_size", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SECTOR_SCHEMA = T.StructType(
    [
        T.StructField("sector_code", T.StringType()),
        T.StructField("sector_name", T.StringType()),
        T.StructField("sector_name_en", T.StringType()),
        T.StructField("retired_on", T.DateType()),
    ]
)


def read_instruments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(INSTRUMENT_SCHEMA).format(fmt).load(path)


def read_sectors(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(SECTOR_SCHEMA).format(fmt).load(path)
