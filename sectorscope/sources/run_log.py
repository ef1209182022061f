"""Log of writes to the snapshot archive, one row per run and writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("lines_written", T.LongType()),
    ]
)


def read_run_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).format(fmt).load(path)
