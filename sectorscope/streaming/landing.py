"""Fetches that succeeded without bringing their bar, or brought it late, as both logs stream in.

The fetch log and the landed bars are one stream of facts about (day, ticker):
a successful fetch ended, or a version of the bar landed.  A stateful aggregate
keeps the latest end and the first landing.  No watermark is set, since a bar
may land any time after its fetch and then has to correct what was reported;
the state is one small row per bar.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.streaming.batch_log import compact, latest_by_batch, read_log, run_available, write_batch

KEY = ["run_date", "ticker"]
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("first_landed", T.TimestampType()),
    ]
)


def landings_stream(attempts: DataFrame, bars: DataFrame) -> DataFrame:
    """(run_date, ticker, fetched, fetched_at, first_landed) from both tables, as streams or not."""
    never = F.lit(None).cast("timestamp")
    ends = attempts.filter(F.col("status") == "ok").select(*KEY, F.lit(True).alias("ok"), F.col("finished_at").alias("ended"), never.alias("landed"))
    versions = bars.select(F.col("trade_date").alias("run_date"), "ticker", F.lit(False).alias("ok"), never.alias("ended"), F.col("fetched_at").alias("landed"))
    return ends.unionByName(versions).groupBy(*KEY).agg(
        F.max("ok").alias("fetched"), F.max("ended").alias("fetched_at"), F.min("landed").alias("first_landed")
    )


def missing_or_late(landings: DataFrame) -> DataFrame:
    """Successful fetches whose bar is ``missing``, or ``late``: it landed only after the UTC day had ended."""
    landed_on = F.date_from_unix_date(F.floor(F.unix_seconds("first_landed") / 86400).cast("int"))
    state = F.when(F.col("first_landed").isNull(), "missing").when(landed_on > F.col("run_date"), "late")
    return landings.filter("fetched").select(*KEY, "fetched_at", "first_landed", state.alias("state")).filter("state IS NOT NULL")


def run_fetched_not_landed(spark: SparkSession, attempts: DataFrame, bars: DataFrame, root: str) -> DataFrame:
    """Take in what arrived in both streams; returns run_date, ticker, fetched_at, first_landed, state as known now."""
    log = os.path.join(root, "landings")
    run_available(
        landings_stream(attempts, bars).writeStream.outputMode("update").foreachBatch(lambda df, batch_id: write_batch(df, log, batch_id)),
        os.path.join(root, "checkpoint"),
    )
    compact(spark, log, LANDING_SCHEMA, lambda df: latest_by_batch(df, KEY))
    return missing_or_late(latest_by_batch(read_log(spark, log, LANDING_SCHEMA), KEY))
