"""Streaming bars: current versions, market totals and the refreshed snapshot.

The current version of every bar is Spark's own stateful streaming
aggregate: ``max`` over a struct led by ``fetched_at``, in update mode, with
its state in the query checkpoint.  No watermark is set, because a revision
may land any time after its trade date and none may be dropped; the state
holds one small struct per (ticker, trade_date), the size of the curated
table (a RocksDB state store keeps it off the heap at scale).  Each
micro-batch's updated keys go to an idempotent batch log, from which the
derived outputs are refreshed only where the batch changed something.  The
log is laid out by month and folded every few batches, so a refresh reads the
months that it needs, once, however many batches came before.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.functions.numeric import nan_to_null
from sectorscope.operators.snapshot import LOOKBACK_MONTHS, daily_snapshot, default_stamp
from sectorscope.sources.bars import BAR_SCHEMA, DOUBLE_COLUMNS
from sectorscope.streaming.batch_log import BATCH, compact, latest_by_batch, parts_to_read, read_log, run_available, write_batch
from sectorscope.sources.snapshot_json import SNAPSHOT_SCHEMA

KEY = ["ticker", "trade_date"]
VALUE_FIELDS = [f for f in BAR_SCHEMA.fieldNames() if f not in KEY]
MONTH = "month"
CURRENT_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField(MONTH, T.StringType())])
#: Batches after which the log is folded during a run.
FOLD_EVERY = 16


def month_text(day) -> Column:
    return F.date_format(day, "yyyy-MM")


def current_versions_stream(stream: DataFrame) -> DataFrame:
    """Streaming current version per bar (NaN as NULL), in update mode."""
    clean = stream.withColumns({c: nan_to_null(c) for c in DOUBLE_COLUMNS})
    order = ["fetched_at", *[v for v in VALUE_FIELDS if v != "fetched_at"]]
    return clean.groupBy(*KEY).agg(F.max(F.struct(*order)).alias("v")).select(
        *KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_FIELDS]
    )


def read_current(spark: SparkSession, log: str, months: Column | None = None) -> DataFrame:
    """Current bars as of the last committed batch; ``months`` is a filter on the month, which skips whole folders."""
    rows = read_log(spark, log, CURRENT_SCHEMA)
    rows = rows if months is None else rows.filter(months)
    # A batch and a compaction hold each bar once.
    settled = rows if parts_to_read(spark, log) < 2 else latest_by_batch(rows, KEY)
    return settled.select(*BAR_SCHEMA.fieldNames())


def run_bars_latest(spark: SparkSession, stream: DataFrame, root: str, on_batch=None) -> str:
    """Maintain current bars from a stream of landed rows; returns the batch log path."""
    log = os.path.join(root, "current")

    def fold() -> None:
        compact(spark, log, CURRENT_SCHEMA, lambda df: latest_by_batch(df, KEY), (MONTH,))

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df.withColumn(MONTH, month_text("trade_date")), log, batch_id, (MONTH,))
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            fold()
        if on_batch is not None:
            on_batch(spark.read.schema(CURRENT_SCHEMA).parquet(os.path.join(log, f"{BATCH}={batch_id}")), batch_id, log)

    run_available(
        current_versions_stream(stream).writeStream.outputMode("update").foreachBatch(handle),
        os.path.join(root, "checkpoint"),
    )
    fold()
    return log


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("n_tickers", T.LongType()),
        T.StructField("n_traded", T.LongType()),
        T.StructField("total_volume", T.LongType()),
    ]
)


def daily_totals(current: DataFrame) -> DataFrame:
    """Per trade date: current bars, bars with volume > 0 and total volume (volume < 0 as NULL)."""
    vol = F.when(F.col("volume") >= 0, F.col("volume"))
    return current.groupBy("trade_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tickers"),
        F.count_if(vol > 0).cast("bigint").alias("n_traded"),
        F.coalesce(F.sum(vol), F.lit(0)).cast("bigint").alias("total_volume"),
    )


def run_market_totals(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Market-wide daily totals kept correct as late and revised bars stream in."""
    totals_log = os.path.join(root, "totals")

    def refresh(updated: DataFrame, batch_id: int, log: str) -> None:
        dates = [r[0] for r in updated.select("trade_date").distinct().collect()]
        if not dates:
            return
        months = F.col(MONTH).isin(sorted({f"{d:%Y-%m}" for d in dates}))
        cur = read_current(spark, log, months).filter(F.col("trade_date").isin(dates))
        write_batch(daily_totals(cur), totals_log, batch_id)

    run_bars_latest(spark, stream, root, refresh)
    compact(spark, totals_log, TOTALS_SCHEMA, lambda df: latest_by_batch(df, ["trade_date"]))
    return latest_by_batch(read_log(spark, totals_log, TOTALS_SCHEMA), ["trade_date"])


def run_snapshot_refresh(
    spark: SparkSession, stream: DataFrame, instruments: DataFrame, sectors: DataFrame, root: str
) -> DataFrame:
    """Refresh the snapshot after each micro-batch for the codes whose bars changed.

    The as-of date is the newest trade date seen so far; when it moves, every
    code's lookback moves with it and all codes are recomputed.
    """
    snap_log = os.path.join(root, "snapshot")
    done_log = os.path.join(root, "codes")
    codes_schema = T.StructType([T.StructField("code", T.StringType())])
    state = {"as_of": None}

    def refresh(updated: DataFrame, batch_id: int, log: str) -> None:
        newest = updated.agg(F.max("trade_date")).first()[0]
        if state["as_of"] is None:
            # First batch of this process (or a restart): the as-of day seen so far.
            as_of = read_log(spark, log, CURRENT_SCHEMA).agg(F.max("trade_date")).first()[0]
        else:
            as_of = max(d for d in (state["as_of"], newest) if d is not None)
        if as_of is None:
            return
        moved = state["as_of"] != as_of
        state["as_of"] = as_of
        current = read_current(spark, log, F.col(MONTH) >= month_text(F.add_months(F.lit(as_of), -LOOKBACK_MONTHS)))
        if moved:
            subset = instruments
        else:
            # Only the changed tickers' bars are resolved: the semi join is on a
            # grouping key, so Spark applies it below the version aggregate.
            tickers = updated.select("ticker").distinct()
            subset = instruments.join(tickers, "ticker", "left_semi")
            current = current.join(tickers, "ticker", "left_semi")
        snap = daily_snapshot(current, subset, sectors, as_of, default_stamp(as_of))
        write_batch(subset.select("code").distinct(), done_log, batch_id)
        write_batch(snap, snap_log, batch_id)

    run_bars_latest(spark, stream, root, refresh)
    done = read_log(spark, done_log, codes_schema)
    last = done.groupBy("code").agg(F.max(BATCH).alias(BATCH))
    rows = read_log(spark, snap_log, SNAPSHOT_SCHEMA)
    return rows.join(last, ["code", BATCH], "inner").select(*SNAPSHOT_SCHEMA.fieldNames())
