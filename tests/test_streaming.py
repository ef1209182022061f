"""Streams in several micro-batches, in shuffled order, end where the batch queries end."""

import os
import random

from pyspark.sql import functions as F

from sectorscope import catalog as C
from sectorscope.operators.bars import latest_versions
from sectorscope.operators.report import dedup_latest, signal_panel
from sectorscope.operators.snapshot import daily_snapshot
from sectorscope.sources.bars import BAR_SCHEMA
from sectorscope.streaming.bars import read_current, run_bars_latest, run_market_totals, run_snapshot_refresh, daily_totals


def split_into_files(df, folder, pieces=4, seed=7):
    """Write the rows as several Parquet files, in a shuffled order, for a file stream to pick up one by one."""
    parts = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(pieces)))
    order = list(range(pieces))
    random.Random(seed).shuffle(order)
    for i, p in enumerate(order):
        parts.filter(F.col("_piece") == p).drop("_piece").coalesce(1).write.parquet(os.path.join(folder, f"f{i:03d}"))
    return folder


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_latest_bars_and_totals_across_batches_and_restart(spark, small, scratch, monkeypatch):
    monkeypatch.setattr("sectorscope.streaming.bars.FOLD_EVERY", 2)
    raw = C.bars(spark, small)
    src = split_into_files(raw, os.path.join(scratch, "src"))
    root = os.path.join(scratch, "run")
    log = run_bars_latest(spark, stream_of(spark, src, BAR_SCHEMA), root)
    batches = [n for n in os.listdir(log) if n.startswith("batch=")]
    assert len(batches) >= 2
    want = latest_versions(raw).withColumn("close", F.nanvl("close", F.lit(None).cast("double")))
    cols = ["ticker", "trade_date", "close", "volume", "fetched_at"]
    assert set(read_current(spark, log).select(*cols).collect()) == set(want.select(*cols).collect())
    run_bars_latest(spark, stream_of(spark, src, BAR_SCHEMA), root)
    assert sorted(n for n in os.listdir(log) if n.startswith("batch=")) == sorted(batches)
    totals = run_market_totals(spark, stream_of(spark, src, BAR_SCHEMA), os.path.join(scratch, "totals"))
    assert set(totals.collect()) == set(daily_totals(want).collect())


def test_snapshot_refresh_ends_with_the_batch_snapshot(spark, small, scratch):
    raw = C.bars(spark, small)
    src = split_into_files(raw, os.path.join(scratch, "src"), pieces=3)
    ins, sec = C.instruments(spark, small), C.sectors(spark, small)
    got = run_snapshot_refresh(spark, stream_of(spark, src, BAR_SCHEMA), ins, sec, os.path.join(scratch, "run"))
    assert set(got.collect()) == set(daily_snapshot(raw, ins, sec).collect())
