"""The whole daily run: landed bars -> snapshot -> signal panel, overheated top 3 and chart series, published together.

Every run writes its tables into a folder of its own and is published last, by
a small record that names the folder.  A run that fails leaves no record, so
readers keep the report that was published before.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.functions.numeric import round_half_even
from sectorscope.functions.signals import change_direction, signal_status
from sectorscope.operators.bars import attach_codes, clean_values, latest_versions
from sectorscope.operators.report import (
    AXIS_DATES,
    TOP_K,
    axis_dates,
    chart_series,
    current_index,
    latest_per_series,
    overheated_top_k,
    performance_index,
)
from sectorscope.operators.snapshot import LOOKBACK_MONTHS, resolve_as_of, universe
from sectorscope.plans.daily_snapshot import run_daily_snapshot
from sectorscope.plans.store import list_children, path_exists
from sectorscope.session import checkpoint_root
from sectorscope.sources.snapshot_json import read_snapshot_json


def published_report(spark: SparkSession, root: str) -> str | None:
    """Folder of the report published last under ``root``, or None."""
    log = os.path.join(root, "published")
    for name in reversed(list_children(spark, log)):
        if path_exists(spark, os.path.join(log, name, "_SUCCESS")):
            return os.path.join(root, spark.read.text(os.path.join(log, name)).first()[0])
    return None


def publish(spark: SparkSession, root: str, run: str) -> None:
    """Make the tables of ``run``, a folder under ``root``, the current report."""
    log = os.path.join(root, "published")
    number = len(list_children(spark, log)) + 1
    spark.range(1, numPartitions=1).select(F.lit(run)).write.text(os.path.join(log, f"{number:012d}"))


def run_daily(
    spark: SparkSession, raw_bars: DataFrame, instruments: DataFrame, sectors: DataFrame, root: str, as_of=None, updated_at=None
) -> str:
    """Run everything for one day and publish it; returns the folder with ``snapshot/`` and the report tables.

    ``report`` has one row per code of the snapshot with its status, its
    base-100 index on the newest chart date and, for the strongest overheated
    codes, their rank.  The chart's days are the newest 300 of the market up to
    ``as_of``.  Without any complete row an empty report is published.
    """
    as_of = resolve_as_of(raw_bars, as_of)
    run = f"run-{uuid.uuid4().hex}"
    out = os.path.join(root, run)
    table = lambda name: os.path.join(out, f"{name}.parquet")
    checkpoint_root(spark)
    day = F.lit(as_of).cast("date")
    axis = axis_dates(raw_bars.filter(F.col("trade_date") <= day), AXIS_DATES)
    oldest = F.least(F.add_months(day, -LOOKBACK_MONTHS), F.lit(axis[0] if axis else None).cast("date"))
    members = universe(instruments, sectors)
    own = raw_bars.filter(F.col("trade_date").between(oldest, day)).join(members.select("ticker").distinct(), "ticker", "left_semi")
    # Versions are settled once, for the snapshot and the chart.
    current = latest_versions(own).checkpoint()
    snapshot = read_snapshot_json(spark, run_daily_snapshot(spark, current, instruments, sectors, out, as_of, updated_at).snapshot_path)
    latest = latest_per_series(snapshot).checkpoint()

    closes = attach_codes(clean_values(current), instruments).join(latest.select("code", "sector"), "code")
    prices = closes.select("code", "sector", "trade_date", round_half_even("close", 1).alias("price"))
    index = performance_index(prices, axis=axis).checkpoint()
    now = current_index(index, axis[-1] if axis else None)
    top = overheated_top_k(latest, now, TOP_K).checkpoint()
    top.write.parquet(table("overheated_top_k"))
    chart_series(index, axis).write.parquet(table("chart_series"))
    newest = latest.agg(F.max("trade_date").alias("report_date"))
    rows = latest.join(F.broadcast(newest)).join(now, "code", "left").join(F.broadcast(top.select("code", "rank")), "code", "left")
    rows.select(
        "code", "sector", "trade_date", "report_date", "change_pct", change_direction().alias("direction"), "rsi", "pct_b",
        signal_status().alias("status"), "index_val", "rank",
    ).write.parquet(table("report"))
    publish(spark, root, run)
    return out
