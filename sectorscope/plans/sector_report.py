"""Sector report job: snapshot archive -> report tables.

Parses the archived lines (quarantining the ones that cannot become
records), deduplicates them once into a written table, and derives from it
the signal panel, the base-100 performance index, the overheated top 3 and
the chart series, each written as a Parquet table under the run folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.operators.ordering import global_position
from sectorscope.operators.report import (
    AXIS_DATES,
    TOP_K,
    axis_dates,
    chart_series,
    current_index,
    dedup_latest,
    latest_per_series,
    overheated_top_k,
    performance_index,
    signal_panel,
)
from sectorscope.sources.snapshot_json import MALFORMED, MISSING_DATE, parse_snapshot_lines

PANEL_COLUMNS = (
    "code",
    "sector",
    "trade_date",
    "report_date",
    "change_pct",
    "direction",
    "rsi",
    "pct_b",
    "status",
)


@dataclass
class ReportRun:
    folder: str

    def table(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")


def panel_table(dedup: DataFrame) -> DataFrame:
    """Signal panel with an explicit position in code order."""
    panel = signal_panel(dedup).select(*PANEL_COLUMNS)
    return global_position(panel, [F.col("code").asc()], "pos").select("pos", *PANEL_COLUMNS)


def run_sector_report(
    spark: SparkSession, lines: DataFrame, out_dir: str, n: int = AXIS_DATES, k: int = TOP_K
) -> ReportRun:
    run = ReportRun(out_dir)
    # Parsed once for both the quarantine and the records; a lost cached block
    # is recomputed from the lines.
    parsed = parse_snapshot_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.filter(F.col("problem").isin(MALFORMED, MISSING_DATE)).select(
            "line_id", "run_id", F.col("problem").alias("reason")
        ).write.mode("overwrite").parquet(run.table("quarantine"))
        records = parsed.filter(~F.col("problem").isin(MALFORMED, MISSING_DATE) | F.col("problem").isNull()).drop(
            "problem"
        )
        dedup_latest(records).write.mode("overwrite").parquet(run.table("snapshot_dedup"))
    finally:
        parsed.unpersist()
    dedup = spark.read.parquet(run.table("snapshot_dedup"))

    panel_table(dedup).write.mode("overwrite").parquet(run.table("signal_panel"))
    axis = axis_dates(dedup, n)
    perf = performance_index(dedup, n, axis)
    perf.select("code", "sector", "trade_date", "index_val", "index_filled").write.mode("overwrite").parquet(
        run.table("performance_index")
    )
    perf = spark.read.parquet(run.table("performance_index"))
    latest = latest_per_series(dedup)
    cur = current_index(perf, axis[-1] if axis else None)
    overheated_top_k(latest, cur, k).write.mode("overwrite").parquet(run.table("overheated_top_k"))
    chart_series(perf, axis).write.mode("overwrite").parquet(run.table("chart_series"))
    return run
