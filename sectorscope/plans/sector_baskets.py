"""Daily snapshot at sector level: landed bars -> one basket series per sector -> snapshot files for the report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.operators.baskets import sector_basket_snapshot
from sectorscope.operators.snapshot import default_stamp, resolve_as_of, snapshot_projection
from sectorscope.sources.snapshot_json import write_snapshot_json

INDICATORS = ("change_pct", "dev_5", "dev_25", "dev_75", "rsi", "pct_b", "volume_ratio")


def run_sector_baskets(
    spark: SparkSession, raw_bars: DataFrame, instruments: DataFrame, sectors: DataFrame, out_dir: str, as_of=None, updated_at=None
) -> DataFrame:
    """Write the sector snapshot and return its rows with unrounded values and the status.

    ``snapshot/`` holds the rounded and stamped rows as JSON Lines, in the
    form of the daily snapshot; ``rows.parquet`` holds what is returned.
    """
    as_of = resolve_as_of(raw_bars, as_of)
    path = os.path.join(out_dir, "rows.parquet")
    sector_basket_snapshot(raw_bars, instruments, sectors, as_of).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    stamp = updated_at if updated_at is not None else default_stamp(as_of)
    write_snapshot_json(snapshot_projection(rows, stamp), os.path.join(out_dir, "snapshot"))
    return rows.select("code", F.col("sector_name").alias("sector"), "trade_date", F.col("close").alias("price"), *INDICATORS, "status")
