"""Daily snapshot job: landed bars -> indicator snapshot files for the report.

Runs once per trading day.  Writes, under one run folder:

* ``snapshot/``: the snapshot as UTF-8 JSON Lines with the Japanese keys,
  replacing any earlier output (an empty day still writes the folder);
* ``skipped_series.parquet``: universe codes that produced no rows, with
  their bar and complete-row counts, so failed series are visible;
* ``run.json``: as_of, stamp and the written row count.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.operators.indicators import INDICATOR_COLUMNS
from sectorscope.operators.snapshot import (
    LOOKBACK_MONTHS,
    TAIL_ROWS,
    daily_snapshot,
    default_stamp,
    resolve_as_of,
    universe,
    universe_bars,
)
from sectorscope.session import checkpoint_root
from sectorscope.sources.bars import VALUE_COLUMNS
from sectorscope.sources.snapshot_json import read_snapshot_json, write_snapshot_json


@dataclass
class SnapshotRun:
    snapshot_path: str
    skipped_path: str
    row_count: int
    as_of: object
    updated_at: object


def complete_flag():
    cond = None
    for c in (*VALUE_COLUMNS, *INDICATOR_COLUMNS):
        term = F.col(c).isNotNull()
        cond = term if cond is None else (cond & term)
    return cond


def skipped_from_rows(rows: DataFrame, univ: DataFrame) -> DataFrame:
    """Universe codes without a complete row in ``rows``: code, n_bars (bars in the lookback), n_complete."""
    counts = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_bars"), F.count_if(F.col("_complete")).alias("n_complete")
    )
    return (
        univ.select("code")
        .distinct()
        .join(counts, "code", "left")
        .select("code", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_bars", "n_complete")])
        .filter("n_complete = 0")
    )


def run_daily_snapshot(
    spark: SparkSession,
    raw_bars: DataFrame,
    instruments: DataFrame,
    sectors: DataFrame,
    out_dir: str,
    as_of=None,
    updated_at=None,
    n: int = TAIL_ROWS,
    months: int = LOOKBACK_MONTHS,
) -> SnapshotRun:
    as_of = resolve_as_of(raw_bars, as_of)
    stamp = updated_at if updated_at is not None else (default_stamp(as_of) if as_of else None)
    snapshot_path = os.path.join(out_dir, "snapshot")
    skipped_path = os.path.join(out_dir, "skipped_series.parquet")
    write_snapshot_json(daily_snapshot(raw_bars, instruments, sectors, as_of, stamp, n, months), snapshot_path)
    # One pass over the written rows gives both their count and the codes that have some.
    checkpoint_root(spark)
    written = read_snapshot_json(spark, snapshot_path).groupBy("code").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    count = written.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Only codes without rows need their bars counted, and none of those has a complete row.
    missing = instruments.join(written, "code", "left_anti")
    raw_bars = raw_bars.join(missing.select("ticker").distinct(), "ticker", "left_semi")
    if as_of is None:
        rows = universe_bars(raw_bars, missing, sectors, "1970-01-01", months).limit(0)
    else:
        rows = universe_bars(raw_bars, missing, sectors, as_of, months)
    skipped = skipped_from_rows(rows.withColumn("_complete", F.lit(False)), universe(missing, sectors))
    skipped.write.mode("overwrite").parquet(skipped_path)
    manifest = spark.createDataFrame(
        [(str(as_of) if as_of else None, str(stamp) if stamp else None, count)],
        "as_of string, updated_at string, row_count bigint",
    )
    manifest.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "run.json"))
    return SnapshotRun(snapshot_path, skipped_path, count, as_of, stamp)


def read_snapshot(spark: SparkSession, run: SnapshotRun) -> DataFrame:
    return read_snapshot_json(spark, run.snapshot_path)

