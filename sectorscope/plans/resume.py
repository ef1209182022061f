"""Restartable daily snapshot and incremental indicator maintenance.

Resume: the snapshot is committed in batches of codes, each batch a JSON
Lines folder whose ``_SUCCESS`` marker is its commit, beside a list of the
codes that it covers.  A restarted run reads which codes are committed, with
or without rows, computes only the others (their bars are selected before any
window runs) and commits them, so the union of batches equals an
uninterrupted run.  The run's as_of and stamp are stored at the start and
reused by every resume.

Incremental indicators: the indicator table is stored by trade month.  An
update recomputes, for tickers with new or revised bars, only the rows from
the earliest changed date on (with 74 stored rows of warm-up), and rewrites
only the months those rows fall in.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.operators.bars import current_bars, latest_versions, lookback
from sectorscope.operators.indicators import technical_indicators
from sectorscope.operators.snapshot import daily_snapshot, default_stamp, resolve_as_of, union_series, universe
from sectorscope.plans.store import PartitionedStore, list_children, path_exists
from sectorscope.session import checkpoint_root
from sectorscope.sources.snapshot_json import SNAPSHOT_SCHEMA, read_snapshot_json, write_snapshot_json

# ---------------------------------------------------------------- resumable snapshot


def _batches_dir(root: str) -> str:
    return os.path.join(root, "batches")


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Batch folders whose write committed (they hold a _SUCCESS marker)."""
    base = _batches_dir(root)
    return [
        os.path.join(base, name)
        for name in list_children(spark, base)
        if path_exists(spark, os.path.join(base, name, "_SUCCESS"))
    ]


def read_committed_snapshot(spark: SparkSession, root: str) -> DataFrame:
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return union_series(*[read_snapshot_json(spark, p) for p in paths])


def committed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes that the committed batches cover, also those that gave no rows."""
    paths = [os.path.join(root, "codes", os.path.basename(p)) for p in committed_batches(spark, root)]
    return spark.read.schema("code string").parquet(*paths) if paths else spark.createDataFrame([], "code string")


def start_or_load_run(spark: SparkSession, root: str, raw_bars: DataFrame, as_of=None, updated_at=None) -> dict:
    """The run's parameters: stored on first start, read back on every resume."""
    params_path = os.path.join(root, "params")
    if path_exists(spark, os.path.join(params_path, "_SUCCESS")):
        return json.loads(spark.read.text(params_path).first()["value"])
    as_of = resolve_as_of(raw_bars, as_of)
    stamp = updated_at if updated_at is not None else default_stamp(as_of)
    params = {"as_of": as_of and str(as_of), "updated_at": stamp and str(stamp)}
    spark.createDataFrame([(json.dumps(params),)], "value string").coalesce(1).write.mode("overwrite").text(params_path)
    return params


def commit_snapshot_batch(
    spark: SparkSession,
    root: str,
    raw_bars: DataFrame,
    instruments: DataFrame,
    sectors: DataFrame,
    codes: DataFrame,
    params: dict,
    batch_name: str,
) -> str:
    """Compute the snapshot of ``codes`` only and commit it as one batch folder.

    The batch's tickers select its landed rows before the version aggregate,
    so a batch reads and resolves only its own bars.
    """
    subset = instruments.join(codes.select("code").distinct(), "code", "left_semi")
    own_bars = raw_bars.join(subset.select("ticker").distinct(), "ticker", "left_semi")
    snap = daily_snapshot(own_bars, subset, sectors, params["as_of"], params["updated_at"])
    # The list comes first: the batch counts as committed only once its rows are there too.
    codes.select("code").distinct().write.mode("overwrite").parquet(os.path.join(root, "codes", batch_name))
    path = os.path.join(_batches_dir(root), batch_name)
    write_snapshot_json(snap, path)
    return path


def resume_daily_snapshot(
    spark: SparkSession,
    root: str,
    raw_bars: DataFrame,
    instruments: DataFrame,
    sectors: DataFrame,
    as_of=None,
    updated_at=None,
    n_batches: int = 2,
) -> DataFrame:
    """Finish a (possibly stopped) snapshot run and return the full committed snapshot.

    Codes already committed are detected from the committed batches; the rest
    of the universe is split by a hash of the code into ``n_batches`` batches,
    each committed on its own.
    """
    params = start_or_load_run(spark, root, raw_bars, as_of, updated_at)
    checkpoint_root(spark)
    left = universe(instruments, sectors).join(committed_codes(spark, root), "code", "left_anti")
    missing = left.select("code").distinct().checkpoint()
    # Settled once for all batches; picking the current version again changes nothing.
    own = raw_bars.join(left.select("ticker").distinct(), "ticker", "left_semi")
    if params["as_of"]:
        own = lookback(own, params["as_of"])
    raw_bars = latest_versions(own).checkpoint()
    start = len(list_children(spark, _batches_dir(root)))
    for i in range(n_batches):
        part = missing.filter(F.pmod(F.xxhash64("code"), F.lit(n_batches)) == i)
        commit_snapshot_batch(spark, root, raw_bars, instruments, sectors, part, params, f"b{start + i:06d}")
    return read_committed_snapshot(spark, root)


# ---------------------------------------------------------------- incremental indicators

WARM_UP_ROWS = 74
INDICATOR_STORE_COLUMNS = (
    "ticker",
    "trade_date",
    "close",
    "volume",
    "ma_5",
    "ma_20",
    "ma_25",
    "ma_75",
    "dev_5",
    "dev_25",
    "dev_75",
    "delta",
    "avg_gain",
    "avg_loss",
    "rsi",
    "sd_20",
    "bb_mid",
    "bb_upper",
    "bb_lower",
    "pct_b",
    "vol_ma_5",
    "volume_ratio",
    "change_pct",
)
INDICATOR_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, T.LongType() if c == "volume" else T.DoubleType()) for c in INDICATOR_STORE_COLUMNS[2:]]
    + [T.StructField("_month", T.StringType())]
)


def _month() -> F.Column:
    return F.coalesce(F.date_format("trade_date", "yyyy-MM"), F.lit("none"))


def indicator_store(spark: SparkSession, root: str) -> PartitionedStore:
    return PartitionedStore(spark, root, INDICATOR_SCHEMA, "_month")


def _months(df: DataFrame) -> list[str]:
    return [r[0] for r in df.select("_month").distinct().collect()]


def build_indicator_table(store: PartitionedStore, bars_raw: DataFrame, update_id: str) -> dict:
    """Full build of the stored indicator table from the given landed rows."""
    ind = technical_indicators(current_bars(bars_raw), key="ticker").select(*INDICATOR_STORE_COLUMNS)
    ind = ind.withColumn("_month", _month())
    # Every landed day has a row in the table, so the months need no version pick.
    months = _months(bars_raw.withColumn("_month", _month()))
    return store.commit(ind, {"updates": [update_id]}, parts=months, gather=False)


def update_indicator_table(store: PartitionedStore, all_bars: DataFrame, new_rows: DataFrame, update_id: str) -> dict:
    """Recompute only what new or revised bars can change, and replace it atomically.

    No window looks back more than 75 rows, so for each touched ticker only
    the rows from its earliest changed date t0 on can change.  They are
    recomputed from the 74 stored rows before t0 (unchanged, so their close
    and volume are current) plus every landed version of the bars from t0 on.
    Only the months holding recomputed rows are rewritten; other tickers and
    older rows keep their stored values.
    """
    m = store.manifest()
    if update_id in m["meta"].get("updates", []):
        return m
    first = new_rows.groupBy("ticker").agg(F.min("trade_date").alias("_t0"))
    stored = store.read()
    before = stored.join(first, "ticker").filter(F.col("trade_date") < F.col("_t0"))
    latest_first = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    context = (
        before.withColumn("_rn", F.row_number().over(latest_first))
        .filter(F.col("_rn") <= WARM_UP_ROWS)
        .select("ticker", "trade_date", "close", "volume")
    )
    # The earliest change of all reaches the scan of the landed bars.
    earliest = F.lit(first.agg(F.min("_t0")).first()[0]).cast("date")
    landed = all_bars.filter(F.col("trade_date") >= earliest).join(first, "ticker").filter(F.col("trade_date") >= F.col("_t0")).drop("_t0")
    fresh = current_bars(landed).select("ticker", "trade_date", "close", "volume")
    redone = (
        technical_indicators(context.unionByName(fresh), key="ticker")
        .join(first, "ticker")
        .filter(F.col("trade_date") >= F.col("_t0"))
        .select(*INDICATOR_STORE_COLUMNS)
        .withColumn("_month", _month())
    )
    checkpoint_root(store.spark)
    redone = redone.checkpoint(eager=True)
    months = _months(redone)
    kept = store.read(months).join(redone.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
    updated = kept.unionByName(redone.select(*INDICATOR_SCHEMA.fieldNames()))
    return store.commit(updated, {"updates": [*m["meta"].get("updates", []), update_id]}, parts=months)
