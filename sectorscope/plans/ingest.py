"""Landing and history jobs: curated bars, bar upserts and the snapshot history.

All three keep "newest version wins" semantics, which is a ``max`` over a
ranking struct.  Because ``max`` is associative, commutative and idempotent,
merging a batch twice, or in pieces in any order, gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.functions.numeric import nan_to_null
from sectorscope.operators.bars import latest_versions, nan_prices_to_null
from sectorscope.operators.quality import invalid_bars
from sectorscope.operators.report import dedup_latest
from sectorscope.plans.store import PartitionedStore
from sectorscope.session import run_folder
from sectorscope.sources.bars import BAR_SCHEMA, DOUBLE_COLUMNS
from sectorscope.sources.snapshot_json import SNAPSHOT_SCHEMA, snapshot_records

MONTH = "_month"


def month_of(col: str = "trade_date") -> Column:
    """Partition value of a row: its trade month, or 'none' for a missing date."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM"), F.lit("none"))


# ---------------------------------------------------------------- landing ingest


def curated_bars(raw: DataFrame) -> DataFrame:
    """Current version of each bar with n_versions; NaN prices, close <= 0 and volume < 0 as NULL."""
    cur = nan_prices_to_null(latest_versions(raw, count_versions=True))
    return cur.withColumns(
        {
            "close": F.when(F.col("close") > 0, F.col("close")),
            "volume": F.when(F.col("volume") >= 0, F.col("volume")),
            "n_versions": F.col("n_versions").cast("bigint"),
        }
    ).select(*BAR_SCHEMA.fieldNames(), "n_versions")


def run_bars_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> str:
    """Quarantine invalid landed rows and publish the curated bars table; returns its path.

    Both outputs are pure functions of the input and are written with
    overwrite, so rerunning on the same input leaves the same tables.
    """
    invalid_bars(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "bars_quarantine.parquet"))
    path = os.path.join(out_dir, "bars_curated.parquet")
    curated_bars(raw).write.mode("overwrite").parquet(path)
    return path


# ---------------------------------------------------------------- bar history upsert

BAR_HISTORY_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField(MONTH, T.StringType())])


def bar_history_store(spark: SparkSession, root: str) -> PartitionedStore:
    return PartitionedStore(spark, root, BAR_HISTORY_SCHEMA, MONTH)


def upsert_bars(store: PartitionedStore, batch: DataFrame, batch_id: str, watermark: str | None = None) -> dict:
    """Merge landed rows into the history: per (ticker, trade_date) the greatest fetched_at wins.

    Only the months the batch touches are read and rewritten.  A batch id
    already in the manifest is skipped, and the new watermark is committed
    together with the merged partitions.
    """
    m = store.manifest()
    if batch_id in m["meta"].get("batches", []):
        return m
    clean = batch.withColumns({c: nan_to_null(c) for c in DOUBLE_COLUMNS}).withColumn(MONTH, month_of())
    months = [r[0] for r in clean.select(MONTH).distinct().collect()]
    existing = store.read(months)
    merged = latest_versions(existing.unionByName(clean.select(*BAR_HISTORY_SCHEMA.fieldNames())))
    meta = {"batches": [*m["meta"].get("batches", []), batch_id]}
    if watermark is not None:
        meta["watermark"] = watermark
    return store.commit(merged, meta, parts=months)


# ---------------------------------------------------------------- snapshot history merge

DAY = "_day"


def day_of(col: str = "trade_date") -> Column:
    """Partition value of a record: its trade day, or 'none' for a missing date."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM-dd"), F.lit("none"))


SNAPSHOT_HISTORY_SCHEMA = T.StructType(
    [
        *SNAPSHOT_SCHEMA.fields,
        T.StructField("line_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField(DAY, T.StringType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in SNAPSHOT_HISTORY_SCHEMA.fields if f.name != DAY)


def snapshot_history_store(spark: SparkSession, root: str) -> PartitionedStore:
    """The history by trade day: a run restates a few days, and a merge rewrites only those.

    It has a folder of its own in ``root``, so that a history stored by month is merged anew and not mixed with it.
    """
    return PartitionedStore(spark, os.path.join(root, "by_day"), SNAPSHOT_HISTORY_SCHEMA, DAY)


def _merge_records(store: PartitionedStore, m: dict, records: DataFrame, days: list[str], runs: list[int]) -> dict:
    """Merge parsed records of ``days`` into the history and record their runs in the same commit."""
    both = store.read(days, m).unionByName(records.select(*SNAPSHOT_HISTORY_SCHEMA.fieldNames()))
    merged = dedup_latest(both.drop(DAY)).withColumn(DAY, day_of())
    return store.commit(merged, {"runs": sorted({*m["meta"].get("runs", []), *runs})}, days, m)


def merge_snapshot_runs(store: PartitionedStore, lines: DataFrame, run_ids: list[int]) -> dict:
    """Merge the archive lines of ``run_ids`` into the deduplicated snapshot history.

    Runs already recorded in the manifest are skipped, so a restart after a
    stop merges only what is missing.  The winner per (code, trade_date) is
    the newest stamp (a NULL stamp above all), then the greater line_id.
    """
    m = store.manifest()
    done = set(m["meta"].get("runs", []))
    todo = sorted(r for r in run_ids if r not in done)
    if not todo:
        return m
    recs = snapshot_records(lines.filter(F.col("run_id").isin(todo))).withColumn(DAY, day_of())
    days = [r[0] for r in recs.select(DAY).distinct().collect()]
    return _merge_records(store, m, recs, days, todo)


def merge_all_runs(store: PartitionedStore, lines: DataFrame) -> dict:
    """Merge the runs that the history does not record yet, one at a time in run order.

    Each run is a commit of its own, so a stopped job goes on with the first
    run that is missing.  The lines of all pending runs are parsed once, into
    a table partitioned by run, of which every merge reads its own folder.
    """
    m = store.manifest()
    pending = lines.filter(~F.col("run_id").isin(m["meta"].get("runs", [])))
    path = run_folder(store.spark, "pending_runs")
    parsed = snapshot_records(pending).withColumns({DAY: day_of(), "_run": F.col("run_id")})
    parsed.hint("rebalance", "_run").write.partitionBy("_run").parquet(path)
    records = store.spark.read.schema(parsed.schema).parquet(path)
    days = {r[0]: r[1] for r in records.groupBy("_run").agg(F.collect_set(DAY)).collect()}
    for (run,) in pending.select("run_id").distinct().orderBy("run_id").collect():
        m = _merge_records(store, m, records.filter(F.col("_run") == run), days.get(run, []), [run])
    return m
