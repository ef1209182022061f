"""Merge only complete archive runs into the snapshot history, and report what each run changed.

A run is complete when every one of its writers finished and the lines that
they logged are the lines that arrived.  Other runs are held back until they
are; a later call merges them then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.operators.report import dedup_latest
from sectorscope.plans.ingest import DAY, SNAPSHOT_HISTORY_SCHEMA, day_of
from sectorscope.plans.store import PartitionedStore
from sectorscope.session import run_folder
from sectorscope.sources.snapshot_json import snapshot_records

UNLOGGED, STOPPED, MISMATCH, COMPLETE = "unlogged", "stopped", "mismatch", "complete"


def run_states(lines: DataFrame, run_log: DataFrame) -> DataFrame:
    """(run_id, state, n_lines, n_logged) for every run that has lines or a log entry.

    ``unlogged`` runs are not in the log, ``stopped`` ones have a writer that
    did not finish, and ``mismatch`` means that another number of lines arrived
    than was logged.
    """
    arrived = lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_lines"))
    unfinished = F.col("finished_at").isNull() | F.col("lines_written").isNull()
    logged = run_log.groupBy("run_id").agg(F.sum("lines_written").alias("n_logged"), F.max(unfinished).alias("_stopped"))
    both = arrived.join(logged, "run_id", "full_outer").withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("bigint"))
    state = (
        F.when(F.col("_stopped").isNull(), UNLOGGED)
        .when(F.col("_stopped"), STOPPED)
        .when(F.col("n_logged") != F.col("n_lines"), MISMATCH)
        .otherwise(COMPLETE)
    )
    return both.select("run_id", state.alias("state"), "n_lines", "n_logged")


def run_changes(records: DataFrame, history: DataFrame) -> DataFrame:
    """(run_id, n_inserted, n_replaced): what merging the runs of ``records`` one after the other changes in ``history``.

    ``records`` has at most one record for each run, code and date.  A record
    is compared with the best of the history and all earlier runs, a running
    maximum per key, so no run has to be merged to count the next one.
    """
    rank = F.struct(F.col("updated_at").isNull().alias("no_stamp"), "updated_at", "line_id")
    key = ("code", "trade_date")
    seen = history.select(*key, F.lit(None).cast("bigint").alias("run_id"), rank.alias("rank")).unionByName(
        records.select(*key, "run_id", rank.alias("rank"))
    )
    earlier = Window.partitionBy(*key).orderBy(F.col("run_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    judged = seen.withColumn("best", F.max("rank").over(earlier)).filter("run_id IS NOT NULL")
    return judged.groupBy("run_id").agg(
        F.count_if(F.col("best").isNull()).alias("n_inserted"), F.count_if(F.col("rank") > F.col("best")).alias("n_replaced")
    )


def merge_complete_runs(store: PartitionedStore, lines: DataFrame, run_log: DataFrame) -> DataFrame:
    """Merge the complete runs that ``store`` does not record yet; returns the report of all runs.

    The report has run_id, state, n_lines, n_logged, n_inserted and n_replaced.
    History, merged runs and their counts are committed together, so a stopped
    call changes nothing and a repeated one neither the history nor the report.
    """
    spark, m = store.spark, store.manifest()
    states = run_states(lines, run_log)
    merged = set(m["meta"].get("runs", []))
    todo = [r["run_id"] for r in states.filter(F.col("state") == COMPLETE).select("run_id").collect() if r["run_id"] not in merged]
    if todo:
        path = run_folder(spark, "complete_runs")
        own = lines.join(F.broadcast(spark.createDataFrame([(r,) for r in todo], "run_id bigint")), "run_id", "left_semi")
        best_of_run = dedup_latest(snapshot_records(own), keys=("code", "trade_date", "run_id")).withColumn(DAY, day_of())
        best_of_run.select(*SNAPSHOT_HISTORY_SCHEMA.fieldNames()).write.parquet(path)
        records = spark.read.schema(SNAPSHOT_HISTORY_SCHEMA).parquet(path)
        days = [r[0] for r in records.select(DAY).distinct().collect()]
        history = store.read(days, m)
        changes = {str(r["run_id"]): [r["n_inserted"], r["n_replaced"]] for r in run_changes(records, history).collect()}
        best = dedup_latest(history.unionByName(records).drop(DAY)).withColumn(DAY, day_of())
        meta = {"runs": sorted(merged.union(todo)), "changes": m["meta"].get("changes", {}) | changes}
        m = store.commit(best, meta, days, m)
    counts = [(int(run), *n) for run, n in m["meta"].get("changes", {}).items()]
    changed = spark.createDataFrame(counts, "run_id bigint, n_inserted bigint, n_replaced bigint")
    return states.join(F.broadcast(changed), "run_id", "left").na.fill(0, ["n_inserted", "n_replaced"])
