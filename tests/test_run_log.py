"""Complete runs of the archive, and fetches compared with what landed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sectorscope import catalog as C
from sectorscope.operators.report import dedup_latest
from sectorscope.plans.complete_runs import merge_complete_runs
from sectorscope.plans.ingest import HISTORY_COLUMNS, snapshot_history_store
from sectorscope.sources import LINE_SCHEMA, RUN_LOG_SCHEMA
from sectorscope.sources.snapshot_json import snapshot_records

AT = dt.datetime(2026, 1, 5, 7, tzinfo=dt.timezone.utc)


def line(line_id: int, run: int, code: str, price: float, stamp: str = "2026-01-05 15:40") -> tuple:
    """A made-up archive line."""
    return line_id, run, f'{{"コード": "{code}", "日付": "2026-01-05", "現在値": {price}, "更新日時": "{stamp}"}}', AT


def test_each_run_is_held_back_or_merged_and_counted(spark, scratch):
    lines = spark.createDataFrame(
        [
            line(1, 1, "A", 1.0), line(2, 1, "B", 1.0), line(3, 1, "B", 2.0),
            line(4, 2, "A", 9.0),  # its writer stopped
            line(5, 3, "A", 3.0, "2026-01-05 15:30"),  # an older stamp than in run 1
            line(6, 3, "B", 2.0), line(7, 3, "C", 1.0), (8, 3, '{"broken', AT),
            line(9, 4, "A", 9.0), line(10, 5, "C", 9.0),
        ],
        LINE_SCHEMA,
    )
    done = lambda write, run, n: (write, run, AT, AT, n)
    log = [done(1, 1, 1), done(2, 1, 2), done(3, 2, 1), (4, 2, AT, None, None), done(5, 3, 4), done(6, 4, 2), done(7, 6, 0)]
    log = spark.createDataFrame(log, RUN_LOG_SCHEMA)
    store = snapshot_history_store(spark, os.path.join(scratch, "history"))
    want = [
        (1, "complete", 3, 3, 2, 0), (2, "stopped", 1, 1, 0, 0), (3, "complete", 4, 4, 1, 1),
        (4, "mismatch", 1, 2, 0, 0), (5, "unlogged", 1, None, 0, 0), (6, "complete", 0, 0, 0, 0),
    ]
    for _ in range(2):  # the second call finds nothing to merge
        assert sorted(tuple(r) for r in merge_complete_runs(store, lines, log).collect()) == want
        assert store.manifest()["version"] == 1
    assert {(r["code"], r["line_id"]) for r in store.read().collect()} == {("A", 1), ("B", 6), ("C", 7)}


def test_runs_merged_in_two_calls_give_the_same_report(spark, small, scratch):
    lines, log = C.lines(spark, small), C.run_log(spark, small)
    half = lines.agg(F.percentile("run_id", F.lit(0.5))).first()[0]
    store = snapshot_history_store(spark, os.path.join(scratch, "history"))
    merge_complete_runs(store, lines.filter(F.col("run_id") <= half), log.filter(F.col("run_id") <= half))
    report = merge_complete_runs(store, lines, log)
    assert set(report.collect()) == set(C.complete_runs_merge(spark, small).collect())
    history = store.read().select(*HISTORY_COLUMNS)
    complete = lines.join(report.filter("state = 'complete'"), "run_id", "left_semi")
    assert set(history.collect()) == set(dedup_latest(snapshot_records(complete)).select(*HISTORY_COLUMNS).collect())
    assert history.count() == report.agg(F.sum("n_inserted")).first()[0]
