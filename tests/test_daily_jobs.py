"""The two daily jobs end to end, including empty inputs."""

import os

from sectorscope import catalog as C
from sectorscope.plans.daily_snapshot import run_daily_snapshot
from sectorscope.plans.sector_report import run_sector_report
from sectorscope.operators.snapshot import daily_snapshot
from sectorscope.sources.snapshot_json import LINE_SCHEMA, read_snapshot_json
from sectorscope.sources.bars import BAR_SCHEMA


def test_daily_snapshot_job_writes_snapshot_count_and_skipped(spark, small, scratch):
    b, ins, sec = C.bars(spark, small), C.instruments(spark, small), C.sectors(spark, small)
    run = run_daily_snapshot(spark, b, ins, sec, scratch)
    written = read_snapshot_json(spark, run.snapshot_path)
    assert run.row_count == written.count() == daily_snapshot(b, ins, sec).count()
    skipped = spark.read.parquet(run.skipped_path)
    assert set(r.code for r in skipped.collect()) == set(r.code for r in C.skipped_series(spark, small).collect())
    manifest = spark.read.json(os.path.join(scratch, "run.json")).first()
    assert manifest.row_count == run.row_count and manifest.as_of == str(run.as_of)


def test_daily_snapshot_job_on_no_bars_writes_an_empty_snapshot(spark, small, scratch):
    empty = spark.createDataFrame([], BAR_SCHEMA)
    run = run_daily_snapshot(spark, empty, C.instruments(spark, small), C.sectors(spark, small), scratch)
    assert run.row_count == 0
    assert read_snapshot_json(spark, run.snapshot_path).count() == 0
    assert spark.read.parquet(run.skipped_path).count() == C.instruments(spark, small).join(
        C.sectors(spark, small), "sector_code").count()


def test_sector_report_job_tables(spark, small, scratch):
    run = run_sector_report(spark, C.lines(spark, small), scratch)
    panel = spark.read.parquet(run.table("signal_panel"))
    assert sorted(r.pos for r in panel.collect()) == list(range(1, panel.count() + 1))
    assert spark.read.parquet(run.table("overheated_top_k")).count() <= 3
    perf = spark.read.parquet(run.table("performance_index"))
    assert perf.count() == panel.count() * min(300, C.deduped(spark, small).select("trade_date").distinct().count())
    chart = spark.read.parquet(run.table("chart_series")).collect()
    assert all(len(r.labels) == len(r.data) for r in chart)
    assert spark.read.parquet(run.table("quarantine")).count() >= 0


def test_sector_report_job_on_an_empty_archive(spark, scratch):
    run = run_sector_report(spark, spark.createDataFrame([], LINE_SCHEMA), scratch)
    for table in ("signal_panel", "performance_index", "overheated_top_k", "chart_series", "quarantine"):
        assert spark.read.parquet(run.table(table)).count() == 0, table
