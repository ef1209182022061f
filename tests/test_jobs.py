"""Restartable jobs: upserts, history merges, incremental indicators and the resumable snapshot."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sectorscope import catalog as C
from sectorscope.operators.bars import current_bars, latest_versions, nan_prices_to_null
from sectorscope.operators.indicators import technical_indicators
from sectorscope.operators.report import dedup_latest
from sectorscope.operators.snapshot import daily_snapshot, universe
from sectorscope.plans.ingest import (
    HISTORY_COLUMNS,
    bar_history_store,
    merge_all_runs,
    merge_snapshot_runs,
    snapshot_history_store,
    upsert_bars,
)
from sectorscope.plans.resume import (
    build_indicator_table,
    commit_snapshot_batch,
    indicator_store,
    resume_daily_snapshot,
    start_or_load_run,
    update_indicator_table,
)
from sectorscope.sources.bars import DOUBLE_COLUMNS
from sectorscope.sources.snapshot_json import snapshot_records
from tests.helpers import bars_df, series_rows

CUT = dt.datetime(2026, 12, 23, tzinfo=dt.timezone.utc)


def expected_current(raw):
    return latest_versions(raw).withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in DOUBLE_COLUMNS})


def test_upsert_in_pieces_any_order_and_twice(spark, small, scratch):
    raw = C.bars(spark, small)
    want = set(expected_current(raw).collect())
    store = bar_history_store(spark, os.path.join(scratch, "h"))
    early = F.col("fetched_at") < F.lit(CUT)
    mid = F.col("fetched_at") < F.lit(CUT + dt.timedelta(days=3))
    upsert_bars(store, raw.filter(early), "initial")
    upsert_bars(store, raw.filter(~mid), "late")
    upsert_bars(store, raw.filter(mid & ~early), "middle")
    upsert_bars(store, raw.filter(mid & ~early), "middle")
    got = store.read().drop("_month")
    assert got.count() == len(want)
    assert set(got.select(*expected_current(raw).columns).collect()) == want
    versions = store.manifest()["version"]
    upsert_bars(store, raw.filter(~mid), "late")
    assert store.manifest()["version"] == versions


def test_snapshot_history_does_not_depend_on_grouping(spark, small, scratch):
    lines = C.lines(spark, small)
    runs = sorted(r[0] for r in lines.select("run_id").distinct().collect())
    one = snapshot_history_store(spark, os.path.join(scratch, "one"))
    merge_snapshot_runs(one, lines, runs)
    many = snapshot_history_store(spark, os.path.join(scratch, "many"))
    for i in range(0, len(runs), 7):
        merge_snapshot_runs(many, lines, runs[i : i + 7])
    merge_snapshot_runs(many, lines, runs[:3])
    want = set(dedup_latest(snapshot_records(lines)).select(*HISTORY_COLUMNS).collect())
    assert set(one.read().select(*HISTORY_COLUMNS).collect()) == want
    assert set(many.read().select(*HISTORY_COLUMNS).collect()) == want
    assert many.manifest()["meta"]["runs"] == runs


def test_snapshot_history_merges_one_run_at_a_time_and_goes_on_after_a_stop(spark, small, scratch):
    lines = C.lines(spark, small)
    runs = sorted(r[0] for r in lines.select("run_id").distinct().collect())[:6]
    lines = lines.filter(F.col("run_id").isin(runs))
    store = snapshot_history_store(spark, os.path.join(scratch, "history"))
    merge_all_runs(store, lines.filter(F.col("run_id") <= runs[1]))
    assert store.manifest()["version"] == 2
    merge_all_runs(store, lines)
    merge_all_runs(store, lines)
    assert (store.manifest()["version"], store.manifest()["meta"]["runs"]) == (6, runs)
    want = set(dedup_latest(snapshot_records(lines)).select(*HISTORY_COLUMNS).collect())
    assert set(store.read().select(*HISTORY_COLUMNS).collect()) == want


def test_incremental_indicators_equal_full_recompute(spark, small, scratch):
    raw = C.bars(spark, small)
    store = indicator_store(spark, os.path.join(scratch, "ind"))
    build_indicator_table(store, raw.filter(F.col("fetched_at") < F.lit(CUT)), "initial")
    before = store.read()
    new = raw.filter(F.col("fetched_at") >= F.lit(CUT))
    update_indicator_table(store, raw, new, "u1")
    update_indicator_table(store, raw, new, "u1")
    full = technical_indicators(current_bars(raw), key="ticker")
    cols = ["ticker", "trade_date", "close", "rsi", "pct_b", "dev_25", "volume_ratio", "change_pct"]
    assert set(store.read().select(*cols).collect()) == set(full.select(*cols).collect())
    touched = new.select("ticker").distinct()
    untouched_before = set(before.join(touched, "ticker", "left_anti").select(*cols).collect())
    untouched_after = set(store.read().join(touched, "ticker", "left_anti").select(*cols).collect())
    assert untouched_before == untouched_after


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark, small, scratch):
    b, ins, sec = C.bars(spark, small), C.instruments(spark, small), C.sectors(spark, small)
    root = os.path.join(scratch, "resume")
    params = start_or_load_run(spark, root, b)
    codes = sorted(r.code for r in universe(ins, sec).select("code").distinct().collect())
    first = universe(ins, sec).select("code").filter(F.col("code") < F.lit(codes[len(codes) // 2]))
    commit_snapshot_batch(spark, root, b, ins, sec, first, params, "b000000")
    os.makedirs(os.path.join(root, "batches", "b000001"))
    got = resume_daily_snapshot(spark, root, b, ins, sec)
    want = daily_snapshot(b, ins, sec)
    assert got.count() == want.count()
    assert set(got.collect()) == set(want.collect())
    again = resume_daily_snapshot(spark, root, b, ins, sec)
    assert again.count() == want.count()


def test_landing_ingest_rerun_is_stable(spark, small):
    first = set(C.bars_landing_ingest(spark, small).collect())
    second = set(C.bars_landing_ingest(spark, small).collect())
    assert first == second
    raw = C.bars(spark, small)
    assert len(first) == raw.select("ticker", "trade_date").distinct().count()
    cur = nan_prices_to_null(latest_versions(raw))
    assert {(r.ticker, r.trade_date) for r in cur.collect()} == {(r.ticker, r.trade_date) for r in first}


def test_incremental_update_with_mid_history_revisions(spark, scratch):
    from tests.helpers import bars_df, series_rows

    # Made-up series: A is revised at row 150 of 300, B is new, C has only 40 rows before its change.
    a = series_rows("A.T", [100.0 + (i * 7) % 13 for i in range(300)])
    a[120] = a[120][:5] + (float("nan"),) + a[120][6:]
    c = series_rows("C.T", [50.0 + (i * 3) % 5 for i in range(60)])
    old = a + c
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    revised = [a[150][:5] + (111.5,) + a[150][6:9] + (late,), c[40][:5] + (49.0,) + c[40][6:9] + (late,)]
    newcomer = [r[:9] + (late,) for r in series_rows("B.T", [10.0 + i for i in range(90)])]
    old_df = bars_df(spark, old)
    all_df = bars_df(spark, old + revised + newcomer)
    store = indicator_store(spark, os.path.join(scratch, "ind"))
    build_indicator_table(store, old_df, "initial")
    update_indicator_table(store, all_df, bars_df(spark, revised + newcomer), "u1")
    full = technical_indicators(current_bars(all_df), key="ticker")
    cols = ["ticker", "trade_date", "close", "ma_75", "rsi", "sd_20", "pct_b", "volume_ratio", "change_pct", "dev_25"]
    got, want = set(store.read().select(*cols).collect()), set(full.select(*cols).collect())
    assert got == want


def test_codes_without_rows_are_not_computed_again(spark, scratch, monkeypatch):
    from sectorscope.plans import resume
    from tests.helpers import bars_df, instruments_df, sectors_df, series_rows

    # B has too few bars for any row, and C has none.
    raw = bars_df(spark, series_rows("A.T", [100.0 + i % 9 for i in range(90)]) + series_rows("B.T", [5.0] * 10))
    ins, sec, root = instruments_df(spark, ["A", "B", "C"]), sectors_df(spark), os.path.join(scratch, "run")
    params = start_or_load_run(spark, root, raw)
    commit_snapshot_batch(spark, root, raw, ins, sec, spark.createDataFrame([("B",), ("C",)], "code string"), params, "b000000")
    computed = []
    commit = resume.commit_snapshot_batch
    monkeypatch.setattr(resume, "commit_snapshot_batch", lambda *a: computed.extend(r[0] for r in a[5].collect()) or commit(*a))
    assert resume_daily_snapshot(spark, root, raw, ins, sec).count() == daily_snapshot(raw, ins, sec).count() == 16
    assert computed == ["A"]
    resume_daily_snapshot(spark, root, raw, ins, sec)
    assert computed == ["A"]


def test_a_run_over_no_bars_can_be_resumed(spark, scratch):
    from tests.helpers import bars_df, instruments_df, sectors_df

    for _ in range(2):
        assert resume_daily_snapshot(spark, os.path.join(scratch, "run"), bars_df(spark, []), instruments_df(spark, ["A"]), sectors_df(spark)).count() == 0


def test_a_merge_rewrites_only_the_days_of_its_run(spark, scratch):
    # Made-up archive lines: the second run restates one of two days of the same month.
    body = lambda day, price: f'{{"コード": "A", "日付": "2026-07-0{day}", "現在値": {price}}}'
    rows = [(1, 1, body(1, 10.0)), (2, 1, body(2, 20.0)), (3, 2, body(2, 21.0))]
    lines = spark.createDataFrame(rows, "line_id bigint, run_id bigint, body string").withColumn("landed_at", F.current_timestamp())
    store = snapshot_history_store(spark, os.path.join(scratch, "history"))
    merge_all_runs(store, lines)
    parts = store.manifest()["parts"]
    assert parts == {"2026-07-01": "v000001", "2026-07-02": "v000002"}
    assert sorted((str(r["trade_date"]), r["price"]) for r in store.read().collect()) == [("2026-07-01", 10.0), ("2026-07-02", 21.0)]
