"""Shared tickers, strict archive lines, empty tables and sector lines, with results worked out by hand."""

import datetime as dt
import os

import pytest

from sectorscope import catalog
from sectorscope.operators import bars, quality, report, snapshot
from sectorscope.sources.snapshot_json import parse_snapshot_lines
from tests.helpers import bars_df, instruments_df, sectors_df, series_rows


def test_instruments_that_share_a_ticker_keep_their_series(spark):
    raw = bars_df(spark, series_rows("A.T", [100.0 + i for i in range(80)]))
    both = instruments_df(spark, ["A", "B"]).replace("B.T", "A.T")
    last = bars.max_trade_date(raw)
    coded = snapshot.universe_bars(raw, both, sectors_df(spark), last)
    assert {(r["code"], r["count"]) for r in coded.groupBy("code").count().collect()} == {("A", 80), ("B", 80)}
    stale = quality.stale_series(raw, both, last + dt.timedelta(days=1))
    assert {r["code"] for r in stale.collect()} == {"A", "B"}
    assert bars.attach_first_code(raw, both).count() == 80
    restated = quality.restated_series(raw, both, dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc), last)
    assert [(r["ticker"], r["code"], r["n_changed"]) for r in restated.collect()] == [("A.T", "A", 80)]


@pytest.mark.parametrize(
    "body, problem",
    [
        ('{"コード": "A", "日付": "2026-01-05", "RSI": NaN, "現在値": "12.5"}', None),
        ('{"日付": "2026-01-05"} xyz', "malformed"),
        ('{"日付": "2026-01-05"}, {"日付": "2026-01-06"}', "malformed"),
        ("{'日付': '2026-01-05'}", "malformed"),
        ('["日付"]', "malformed"),
        ('{"日付": "2026-01-', "malformed"),
        ('{"コード": "A"}', "missing_date"),
        ('{"日付": "2026-01-05", "RSI": "12d"}', "bad_value"),
        ('{"日付": "2026-01-05", "RSI": "Infinity"}', "bad_value"),
    ],
)
def test_only_one_json_object_with_numbers_is_a_clean_line(spark, body, problem):
    # Made-up archive lines, some of them broken on purpose.
    lines = spark.createDataFrame([(1, 1, body)], "line_id long, run_id long, body string")
    assert [r["problem"] for r in parse_snapshot_lines(lines).collect()] == [problem]


def test_queries_on_empty_tables(spark, small, scratch):
    for table in ("daily_bars", "snapshot_lines", "fetch_attempts", "instruments", "sectors"):
        rows = spark.read.parquet(os.path.join(small, f"{table}.parquet"))
        (rows if table in ("instruments", "sectors") else rows.limit(0)).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    empty = ("lookback_window", "drop_incomplete", "tail_per_series", "stale_series", "restated_series", "fetch_restart_plan",
             "snapshot_rows", "sector_performance_index", "sector_overheated_top_k", "signal_panel")
    assert {name: getattr(catalog, name)(spark, scratch).count() for name in empty} == dict.fromkeys(empty, 0)
    universe = catalog.instrument_universe(spark, scratch).where("in_universe").count()
    assert catalog.skipped_series(spark, scratch).count() == universe


def test_sector_lines_are_means_of_filled_code_lines(spark):
    days = [dt.date(2026, 1, d) for d in (5, 6, 7)]
    rows = [("A", "x", days[0], 100.0, 100.0), ("A", "x", days[1], None, 100.0), ("A", "x", days[2], 120.0, 120.0),
            ("B", "x", days[0], 100.0, 100.0), ("B", "x", days[1], None, 100.0), ("B", "x", days[2], None, 100.0),
            ("C", "y", days[2], 130.0, 130.0), ("D", None, days[2], 9.0, 9.0)]
    perf = spark.createDataFrame(rows, "code string, sector string, trade_date date, index_val double, index_filled double")
    lines = report.sector_index(perf)
    assert sorted(tuple(r) for r in lines.where("sector = 'x'").collect()) == [
        ("x", days[0], 100.0, 100.0), ("x", days[1], None, 100.0), ("x", days[2], 110.0, 110.0)]
    latest = spark.createDataFrame(
        [("A", "x", 80.0, 0.5), ("B", "x", 60.0, 0.5), ("C", "y", 10.0, 1.2), ("D", None, 99.0, 2.0), ("E", "z", 50.0, 0.5)],
        "code string, sector string, rsi double, pct_b double",
    )
    top = report.sector_overheated_top_k(latest, lines, days[2]).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(1, "y", 130.0, 10.0, 1.2), (2, "x", 110.0, 70.0, 0.5)]
