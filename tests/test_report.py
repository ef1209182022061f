"""Signals, dedup, rebasing, forward fill and the overheated ranking on hand-made records."""

import datetime as dt

from pyspark.sql import functions as F

from sectorscope.functions.numeric import round_half_even
from sectorscope.functions.signals import signal_status
from sectorscope.functions.text import fixed_decimals, signed_change_text
from sectorscope.operators import report as rep
from sectorscope.sources.snapshot_json import SNAPSHOT_SCHEMA

D1, D2, D3 = dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 7)


def test_status_from_rounded_values(spark):
    cases = [
        (70.0, 0.5, "overheated"),
        (69.96, 0.5, "overheated"),
        (50.0, 1.004, "normal"),
        (50.0, 1.01, "overheated"),
        (30.04, 0.5, "undervalued"),
        (50.0, -0.004, "normal"),
        (50.0, -0.01, "undervalued"),
        (25.0, 1.2, "overheated"),
        (None, None, "normal"),
    ]
    df = spark.createDataFrame([(r, b) for r, b, _ in cases], "rsi double, pct_b double")
    rounded = df.select(round_half_even("rsi", 1).alias("rsi"), round_half_even("pct_b", 2).alias("pct_b"))
    got = [r.status for r in rounded.select(signal_status().alias("status")).collect()]
    assert got == [s for _, _, s in cases]


def test_display_text(spark):
    df = spark.createDataFrame([(1.0,), (-0.82,), (0.56,), (0.0,), (None,), (0.0001,)], "x double")
    got = [r.t for r in df.select(signed_change_text("x").alias("t")).collect()]
    assert got == ["+1.0", "-0.82", "+0.56", "0.0", None, "+0.0001"]
    fixed = [r.t for r in df.select(fixed_decimals("x", 2).alias("t")).collect()]
    assert fixed[:3] == ["1.00", "-0.82", "0.56"]


def record(code, day, price, rsi=80.0, pct_b=0.5, stamp=None, line_id=0):
    return (code, "s", day, price, 0.1, 0.0, 0.0, 0.0, rsi, pct_b, 1.0, stamp, line_id, 1)


def records_df(spark, rows):
    from pyspark.sql import types as T

    schema = T.StructType(
        [*SNAPSHOT_SCHEMA.fields, T.StructField("line_id", T.LongType()), T.StructField("run_id", T.LongType())]
    )
    return spark.createDataFrame(rows, schema)


def test_rebase_fill_and_rank(spark):
    rows = [
        record("A", D1, 100.0), record("A", D3, 120.0),
        record("B", D2, 50.0), record("B", D3, 100.0),
        record("C", D1, 200.0), record("C", D2, 300.0),
        record("D", D1, 50.0), record("D", D2, 55.0), record("D", D3, 60.0),
        record("E", D1, 10.0), record("E", D2, 10.0), record("E", D3, 9.0),
    ]
    dedup = rep.dedup_latest(records_df(spark, rows))
    axis = rep.axis_dates(dedup)
    assert axis == [D1, D2, D3]
    perf = rep.performance_index(dedup, axis=axis)
    filled = {(r.code, r.trade_date): r.index_filled for r in perf.collect()}
    assert [filled[("A", d)] for d in axis] == [100.0, 100.0, 120.0]
    assert [filled[("B", d)] for d in axis] == [None, None, None]
    assert [filled[("C", d)] for d in axis] == [100.0, 150.0, 150.0]
    assert [filled[("D", d)] for d in axis] == [100.0, 110.0, 120.0]
    assert [filled[("E", d)] for d in axis] == [100.0, 100.0, 90.0]
    top = rep.overheated_top_k(rep.latest_per_series(dedup), rep.current_index(perf, axis[-1]), 3).collect()
    assert [(r.rank, r.code, r.index_val, r.index_text) for r in top] == [
        (1, "A", 120.0, "120.0"), (2, "D", 120.0, "120.0"), (3, "E", 90.0, "90.0")
    ]
    chart = {r.code: r for r in rep.chart_series(perf, axis).collect()}
    assert chart["A"].labels == ["2026/01/05", "2026/01/06", "2026/01/07"]
    assert chart["B"].data == [None, None, None] and chart["C"].data == [100.0, 150.0, 150.0]


def test_dedup_newest_stamp_null_stamp_and_ties(spark):
    t0 = dt.datetime(2026, 1, 5, 15, 40)
    rows = [
        record("A", D1, 1.0, stamp=t0, line_id=1),
        record("A", D1, 2.0, stamp=t0 + dt.timedelta(hours=1), line_id=2),
        record("A", D1, 3.0, stamp=t0 - dt.timedelta(hours=1), line_id=9),
        record("B", D1, 1.0, stamp=t0, line_id=1),
        record("B", D1, 2.0, stamp=t0, line_id=5),
        record("C", D1, 1.0, stamp=t0, line_id=7),
        record("C", D1, 2.0, stamp=None, line_id=3),
    ]
    dedup = rep.dedup_latest(records_df(spark, rows))
    got = {r.code: r.price for r in dedup.collect()}
    assert got == {"A": 2.0, "B": 2.0, "C": 2.0}
    again = rep.dedup_latest(dedup)
    assert set(again.collect()) == set(dedup.collect())


def test_latest_is_kept_however_stale(spark):
    rows = [record("A", D1, 1.0), record("A", D3, 2.0), record("B", D1, 5.0)]
    latest = {r.code: r.trade_date for r in rep.latest_per_series(rep.dedup_latest(records_df(spark, rows))).collect()}
    assert latest == {"A": D3, "B": D1}


def test_empty_archive_gives_empty_results(spark):
    dedup = rep.dedup_latest(records_df(spark, []))
    axis = rep.axis_dates(dedup)
    assert axis == []
    assert rep.performance_index(dedup, axis=axis).count() == 0
    assert rep.signal_panel(dedup).count() == 0
    assert rep.overheated_top_k(rep.latest_per_series(dedup), rep.current_index(rep.performance_index(dedup, axis=axis), None)).count() == 0


def test_status_column_of_panel(spark):
    rows = [record("A", D1, 1.0, rsi=70.0, pct_b=0.5), record("B", D1, 1.0, rsi=20.0, pct_b=0.5), record("C", D1, 1.0, rsi=50.0, pct_b=0.5)]
    panel = rep.signal_panel(rep.dedup_latest(records_df(spark, rows))).select("code", "status", "report_date")
    assert {(r.code, r.status, r.report_date) for r in panel.collect()} == {
        ("A", "overheated", D1), ("B", "undervalued", D1), ("C", "normal", D1)
    }
    assert panel.filter(F.col("status").isNull()).count() == 0


def test_ticker_symbol_and_union(spark):
    from sectorscope.functions.text import ticker_symbol
    from sectorscope.operators.snapshot import union_series

    df = spark.createDataFrame([("1617",), ("1633",)], "code string")
    assert [r.t for r in df.select(ticker_symbol("code").alias("t")).collect()] == ["1617.T", "1633.T"]
    assert union_series(df, df, df.limit(1)).count() == 5


def test_shortest_decimal_text_keeps_every_digit(spark):
    from sectorscope.functions.text import shortest_decimal_text

    texts = {
        1e-19: "0.0000000000000000001", 1.2345678901234568e-05: "0.000012345678901234568", -2.5e-4: "-0.00025",
        1.0: "1.0", -0.82: "-0.82", 12345678.912: "12345678.912", -1e7: "-10000000.0", 1.5e20: "150000000000000000000.0", 0.0: "0.0",
    }
    df = spark.createDataFrame([(x,) for x in texts] + [(None,)], "x double")
    assert [r.t for r in df.select(shortest_decimal_text("x").alias("t")).collect()] == [*texts.values(), None]
