"""Hand-worked indicator and snapshot cases for single series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sectorscope.operators.bars import current_bars
from sectorscope.operators.indicators import technical_indicators
from sectorscope.operators.snapshot import daily_snapshot
from sectorscope.functions.numeric import round_half_even
from tests.helpers import bars_df, instruments_df, sectors_df, series_rows, weekdays

CASES = {
    "up": ([100.0 + i for i in range(80)], (0.56, 1.13, 7.19, 26.06, 100.0, 0.9), 6),
    "down": ([200.0 - i for i in range(80)], (-0.82, -1.63, -9.02, -23.42, 0.0, 0.1), 6),
    "zigzag": ([100.0 + i % 2 for i in range(80)], (1.0, 0.4, 0.48, 0.49, 50.0, 0.74), 6),
    "spike": ([100.0] * 79 + [120.0], (20.0, 15.38, 19.05, 19.68, 100.0, 1.56), 1),
}


def snapshot_of(spark, closes, volumes=None, as_of=None):
    rows = series_rows("T1.T", closes, volumes)
    as_of = as_of or rows[-1][1]
    return daily_snapshot(bars_df(spark, rows), instruments_df(spark, ["T1"]), sectors_df(spark), as_of)


@pytest.mark.parametrize("case", sorted(CASES))
def test_last_row_values(spark, case):
    closes, expected, n_rows = CASES[case]
    snap = snapshot_of(spark, closes).orderBy(F.col("trade_date").desc()).collect()
    assert len(snap) == n_rows
    last = snap[0]
    got = (last.change_pct, last.dev_5, last.dev_25, last.dev_75, last.rsi, last.pct_b)
    assert got == expected
    assert last.sector == "食品" and last.volume_ratio == 1.0


def test_flat_series_has_no_rsi_and_no_rows(spark):
    closes = [100.0] * 80
    ind = technical_indicators(current_bars(bars_df(spark, series_rows("T1.T", closes)))).orderBy("trade_date").collect()
    last = ind[-1]
    assert last.rsi is None and last.pct_b == 0.0 and last.dev_75 == 0.0
    assert snapshot_of(spark, closes).count() == 0


def test_rsi_starts_on_row_14(spark):
    ind = technical_indicators(current_bars(bars_df(spark, series_rows("T1.T", [100.0 + i for i in range(30)]))))
    rows = ind.orderBy("trade_date").collect()
    assert rows[12].rsi is None and rows[13].rsi == 100.0


def test_too_short_long_and_hole(spark):
    assert snapshot_of(spark, [100.0 + i for i in range(74)]).count() == 0
    long = snapshot_of(spark, [100.0 + i for i in range(400)]).orderBy("trade_date").collect()
    days = weekdays(400)
    assert len(long) == 250 and long[0].trade_date == days[150]
    holed = [100.0 + i for i in range(160)]
    holed[79] = None
    kept = snapshot_of(spark, holed).orderBy("trade_date").collect()
    days = weekdays(160)
    assert [r.trade_date for r in kept] == days[74:79] + days[154:160]


def test_volume_ratio_cases(spark):
    spike = snapshot_of(spark, [100.0 + i for i in range(80)], [1000] * 75 + [100, 100, 100, 100, 600])
    assert spike.orderBy(F.col("trade_date").desc()).first().volume_ratio == 3.0
    idle = snapshot_of(spark, [100.0 + i for i in range(80)], [1000] * 75 + [0, 0, 0, 0, 0])
    assert idle.orderBy(F.col("trade_date").desc()).first().volume_ratio == 0.0


def test_rounding_uses_the_scaled_binary_value(spark):
    df = spark.createDataFrame([(100.25,), (100.75,), (1.015,), (8.345,), (-0.004,)], "x double")
    got = df.select(round_half_even("x", 1).alias("r1"), round_half_even("x", 2).alias("r2")).collect()
    assert [r.r1 for r in got[:2]] == [100.2, 100.8]
    assert [r.r2 for r in got[2:]] == [1.01, 8.35, 0.0]
    assert str(got[4].r2) == "0.0"


def test_later_bar_never_changes_earlier_rows(spark):
    closes = [100.0 + (i * 7) % 11 for i in range(120)]
    short = technical_indicators(current_bars(bars_df(spark, series_rows("T1.T", closes[:100]))))
    full = technical_indicators(current_bars(bars_df(spark, series_rows("T1.T", closes))))
    cut = weekdays(100)[-1]
    assert set(short.collect()) == set(full.filter(F.col("trade_date") <= dt.date(cut.year, cut.month, cut.day)).collect())


def test_series_are_independent_and_rsi_bounded(spark):
    a = series_rows("A.T", [100.0 + (i * 13) % 17 for i in range(90)])
    b = series_rows("B.T", [50.0 + (i * 5) % 9 for i in range(90)])
    both = technical_indicators(current_bars(bars_df(spark, a + b)))
    alone = technical_indicators(current_bars(bars_df(spark, a)))
    assert set(both.filter(F.col("ticker") == "A.T").collect()) == set(alone.collect())
    rsis = [r.rsi for r in both.select("rsi").collect() if r.rsi is not None]
    assert rsis and all(0.0 <= x <= 100.0 for x in rsis)


def test_newest_fetched_version_wins_and_bad_values_are_null(spark):
    rows = series_rows("T1.T", [100.0, 101.0, 102.0])
    d = rows[1][1]
    later = dt.datetime(d.year, d.month, d.day, 9, 0, tzinfo=dt.timezone.utc)
    rows.append(("T1.T", d, 1.0, 1.0, 1.0, 0.0, -5, 0.0, 0.0, later))
    rows.append(rows[0])
    cur = current_bars(bars_df(spark, rows)).orderBy("trade_date").collect()
    assert len(cur) == 3
    assert cur[1].close is None and cur[1].volume is None and cur[1].open == 1.0
