"""Factsheets, trades by signal and the published daily run, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sectorscope import catalog as C
from sectorscope.operators.bars import current_bars
from sectorscope.operators.performance import instrument_factsheet, signal_trades
from sectorscope.plans import daily_run
from tests.helpers import bars_df, instruments_df, sectors_df, series_rows


def test_factsheet_with_a_dividend_on_a_day_without_a_price(spark):
    nan = float("nan")
    a = series_rows("A", [50.0, 100.0, nan, 80.0, 80.0, 120.0])
    a[2], a[5] = (*a[2][:7], 4.0, *a[2][8:]), (*a[5][:7], nan, *a[5][8:])  # a made-up dividend of 4 while trading was halted
    rows = a + series_rows("B", [10.0]) + series_rows("C", [nan] * 6)
    day = [r[1] for r in a]
    got = {r["ticker"]: tuple(r)[1:] for r in instrument_factsheet(current_bars(bars_df(spark, rows)), day[0]).collect()}
    assert got.keys() == {"A", "B"}
    assert got["B"] == (day[0], day[0], 100.0, 100.0, None, 0.0, day[0])
    assert got["A"][:2] == (day[0], day[5]) and got["A"][6] == day[3]
    changes = [100.0, -20.0, 0.0, 50.0]
    deviation = (sum((x - 32.5) ** 2 for x in changes) / 3) ** 0.5
    assert got["A"][2:6] == pytest.approx((240.0, 100 * 2 * 0.84 * 1.5, deviation, -20.0))
    later = instrument_factsheet(current_bars(bars_df(spark, rows)), day[3]).filter("ticker = 'A'").first()
    assert (later["first_date"], later["price_index"], later["total_index"]) == (day[3], 150.0, 150.0)


def test_each_trade_starts_where_the_last_one_ended(spark):
    day = [r[1] for r in series_rows("X", [1.0] * 12)]
    # Made-up signals: u undervalued, o overheated, n normal; an open of None cannot be traded at.
    marks = {"A": "uunoonuuoouo", "B": "onnnnnnnnnnu", "C": "uonnnnnnnnnn"}
    opens = {"A": [10, 11, None, 13, 14, 15, 16, None, 18, 19, 20, 21], "B": [5] * 12, "C": [5, None, 7, 8, 9, 9, 9, 9, 9, 9, 9, 9]}
    rsi = {"u": 20.0, "o": 80.0, "n": 50.0}
    rows = [(t, d, float(o) if o else None, rsi[m], 0.5) for t in marks for d, o, m in zip(day, opens[t], marks[t])]
    got = signal_trades(spark.createDataFrame(rows, "ticker string, trade_date date, open double, rsi double, pct_b double"))
    assert sorted(tuple(r)[:5] for r in got.collect()) == [
        ("A", day[1], 11.0, day[4], 14.0), ("A", day[8], 18.0, day[9], 19.0), ("A", day[11], 21.0, None, None), ("C", day[2], 7.0, None, None),
    ]
    assert got.filter("exit_date IS NULL AND return_pct IS NOT NULL").count() == 0


def test_a_failed_run_leaves_the_published_report(spark, small, scratch, monkeypatch):
    b, ins, sec = C.bars(spark, small), C.instruments(spark, small), C.sectors(spark, small)
    assert daily_run.published_report(spark, scratch) is None
    first = daily_run.run_daily(spark, b, ins, sec, scratch)
    report = spark.read.parquet(f"{first}/report.parquet")
    assert set(report.drop("index_val", "rank").collect()) == set(C.todays_signals(spark, small).collect())
    assert spark.read.parquet(f"{first}/chart_series.parquet").filter(F.size("data") == 300).count() == report.count()

    def fail(*_):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(daily_run, "chart_series", fail)
        with pytest.raises(OSError):
            daily_run.run_daily(spark, b, ins, sec, scratch)
    assert daily_run.published_report(spark, scratch) == first
    # Too few bars for any complete row: the empty report replaces the old one.
    short = bars_df(spark, series_rows("A.T", [1.0] * 9))
    empty = daily_run.run_daily(spark, short, instruments_df(spark, ["A"]), sectors_df(spark), scratch)
    assert daily_run.published_report(spark, scratch) == empty != first
    assert spark.read.parquet(f"{empty}/report.parquet").count() == 0


def test_earlier_days_are_run_with_their_own_chart(spark, small, scratch):
    b, ins, sec = C.bars(spark, small), C.instruments(spark, small), C.sectors(spark, small)
    day = b.select(F.date_sub(F.max("trade_date"), 60)).first()[0]
    out = daily_run.run_daily(spark, b, ins, sec, scratch, day, dt.datetime(2026, 1, 1, 9, 0))
    labels = spark.read.parquet(f"{out}/chart_series.parquet").select(F.max(F.array_max("labels"))).first()[0]
    assert labels <= day.strftime("%Y/%m/%d") and spark.read.parquet(f"{out}/report.parquet").agg(F.max("trade_date")).first()[0] <= day


def test_the_next_fill_is_carried_and_not_looked_for_from_every_row(spark, small):
    plan = C.signal_trades(spark, small)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
