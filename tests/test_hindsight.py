"""Past signals under later data, what followed them, sector baskets and co-moving instruments."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope import catalog as C
from sectorscope.operators.backtest import signal_backtest
from sectorscope.operators.baskets import sector_basket_snapshot, sector_baskets
from sectorscope.operators.bars import current_bars, latest_versions
from sectorscope.operators.indicators import technical_indicators
from sectorscope.operators.replay import indicator_history, panel_bars, panel_replay
from sectorscope.operators.revisions import signal_revision_audit
from sectorscope.operators.snapshot import daily_snapshot
from sectorscope.operators.report import classify_signals, latest_per_series
from sectorscope.plans.daily_snapshot import complete_flag
from sectorscope.plans.sector_baskets import run_sector_baskets
from sectorscope.sources.snapshot_json import read_snapshot_json
from tests.helpers import bars_df, instruments_df, sectors_df, series_rows

UTC = dt.timezone.utc


def wave(n: int) -> list[float]:
    return [100.0 + (i * 7) % 13 + (i % 5) for i in range(n)]


def landed(row: tuple, days_later: int, close: float | None = None) -> tuple:
    """The same bar as it lands some days later, with another close if one is given."""
    price = row[5] if close is None else close
    return (row[0], row[1], price, price, price, price, *row[6:9], row[9] + dt.timedelta(days=days_later))


def test_bars_that_land_on_their_day_change_no_signal(spark):
    rows = series_rows("A.T", wave(120))
    audit = signal_revision_audit(bars_df(spark, rows), instruments_df(spark, ["A"]), sectors_df(spark))
    assert audit.count() == 0
    # A second version on the same day was never the published one.
    corrected = rows[:99] + [landed(rows[99], 0, 300.0)[:9] + (rows[99][9] - dt.timedelta(hours=2),)] + rows[99:]
    assert signal_revision_audit(bars_df(spark, corrected), instruments_df(spark, ["A"]), sectors_df(spark)).count() == 0


def test_audit_equals_the_job_on_what_had_landed(spark):
    a, b = series_rows("A.T", wave(130)), series_rows("B.T", wave(130))
    # Made-up corrections: a price spike taken back after a week, two bars that land late, one of them revised again,
    # and a bar without a close that gets one only a month later.
    rows = a[:90] + [landed(a[90], 0, 400.0), landed(a[90], 7)] + a[91:100] + [landed(a[100], 3), landed(a[100], 9, 20.0)] + a[101:]
    rows += b[:80] + [b[80][:5] + (float("nan"),) + b[80][6:], landed(b[80], 30)] + b[81:110] + [landed(b[110], 4)] + b[111:]
    raw, ins, sec = bars_df(spark, rows).checkpoint(), instruments_df(spark, ["A", "B"]), sectors_df(spark)
    got = {(r["as_of"], r["code"]): tuple(r)[2:] for r in signal_revision_audit(raw, ins, sec).collect()}
    replay = {(r["as_of"], r["code"]): (r["trade_date"], r["status"]) for r in panel_replay(raw, ins, sec).collect()}
    days = [r[1] for r in a]
    assert got and {d for d, _ in got} <= set(days[80:])
    for day in [*days[78:84], days[90], days[94], *days[99:112:2], days[115], days[129]]:
        end = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1)
        known = classify_signals(latest_per_series(daily_snapshot(raw.filter(F.col("fetched_at") < F.lit(end)), ins, sec, day)))
        before = {r["code"]: (r["trade_date"], r["status"]) for r in known.collect()}
        for code in ("A", "B"):
            old, new = before.get(code, (None, None)), replay.get((day, code), (None, None))
            assert got.get((day, code)) == (None if old[1] == new[1] else (*old, *new)), (day, code)


def test_panel_history_knows_complete_rows_without_every_moving_average(spark):
    rows = series_rows("A.T", wave(400)) + series_rows("B.T", [50.0] * 100)
    # Made-up gaps: a bar without a close, one without a volume and one without an opening price.
    rows[100] = (*rows[100][:5], float("nan"), *rows[100][6:])
    rows[200] = (*rows[200][:6], -1, *rows[200][7:])
    rows[300] = (*rows[300][:2], None, *rows[300][3:])
    raw = bars_df(spark, rows)
    history = indicator_history(latest_versions(panel_bars(raw))).select("ticker", "trade_date", "rsi", "pct_b", "_complete")
    full = technical_indicators(current_bars(raw), key="ticker").filter(complete_flag()).select("ticker", "trade_date").collect()
    got = {tuple(r) for r in history.filter("_complete").select("ticker", "trade_date").collect()}
    assert got == {tuple(r) for r in full} and 200 < len(got) < 326
    # No frame of 75 rows is gone through for each row.
    assert "RowFrame, -74, currentrow" not in history._jdf.queryExecution().optimizedPlan().toString()


def test_backtest_of_a_rise_and_a_flat_market(spark):
    days = series_rows("X", [0.0] * 12)
    # Made-up indicators: A doubles over five rows from an overheated day on, B stands still.
    rows = [("A", days[i][1], 100.0 if i < 5 else 200.0, 75.0, 0.5) for i in range(6)]
    rows += [("B", days[i][1], 50.0, 50.0, 0.5 if i else None) for i in range(6)]
    rows += [("C", days[0][1], 10.0, 20.0, 0.5), *[("C", days[i][1], 10.0, None, None) for i in range(1, 5)], ("C", days[5][1], 11.0, None, None)]
    kind = "ticker string, trade_date date, close double, rsi double, pct_b double"
    got = {(r["status"], r["horizon"]): tuple(r)[2:] for r in signal_backtest(spark.createDataFrame(rows, kind)).collect()}
    assert got.keys() == {("overheated", 5), ("undervalued", 5)}
    assert got["overheated", 5] == pytest.approx((1, 100.0, 45.0, 1.0))
    assert got["undervalued", 5] == pytest.approx((1, 10.0, -45.0, 1.0))


def test_excess_returns_cancel_out(spark, small):
    sums = C.signal_backtest(spark, small).groupBy("horizon").agg(F.sum(F.col("n_signals") * F.col("mean_excess")).alias("s"), F.sum("n_signals").alias("n"))
    assert all(abs(r["s"]) < 1e-6 * r["n"] for r in sums.collect())


def test_a_basket_follows_returns_and_not_prices(spark, scratch):
    a, b = series_rows("A.T", wave(110)), series_rows("B.T", [3 * x for x in reversed(wave(110))], [7] * 110)
    ins, sec, last = instruments_df(spark, ["A", "B"]), sectors_df(spark), a[-1][1]
    series = sector_baskets(bars_df(spark, a[:3] + b[:2]), ins, sec).orderBy("trade_date").collect()
    first = 100 * (1 + (a[1][5] / a[0][5] + b[1][5] / b[0][5] - 2) / 2)
    assert [r["volume"] for r in series] == [1007, 1000]
    assert [r["close"] for r in series] == pytest.approx([first, first * a[2][5] / a[1][5]])
    scaled = [(*r[:2], *[1000 * x for x in r[2:6]], *r[6:]) for r in b]
    one, other = (
        sorted(tuple(r) for r in sector_basket_snapshot(bars_df(spark, a + x), ins, sec, last).select("trade_date", "close", "rsi", "pct_b", "status").collect())
        for x in (b, scaled)
    )
    assert len(one) == 35 and [r[4] for r in one] == [r[4] for r in other]
    assert np.allclose([r[1:4] for r in one], [r[1:4] for r in other], rtol=1e-9)
    rows = run_sector_baskets(spark, bars_df(spark, a + b), ins, sec, scratch)
    written = read_snapshot_json(spark, f"{scratch}/snapshot")
    assert written.count() == rows.count() == 35 and {r["code"] for r in written.select("code").collect()} == {"S01"}
