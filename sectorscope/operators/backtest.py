"""What followed past signals: forward returns, and their excess over the market of the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.numeric import round_half_even
from sectorscope.functions.signals import signal_status
from sectorscope.operators.indicators import DEV_WINDOWS, series_window


def with_status(indicators: DataFrame) -> DataFrame:
    """Add the ``status`` that the snapshot would show, from RSI and %B as it rounds them; NULL where either is missing."""
    known = F.col("rsi").isNotNull() & F.col("pct_b").isNotNull()
    return indicators.withColumn("status", F.when(known, signal_status(round_half_even("rsi", 1), round_half_even("pct_b", 2))))


def signal_backtest(indicators: DataFrame, horizons: tuple[int, ...] = DEV_WINDOWS) -> DataFrame:
    """Per status and horizon: n_signals, mean_return, mean_excess and share_up.

    ``indicators`` has one row per ticker and day.  The forward return over h
    rows is in percent of the signal's close.  Its excess is taken over the
    mean forward return of all signals of the same day and horizon.

    The rows are summed per day, horizon and status before anything is
    compared with the day's mean, so the market mean costs no join of rows.
    """
    w = series_window("ticker")
    ahead = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(w).alias("later")) for h in horizons])
    signals = with_status(indicators).withColumn("_ahead", ahead).filter("status IS NOT NULL")
    returns = signals.select("trade_date", "status", "close", F.inline("_ahead")).select(
        "trade_date", "horizon", "status", ((F.try_divide("later", "close") - 1) * 100).alias("forward")
    ).filter("forward IS NOT NULL")
    days = returns.groupBy("trade_date", "horizon", "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("forward").alias("total"), F.count_if(F.col("forward") > 0).alias("n_up")
    )
    market = days.groupBy("trade_date", "horizon").agg((F.sum("total") / F.sum("n")).alias("market"))
    return days.join(market, ["trade_date", "horizon"]).groupBy("status", "horizon").agg(
        F.sum("n").alias("n_signals"),
        (F.sum("total") / F.sum("n")).alias("mean_return"),
        (F.sum(F.col("total") - F.col("n") * F.col("market")) / F.sum("n")).alias("mean_excess"),
        (F.sum("n_up") / F.sum("n")).alias("share_up"),
    )
