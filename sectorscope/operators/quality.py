"""Data-quality views of the landed bars: versions, repeats, gaps, lateness and bad values.

Counts over whole rows use the table's promise that rows equal in
(ticker, trade_date, fetched_at) are copies: one combined aggregate on that
key replaces several distinct counts, and every level combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.numeric import nan_to_null
from sectorscope.operators.bars import as_date, attach_codes, attach_first_code, lookback_filter

NONPOSITIVE_CLOSE = "nonpositive_close"
NEGATIVE_VOLUME = "negative_volume"
HIGH_BELOW_LOW = "high_below_low"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def _versions(raw: DataFrame) -> DataFrame:
    """One row per landed version (ticker, trade_date, fetched_at) with its copy count."""
    return raw.groupBy("ticker", "trade_date", "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(nan_to_null("close")).alias("close"),
        F.max("volume").alias("volume"),
    )


def bars_quality_report(raw: DataFrame) -> DataFrame:
    """Per ticker: rows, repeats, dates, versions, NULL/NaN closes and zero volumes of current bars, date range."""
    per_date = _versions(raw).groupBy("ticker", "trade_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("fetched_at", "close", "volume")).alias("cur"),
    )
    return per_date.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("n_repeats"),
        F.count(F.lit(1)).cast("bigint").alias("n_dates"),
        F.sum("versions").cast("bigint").alias("n_versions"),
        F.count_if(F.col("cur.close").isNull()).cast("bigint").alias("n_null_close"),
        F.count_if(F.col("cur.volume") == 0).cast("bigint").alias("n_zero_volume"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def market_calendar(raw: DataFrame) -> DataFrame:
    """Distinct trade dates over all landed rows, numbered 1.. in date order (cal_pos).

    The calendar has one row per trading day, a small table whatever the
    number of instruments, so numbering it in one ordered window is cheap.
    """
    days = raw.select("trade_date").filter(F.col("trade_date").isNotNull()).distinct()
    return days.withColumn("cal_pos", F.row_number().over(Window.orderBy("trade_date")).cast("bigint"))


def bar_gaps(raw: DataFrame) -> DataFrame:
    """Calendar days missing from each ticker between its first and last bar, with the run length."""
    cal = market_calendar(raw)
    present = raw.select("ticker", "trade_date").distinct().join(F.broadcast(cal), "trade_date")
    w = Window.partitionBy("ticker").orderBy("cal_pos")
    runs = (
        present.withColumn("_next", F.lead("cal_pos").over(w))
        .filter(F.col("_next") - F.col("cal_pos") > 1)
        .select(
            "ticker",
            (F.col("_next") - F.col("cal_pos") - 1).alias("gap_len"),
            F.explode(F.sequence(F.col("cal_pos") + 1, F.col("_next") - 1)).alias("cal_pos"),
        )
    )
    return runs.join(F.broadcast(cal), "cal_pos").select(
        "ticker", F.col("trade_date").alias("missing_date"), F.col("gap_len").cast("bigint")
    )


def late_bars(raw: DataFrame) -> DataFrame:
    """Bars whose first version arrived one or more calendar days (UTC) after the trade date."""
    first = raw.groupBy("ticker", "trade_date").agg(F.min("fetched_at").alias("first_fetched"))
    lag = F.datediff(utc_date("first_fetched"), F.col("trade_date")).cast("bigint")
    return first.select("ticker", "trade_date", "first_fetched", lag.alias("lag_days")).filter(F.col("lag_days") >= 1)


def invalid_reason() -> Column:
    """First failing check of a landed row, or NULL; NaN and NULL alone are not invalid."""
    high, low = nan_to_null("high"), nan_to_null("low")
    return (
        F.when(F.col("close") <= 0, F.lit(NONPOSITIVE_CLOSE))
        .when(F.col("volume") < 0, F.lit(NEGATIVE_VOLUME))
        .when(high.isNotNull() & low.isNotNull() & (high < low), F.lit(HIGH_BELOW_LOW))
    )


def invalid_bars(raw: DataFrame) -> DataFrame:
    """Quarantine list: one row per distinct failing version with its first reason."""
    bad = raw.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
    return bad.groupBy("ticker", "trade_date", "fetched_at").agg(F.max("reason").alias("reason"))


def bar_revisions(raw: DataFrame) -> DataFrame:
    """Bars whose current close differs from the first landed close (NULL-safe, NaN as NULL)."""
    v = raw.select("ticker", "trade_date", "fetched_at", nan_to_null("close").alias("close"))
    agg = v.groupBy("ticker", "trade_date").agg(
        F.min(F.struct("fetched_at", "close")).alias("first"),
        F.max(F.struct("fetched_at", "close")).alias("cur"),
        F.count_distinct("fetched_at").cast("bigint").alias("n_versions"),
    )
    return agg.filter(~F.col("first.close").eqNullSafe(F.col("cur.close"))).select(
        "ticker",
        "trade_date",
        F.col("first.close").alias("first_close"),
        F.col("cur.close").alias("current_close"),
        "n_versions",
    )


def orphan_bars(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Tickers with landed bars but no instrument master row (exact match)."""
    per_ticker = raw.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.max("trade_date").alias("last_date")
    )
    return per_ticker.join(instruments.select("ticker").distinct(), "ticker", "left_anti")


def stale_series(raw: DataFrame, instruments: DataFrame, as_of) -> DataFrame:
    """Codes whose newest bar is older than as_of, with the market days they lag."""
    as_of = F.lit(as_date(as_of)).cast("date")
    cal = market_calendar(raw)
    last = attach_codes(raw.groupBy("ticker").agg(F.max("trade_date").alias("last_date")), instruments, "inner")
    last = last.groupBy("code").agg(F.max("last_date").alias("last_date")).filter(F.col("last_date") < as_of)
    behind = F.lit(cal.filter(F.col("trade_date") <= as_of).count()) - F.col("cal_pos")
    # A last_date is always a calendar day, since the calendar is built from the same rows.
    out = last.join(F.broadcast(cal.withColumnRenamed("trade_date", "last_date")), "last_date", "left")
    delisted = instruments.select("code", "delisted_on").dropDuplicates(["code"])
    return out.join(delisted, "code", "left").select(
        "code", "last_date", behind.cast("bigint").alias("days_behind"), "delisted_on"
    )


def restated_series(raw: DataFrame, instruments: DataFrame, since: dt.datetime, as_of, months: int = 24) -> DataFrame:
    """Tickers with a version fetched at or after ``since`` for a bar inside the lookback window."""
    changed = raw.filter((F.col("fetched_at") >= F.lit(since)) & lookback_filter(as_of, months)).select(
        "ticker", "trade_date"
    )
    per = changed.groupBy("ticker").agg(
        F.count_distinct("trade_date").cast("bigint").alias("n_changed"), F.min("trade_date").alias("first_changed")
    )
    return attach_first_code(per, instruments).select("ticker", "code", "n_changed", "first_changed")


def approx_distinct_tickers_by_date(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per trade date (relative error ``rsd``)."""
    return raw.groupBy("trade_date").agg(
        F.approx_count_distinct("ticker", rsd).cast("bigint").alias("n_tickers_est")
    )
