"""Bar versions, value cleaning and the lookback window.

A bar lands once per fetch, so (ticker, trade_date) repeats.  The current
version is the one with the greatest ``fetched_at``; rows equal on
(ticker, trade_date, fetched_at) are copies.  Picking it is a ``max`` over a
struct led by ``fetched_at``: a plain aggregate that Spark combines map-side,
so a hot ticker re-fetched thousands of times collapses before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.functions.numeric import nan_to_null
from sectorscope.sources.bars import DOUBLE_COLUMNS, PRICE_COLUMNS

BAR_KEY = ("ticker", "trade_date")
_FIXED_WIDTH = (T.DoubleType, T.LongType, T.IntegerType, T.DateType, T.TimestampType, T.BooleanType, T.FloatType)


def latest_versions(
    raw: DataFrame, keys: tuple[str, ...] = BAR_KEY, order: str = "fetched_at", count_versions: bool = False
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    With ``count_versions`` an ``n_versions`` column counts the distinct
    ``order`` values landed for the key.
    """
    others = [c for c in raw.columns if c not in keys and c != order]
    fixed = all(isinstance(raw.schema[c].dataType, _FIXED_WIDTH) for c in others)
    if fixed:
        # One max_by per column keeps every aggregation buffer fixed-width, so
        # Spark plans a hash aggregate; copies share fetched_at, so any tie is
        # between identical rows.
        aggs = [F.max(order).alias(order)] + [F.max_by(c, order).alias(c) for c in others]
        cols = [order, *others]
    else:
        aggs = [F.max(F.struct(order, *others)).alias("_v")]
        cols = [f"_v.{c}" for c in (order, *others)]
    if count_versions:
        aggs.append(F.count_distinct(order).alias("n_versions"))
    extra = ["n_versions"] if count_versions else []
    out = raw.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(c) for c in cols], *extra).select(*keys, *[c for c in raw.columns if c not in keys], *extra)


def nan_prices_to_null(bars: DataFrame, columns: tuple[str, ...] = PRICE_COLUMNS) -> DataFrame:
    """NaN in the given double columns becomes NULL."""
    return bars.withColumns({c: nan_to_null(c) for c in columns if c in bars.columns})


def clean_values(bars: DataFrame) -> DataFrame:
    """Bad values count as missing: NaN, a close <= 0 and a volume < 0 become NULL."""
    out = bars.withColumns({c: nan_to_null(c) for c in DOUBLE_COLUMNS if c in bars.columns})
    repl = {}
    if "close" in out.columns:
        repl["close"] = F.when(F.col("close") > 0, F.col("close"))
    if "volume" in out.columns:
        repl["volume"] = F.when(F.col("volume") >= 0, F.col("volume"))
    return out.withColumns(repl)


def current_bars(raw: DataFrame) -> DataFrame:
    """The current version of every bar, with bad values as NULL."""
    return clean_values(latest_versions(raw))


def as_date(value) -> dt.date | None:
    """A date from a date, a datetime or its text; None, the last day of an empty table, stays None."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def max_trade_date(bars: DataFrame) -> dt.date | None:
    """Greatest trade_date of a bar table: a single scalar, computed as one aggregate."""
    row = bars.agg(F.max("trade_date").alias("d")).first()
    return row["d"] if row else None


def lookback_filter(as_of, months: int = 24, column: str = "trade_date") -> Column:
    """trade_date in (as_of minus ``months`` calendar months, as_of].

    ``add_months`` keeps the day of month, or takes the month's last day when
    that day does not exist.  The filter is on a grouping key, so Catalyst
    pushes it below the version aggregate and into the Parquet scan.
    """
    d = F.lit(as_date(as_of)).cast("date")
    return (F.col(column) > F.add_months(d, -months)) & (F.col(column) <= d)


def lookback(bars: DataFrame, as_of, months: int = 24) -> DataFrame:
    return bars.filter(lookback_filter(as_of, months))


def attach_codes(bars: DataFrame, instruments: DataFrame, how: str = "inner") -> DataFrame:
    """Add the instrument code and sector_code by exact ticker match.

    A series belongs to a code, so instruments that share a ticker each get
    its bars.  Spark broadcasts the master when its measured size is under the
    broadcast threshold and falls back to a sort-merge join otherwise.
    """
    return bars.join(instruments.select("ticker", "code", "sector_code"), "ticker", how)


def attach_first_code(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the smallest code of each ticker, or NULL: every row stays exactly one row."""
    return bars.join(instruments.groupBy("ticker").agg(F.min("code").alias("code")), "ticker", "left")
