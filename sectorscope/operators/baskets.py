"""One price series per sector, as a fund that holds all its members alike would have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.operators.backtest import with_status
from sectorscope.operators.bars import attach_codes, current_bars, lookback
from sectorscope.operators.indicators import INDICATOR_COLUMNS, technical_indicators
from sectorscope.operators.snapshot import LOOKBACK_MONTHS, TAIL_ROWS, tail_per_series

BASE_PRICE = 100.0


def sector_baskets(raw_bars: DataFrame, instruments: DataFrame, sectors: DataFrame) -> DataFrame:
    """(code, sector_name, trade_date, close, volume): each sector as one series; ``code`` is the sector's code.

    The day's return is the mean of the members' returns, so a member's price
    level does not matter.  The price starts from 100 and is the running
    product of the returns; days without any return have no row.  Volume adds
    up the members' volumes.
    """
    bars = current_bars(raw_bars.select("ticker", "trade_date", "close", "volume", "fetched_at"))
    ratio = F.try_divide(F.col("close"), F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date")))
    members = attach_codes(bars.withColumn("change", (ratio - 1) * 100), instruments)
    days = members.filter("sector_code IS NOT NULL").groupBy("sector_code", "trade_date").agg(
        F.avg("change").alias("change"), F.coalesce(F.sum("volume"), F.lit(0)).alias("volume")
    )
    so_far = Window.partitionBy("sector_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    priced = days.filter("change IS NOT NULL").withColumn("close", BASE_PRICE * F.product(1 + F.col("change") / 100).over(so_far))
    names = F.broadcast(sectors.select("sector_code", "sector_name"))
    return priced.join(names, "sector_code").select(F.col("sector_code").alias("code"), "sector_name", "trade_date", "close", "volume")


def sector_basket_snapshot(
    raw_bars: DataFrame, instruments: DataFrame, sectors: DataFrame, as_of, n: int = TAIL_ROWS, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """The newest ``n`` complete rows of each sector's series with all indicators, unrounded, and its status."""
    series = lookback(sector_baskets(raw_bars, instruments, sectors), as_of, months)
    rows = technical_indicators(series, key="code").na.drop(subset=list(INDICATOR_COLUMNS))
    return with_status(tail_per_series(rows, "code", n))
