"""Performance of instruments, and of trading by the panel's signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.numeric import nan_to_null
from sectorscope.functions.signals import OVERHEATED, UNDERVALUED
from sectorscope.operators.backtest import with_status


def instrument_factsheet(current: DataFrame, first_day: dt.date | None) -> DataFrame:
    """Performance and risk of each ticker from ``first_day`` on.

    Returns ticker, first_date, last_date, price_index, total_index,
    volatility, max_drawdown and trough_date.  Days without a price have no
    return of their own; dividends paid on them count with the next price.
    """
    rows = current.filter(F.col("trade_date") >= F.lit(first_day).cast("date"))
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    # Rows since the last price, the next price included, share the number of prices before them.
    before = F.count("close").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    steps = rows.withColumn("_step", before).groupBy("ticker", "_step").agg(
        F.max("close").alias("price"),
        F.max(F.when(F.col("close").isNotNull(), F.col("trade_date"))).alias("trade_date"),
        F.sum(F.coalesce(nan_to_null("dividends"), F.lit(0.0))).alias("paid"),
    ).filter("price IS NOT NULL")
    last, so_far = F.lag("price").over(by_date), by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = steps.select(
        "ticker", "trade_date", "price",
        ((F.col("price") / last - 1) * 100).alias("change"),
        ((F.col("price") + F.col("paid")) / last).alias("growth"),
        ((F.col("price") / F.max("price").over(so_far) - 1) * 100).alias("fall"),
    )
    deepest = F.min(F.struct("fall", "trade_date"))
    return moves.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        (F.max_by("price", "trade_date") / F.min_by("price", "trade_date") * 100).alias("price_index"),
        (F.coalesce(F.product("growth"), F.lit(1.0)) * 100).alias("total_index"),
        F.when(F.count("change") >= 2, F.stddev_samp("change")).alias("volatility"),
        deepest["fall"].alias("max_drawdown"),
        deepest["trade_date"].alias("trough_date"),
    )


def signal_trades(indicators: DataFrame) -> DataFrame:
    """Every trade of buying a ticker when it turns undervalued and selling it when it turns overheated.

    ``indicators`` has one row per ticker and day, with ``open``.  A signal is
    known after the close, so the trade takes place at the next open above 0;
    from that day on, that day included, the opposite signal is looked for.
    Returns ticker, entry_date, entry_price, exit_date, exit_price and
    return_pct; the last three are NULL while the ticker is held.

    Each trade depends on the one before, so a ticker's signals are folded in
    order; there are at most as many as it has trading days.
    """
    # Newest first, so that the next fill is carried along instead of being looked for from every row on.
    later = Window.partitionBy("ticker").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    fill = F.struct(F.col("trade_date").alias("day"), F.col("open").alias("price"))
    signals = with_status(indicators).withColumn("fill", F.last(F.when(F.col("open") > 0, fill), ignorenulls=True).over(later))
    signals = signals.filter(F.col("status").isin(OVERHEATED, UNDERVALUED) & F.col("fill").isNotNull())
    ordered = signals.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("trade_date", "status", "fill"))).alias("signals"))

    def follow(fills, signal):
        wanted = F.when(F.size(fills) % 2 == 0, UNDERVALUED).otherwise(OVERHEATED)
        since = F.try_element_at(fills, F.lit(-1))["day"]
        acts = (signal["status"] == wanted) & (since.isNull() | (signal["trade_date"] >= since))
        return F.when(acts, F.concat(fills, F.array(signal["fill"]))).otherwise(fills)

    none = F.array().cast("array<struct<day:date,price:double>>")
    fills = ordered.select("ticker", F.aggregate("signals", none, follow).alias("fills"))
    trades = fills.filter(F.size("fills") > 0).select("ticker", "fills", F.explode(F.sequence(F.lit(0), F.size("fills") - 1, F.lit(2))).alias("at"))
    entry, leave = F.get("fills", F.col("at")), F.get("fills", F.col("at") + 1)
    return trades.select(
        "ticker", entry["day"].alias("entry_date"), entry["price"].alias("entry_price"), leave["day"].alias("exit_date"),
        leave["price"].alias("exit_price"), ((leave["price"] / entry["price"] - 1) * 100).alias("return_pct"),
    )
