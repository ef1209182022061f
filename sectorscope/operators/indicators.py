"""Technical indicators as window expressions over one series ordering.

All windows count rows, not calendar days, and include the current row.  A
rolling value exists only when all ``n`` inputs exist: Spark would average a
partial frame, so each rolling aggregate is guarded by a count over the same
frame.  Every expression shares ``partitionBy(key).orderBy(trade_date)``, so
the whole set plans as one shuffle on the series key and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MA_WINDOWS = (5, 20, 25, 75)
DEV_WINDOWS = (5, 25, 75)
RSI_WINDOW = 14
BB_WINDOW = 20
BB_WIDTH = 2.0
VOLUME_WINDOW = 5

INDICATOR_COLUMNS = (
    "ma_5",
    "ma_20",
    "ma_25",
    "ma_75",
    "dev_5",
    "dev_25",
    "dev_75",
    "delta",
    "avg_gain",
    "avg_loss",
    "rsi",
    "sd_20",
    "bb_mid",
    "bb_upper",
    "bb_lower",
    "pct_b",
    "vol_ma_5",
    "volume_ratio",
    "change_pct",
)


def series_window(key: str):
    return Window.partitionBy(key).orderBy("trade_date")


def row_frame(key: str, n: int):
    """The last ``n`` rows of the series, current row included."""
    return series_window(key).rowsBetween(-(n - 1), Window.currentRow)


def full_frame(agg, col: Column | str, key: str, n: int) -> Column:
    """``agg(col)`` over the last ``n`` rows, NULL unless all ``n`` values are non-null."""
    c = F.col(col) if isinstance(col, str) else col
    w = row_frame(key, n)
    return F.when(F.count(c).over(w) == n, agg(c).over(w))


def moving_average(col: str, key: str, n: int) -> Column:
    return full_frame(F.avg, col, key, n)


def rolling_stddev(col: str, key: str, n: int) -> Column:
    """Sample standard deviation (divisor n - 1) over the last ``n`` rows."""
    return full_frame(F.stddev_samp, col, key, n)


def add_price_delta(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """delta = close minus the previous row's close; NULL on the first row or a NULL close."""
    return bars.withColumn("delta", F.col("close") - F.lag("close").over(series_window(key)))


def add_gain_loss(bars: DataFrame, key: str = "ticker", n: int = RSI_WINDOW) -> DataFrame:
    """Simple ``n``-row means of gains and losses; a NULL delta counts as 0 in both.

    They are NULL only while the series has fewer than ``n`` rows, so the
    first value falls on row ``n``.
    """
    if "delta" not in bars.columns:
        bars = add_price_delta(bars, key)
    gain = F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0.0))
    loss = F.when(F.col("delta") < 0, -F.col("delta")).otherwise(F.lit(0.0))
    w = row_frame(key, n)
    enough = F.count(F.lit(1)).over(w) == n
    return bars.withColumns(
        {"avg_gain": F.when(enough, F.avg(gain).over(w)), "avg_loss": F.when(enough, F.avg(loss).over(w))}
    )


def rsi_expr(avg_gain: Column | str = "avg_gain", avg_loss: Column | str = "avg_loss") -> Column:
    """RSI from simple means: 100 - 100 / (1 + gain / loss).

    Only gains gives 100; no movement at all (0 / 0) gives NULL.
    """
    g = F.col(avg_gain) if isinstance(avg_gain, str) else avg_gain
    l = F.col(avg_loss) if isinstance(avg_loss, str) else avg_loss
    return F.when(l > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l)).when((l == 0) & (g > 0), F.lit(100.0))


def volume_ratio_expr(volume: str = "volume", mean: str = "vol_ma_5") -> Column:
    """Volume over its rolling mean, today included; a zero mean gives 0."""
    return F.when(F.col(mean) == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(volume).cast("double"), F.col(mean)))


def technical_indicators(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Add every indicator column to a table of current bars, keeping every row.

    ``bars`` needs ``key``, ``trade_date``, ``close`` and ``volume``; other
    columns pass through.  A series' values depend only on its own rows, and
    a later bar never changes an earlier row.

    The window work is laid out in two levels so Spark runs two Window
    operators over one sort: first every frame over close and volume (and the
    previous close), then the 14-row gain and loss means, which need the
    deltas of the first level.  Everything else is row arithmetic.
    """
    first = {f"ma_{n}": moving_average("close", key, n) for n in MA_WINDOWS}
    first["vol_ma_5"] = moving_average("volume", key, VOLUME_WINDOW)
    first[f"sd_{BB_WINDOW}"] = rolling_stddev("close", key, BB_WINDOW)
    first["_prev_close"] = F.lag("close").over(series_window(key))
    out = bars.withColumns(first).withColumn("delta", F.col("close") - F.col("_prev_close"))
    out = add_gain_loss(out, key)
    mid, sd = F.col(f"ma_{BB_WINDOW}"), F.col(f"sd_{BB_WINDOW}")
    out = out.withColumns(
        {
            **{
                f"dev_{n}": F.try_divide(F.col("close") - F.col(f"ma_{n}"), F.col(f"ma_{n}")) * F.lit(100.0)
                for n in DEV_WINDOWS
            },
            "rsi": rsi_expr(),
            "bb_mid": mid,
            "bb_upper": mid + F.lit(BB_WIDTH) * sd,
            "bb_lower": mid - F.lit(BB_WIDTH) * sd,
        }
    )
    width = F.col("bb_upper") - F.col("bb_lower")
    pct_b = (
        F.when(F.col("close").isNull() | width.isNull(), F.lit(None).cast("double"))
        .when(width == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("close") - F.col("bb_lower"), width))
    )
    change = (F.try_divide(F.col("close"), F.col("_prev_close")) - F.lit(1.0)) * F.lit(100.0)
    return out.withColumns({"pct_b": pct_b, "volume_ratio": volume_ratio_expr(), "change_pct": change}).drop(
        "_prev_close"
    )
