"""Daily snapshot: from current bars to the rounded, stamped indicator records.

Plan shape: version aggregate (map-side combined) -> lookback filter pushed
into the scan -> join to the universe -> one shuffle on ``code`` -> the
indicator windows -> drop incomplete rows -> newest ``n`` rows per code
(Spark turns the row_number filter into a per-partition group limit) ->
projection.  Work per series is bounded by its history length, so the job
scales with the number of instruments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.numeric import round_half_even
from sectorscope.operators.bars import as_date, attach_codes, current_bars, lookback, max_trade_date
from sectorscope.operators.indicators import INDICATOR_COLUMNS, technical_indicators
from sectorscope.sources.bars import VALUE_COLUMNS

TAIL_ROWS = 250
LOOKBACK_MONTHS = 24
STAMP_TIME = (15, 40)

SNAPSHOT_FIELDS = (
    "code",
    "sector",
    "trade_date",
    "price",
    "change_pct",
    "dev_5",
    "dev_25",
    "dev_75",
    "rsi",
    "pct_b",
    "volume_ratio",
    "updated_at",
)


def default_stamp(as_of) -> dt.datetime | None:
    """The run's stamp: the as-of day at 15:40, with no zone; None without a day."""
    d = as_date(as_of)
    if d is None:
        return None
    return dt.datetime(d.year, d.month, d.day, *STAMP_TIME)


def stamp_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime or 'yyyy-MM-dd HH:mm[:ss]' text."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(str(value)))


def union_series(*frames: DataFrame) -> DataFrame:
    """Concatenate per-series results produced separately (by name, duplicates kept).

    One long table of all series needs no union; this is for outputs that
    were computed or committed in pieces, such as the batches of a resumed run.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def universe(instruments: DataFrame, sectors: DataFrame) -> DataFrame:
    """Instruments whose sector has a sectors row (retired sectors included), with the sector name.

    The sector dimension has a fixed, small size, so it is broadcast.
    """
    dim = F.broadcast(sectors.select("sector_code", "sector_name"))
    return instruments.select("code", "ticker", "sector_code").join(dim, "sector_code", "inner")


def universe_bars(raw_bars: DataFrame, instruments: DataFrame, sectors: DataFrame, as_of, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Current bars inside the lookback, for universe instruments, keyed by code."""
    cur = lookback(current_bars(raw_bars), as_of, months)
    coded = attach_codes(cur, instruments, "inner").filter(F.col("sector_code").isNotNull())
    dim = F.broadcast(sectors.select("sector_code", "sector_name"))
    return coded.join(dim, "sector_code", "inner")


def complete_rows(indicators: DataFrame) -> DataFrame:
    """Rows with no missing value in any landed column or indicator."""
    subset = [c for c in (*VALUE_COLUMNS, *INDICATOR_COLUMNS) if c in indicators.columns]
    return indicators.na.drop(how="any", subset=subset)


def tail_per_series(df: DataFrame, key: str = "code", n: int = TAIL_ROWS, pos: str | None = None) -> DataFrame:
    """The newest ``n`` rows of each series; ``pos`` (if named) numbers them from 1 = newest."""
    w = Window.partitionBy(key).orderBy(F.col("trade_date").desc())
    out = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    if pos:
        return out.withColumnRenamed("_rn", pos).withColumn(pos, F.col(pos).cast("bigint"))
    return out.drop("_rn")


def snapshot_projection(kept: DataFrame, updated_at) -> DataFrame:
    """The twelve snapshot fields, rounded as the snapshot writer rounds them."""
    def r2(c: str) -> Column:
        return round_half_even(c, 2)

    return kept.select(
        "code",
        F.col("sector_name").alias("sector"),
        "trade_date",
        round_half_even("close", 1).alias("price"),
        r2("change_pct").alias("change_pct"),
        r2("dev_5").alias("dev_5"),
        r2("dev_25").alias("dev_25"),
        r2("dev_75").alias("dev_75"),
        round_half_even("rsi", 1).alias("rsi"),
        r2("pct_b").alias("pct_b"),
        r2("volume_ratio").alias("volume_ratio"),
        stamp_literal(updated_at).alias("updated_at"),
    )


def resolve_as_of(raw_bars: DataFrame, as_of=None):
    """The as-of date: the given one, or the greatest landed trade_date."""
    return as_date(as_of) if as_of is not None else max_trade_date(raw_bars)


def daily_snapshot(
    raw_bars: DataFrame,
    instruments: DataFrame,
    sectors: DataFrame,
    as_of=None,
    updated_at=None,
    n: int = TAIL_ROWS,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Landed bars to the snapshot: one row per (code, trade_date), newest ``n`` complete rows per code."""
    as_of = resolve_as_of(raw_bars, as_of)
    if as_of is None:
        return empty_snapshot(raw_bars.sparkSession)
    stamp = updated_at if updated_at is not None else default_stamp(as_of)
    rows = technical_indicators(universe_bars(raw_bars, instruments, sectors, as_of, months), key="code")
    kept = tail_per_series(complete_rows(rows), "code", n)
    return snapshot_projection(kept, stamp)


def empty_snapshot(spark) -> DataFrame:
    from sectorscope.sources.snapshot_json import SNAPSHOT_SCHEMA

    return spark.createDataFrame([], SNAPSHOT_SCHEMA)
