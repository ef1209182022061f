"""Backfills: the daily panel and the overheated ranking as they would have been published each day.

Neither reruns the daily job once per day.  Both derive every day's answer
from one pass over the data plus an expansion bounded by codes x trading
days, which is the size of the answer itself.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.numeric import round_half_even
from sectorscope.functions.signals import is_overheated, signal_status
from sectorscope.operators.bars import clean_values, latest_versions, max_trade_date
from sectorscope.operators.indicators import VOLUME_WINDOW, technical_indicators
from sectorscope.operators.report import AXIS_DATES, TOP_K
from sectorscope.operators.snapshot import LOOKBACK_MONTHS, universe
from sectorscope.session import checkpoint_root
from sectorscope.sources.bars import VALUE_COLUMNS

WINDOW_ROWS = 75


def numbered_days(days: DataFrame, col: str = "trade_date") -> DataFrame:
    """Distinct days numbered 1.. in date order (day_pos).

    The table has one row per trading day, a calendar-sized table whatever
    the number of instruments, so one ordered window over it is cheap.
    """
    d = days.select(F.col(col).alias("day")).filter(F.col("day").isNotNull()).distinct()
    return d.withColumn("day_pos", F.row_number().over(Window.orderBy("day")).cast("int"))


def panel_bars(raw: DataFrame) -> DataFrame:
    """Bars with only the values that the panel is made from, bad ones as NULL.

    Of the other landed values the panel needs only whether one is missing;
    ``_whole`` tells that none is.
    """
    whole = reduce(and_, [F.col(c).isNotNull() for c in VALUE_COLUMNS])
    unread = [c for c in VALUE_COLUMNS if c not in ("close", "volume")]
    return clean_values(raw).withColumn("_whole", whole).drop(*unread)


def indicator_history(current: DataFrame, key: str = "ticker") -> DataFrame:
    """Panel values of every row of current ``panel_bars``, with what decides whether a lookback keeps them.

    ``_start`` is the first date of the row's 75-row window (NULL for the
    first 74 rows) and ``_complete`` tells that no value or indicator is missing.
    Moving averages exist where the newest gap lies before their window, so
    Spark computes only those that the panel values need.
    """
    w = Window.partitionBy(key).orderBy("trade_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def unbroken(col: str, first_day: str) -> Column:
        return F.coalesce(F.col(f"_{col}_gap") < F.col(first_day), F.lit(True))

    # Added before the indicators, these share the first of their windows.
    dated = current.withColumns(
        {
            "_start": F.lag("trade_date", WINDOW_ROWS - 1).over(w),
            "_volume_start": F.lag("trade_date", VOLUME_WINDOW - 1).over(w),
            **{f"_{c}_gap": F.last(F.when(F.col(c).isNull(), F.col("trade_date")), ignorenulls=True).over(so_far) for c in ("close", "volume")},
        }
    )
    rows = technical_indicators(dated, key=key)
    known = F.col("rsi").isNotNull() & F.col("pct_b").isNotNull() & F.col("change_pct").isNotNull()
    return rows.withColumns(
        {
            "_complete": F.col("_whole") & known & F.col("_start").isNotNull() & unbroken("close", "_start") & unbroken("volume", "_volume_start"),
            "change_pct": round_half_even("change_pct", 2),
            "rsi": round_half_even("rsi", 1),
            "pct_b": round_half_even("pct_b", 2),
        }
    )


def newest_on_each_day(
    complete: DataFrame, key: str, first_day: Column, last_day: Column, days: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """For each series and day of ``days``, the newest of its ``complete`` rows that the day's lookback keeps.

    The job for day D computes indicators on the bars in (D - months, D].  A
    row that is complete over the full history keeps exactly its values under
    that lookback when its whole 75-row window starts after D - months, and
    is incomplete under it otherwise.  That condition only gets harder for
    older rows, so the newest row for D is the newest complete row t <= D if
    it holds for t, else there is none.  Each row is therefore laid out over
    the days until the series' next complete row, or until its lookback ends.
    """
    w = Window.partitionBy(key).orderBy("trade_date")
    until = F.least(F.coalesce(F.date_sub(F.lead("trade_date").over(w), 1), last_day), last_day, F.add_months("_start", months))
    spans = complete.withColumn("_until", until).withColumn("_from", F.greatest("trade_date", first_day))
    laid = spans.filter(F.col("_from") <= F.col("_until")).withColumn("as_of", F.explode(F.sequence("_from", "_until")))
    on_days = laid.join(F.broadcast(days.select(F.col("trade_date").alias("as_of")).distinct()), "as_of")
    return on_days.filter(F.add_months(F.col("as_of"), -months) < F.col("_start")).drop("_until", "_from")


def panel_replay(
    raw_bars: DataFrame, instruments: DataFrame, sectors: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Each code's newest snapshot row for every as-of day D, with its status."""
    last_day = F.lit(max_trade_date(raw_bars)).cast("date")
    univ = universe(instruments, sectors).select("ticker", "code")
    own = raw_bars.join(univ.select("ticker").distinct(), "ticker", "left_semi")
    complete = indicator_history(latest_versions(panel_bars(own))).filter("_complete")
    complete = complete.select("ticker", "trade_date", "_start", "change_pct", "rsi", "pct_b")
    found = newest_on_each_day(complete, "ticker", F.col("trade_date"), last_day, raw_bars, months)
    return found.join(univ, "ticker").select(
        "as_of", "code", "trade_date", "change_pct", "rsi", "pct_b", signal_status("rsi", "pct_b").alias("status")
    )


def top_k_history(dedup: DataFrame, n: int = AXIS_DATES, k: int = TOP_K) -> DataFrame:
    """The overheated top ``k`` as the report would have shown it on each archived date D.

    For D only records dated <= D count: a code's latest record is its newest
    one <= D, the axis is the ``n`` newest dates <= D (so the shared base is
    the n-th newest, or the oldest date), and the unfilled current index is
    the price on D over the base price.  Codes with a record on D get an
    index; codes whose latest record is older rank with a NULL index, so
    each overheated record is expanded over the days until the code's next
    record.  Spark keeps only the top ``k`` per day on the map side before
    the final ranking.
    """
    spark = dedup.sparkSession
    checkpoint_root(spark)
    # Both inputs are read several times below; writing them once to the
    # checkpoint folder keeps the archive from being parsed and deduped again.
    recs = dedup.filter(F.col("trade_date").isNotNull()).select("code", "sector", "trade_date", "price", "rsi", "pct_b")
    recs = recs.checkpoint(eager=True)
    days = numbered_days(recs).checkpoint(eager=True)
    n_days = days.agg(F.max("day_pos")).first()[0]
    if n_days is None:
        return spark.createDataFrame([], "report_date date, rank bigint, code string, sector string, index_val double, rsi double")
    bases = (
        days.withColumn("_base_pos", F.greatest(F.col("day_pos") - F.lit(n - 1), F.lit(1)))
        .join(days.select(F.col("day_pos").alias("_base_pos"), F.col("day").alias("_base_day")), "_base_pos")
        .select(F.col("day").alias("trade_date"), "_base_day")
    )
    base_price = recs.select("code", F.col("trade_date").alias("_base_day"), F.col("price").alias("_base"))
    hot = recs.filter(is_overheated("rsi", "pct_b"))
    on_day = (
        hot.join(F.broadcast(bases), "trade_date")
        .join(base_price, ["code", "_base_day"], "left")
        .select(
            F.col("trade_date").alias("report_date"),
            "code",
            "sector",
            F.when(F.col("_base").isNull() | (F.col("_base") == 0), F.lit(None).cast("double"))
            .otherwise(round_half_even(F.try_divide(F.col("price"), F.col("_base")) * F.lit(100.0), 2))
            .alias("index_val"),
            "rsi",
        )
    )
    w = Window.partitionBy("code").orderBy("trade_date")
    positioned = recs.join(F.broadcast(days.withColumnRenamed("day", "trade_date")), "trade_date").withColumn(
        "_next_pos", F.coalesce(F.lead("day_pos").over(w), F.lit(n_days + 1))
    )
    stale = (
        positioned.filter(is_overheated("rsi", "pct_b") & (F.col("_next_pos") - F.col("day_pos") > 1))
        .select("code", "sector", "rsi", F.explode(F.sequence(F.col("day_pos") + 1, F.col("_next_pos") - 1)).alias("day_pos"))
        .join(F.broadcast(days), "day_pos")
        .select(F.col("day").alias("report_date"), "code", "sector", F.lit(None).cast("double").alias("index_val"), "rsi")
    )
    ranked = on_day.unionByName(stale).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("report_date").orderBy(F.col("index_val").desc_nulls_last(), F.col("code").asc())
        ),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "report_date", F.col("rank").cast("bigint"), "code", "sector", "index_val", "rsi"
    )
