"""Which published signals would read differently today, because bars landed late or were revised.

A bar version is known from the day on which it was fetched until a later one
replaces it.  On most days everything known about an instrument is still
current, so its published signal stands.  Only stretches of days before a late
landing need work: within one stretch what was known does not change, so one
short series of bars, as known then, gives the signals of all its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.signals import signal_status
from sectorscope.operators.bars import latest_versions, max_trade_date
from sectorscope.operators.replay import indicator_history, newest_on_each_day, panel_bars
from sectorscope.operators.snapshot import LOOKBACK_MONTHS, universe
from sectorscope.session import checkpoint_root

PANEL_VALUES = ("trade_date", "_start", "rsi", "pct_b")


def known_versions(raw_bars: DataFrame) -> DataFrame:
    """Each bar version with the days, in UTC, on whose evening it was the newest known: from ``known_from`` to before ``known_until``.

    Versions that were replaced on the day they landed were never known in the
    evening and are left out; the newest version has no ``known_until``.
    """
    fetched = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    dated = raw_bars.withColumn("known_from", F.greatest("trade_date", fetched))
    newest = latest_versions(panel_bars(dated), keys=("ticker", "trade_date", "known_from")).drop("fetched_at")
    # One window over the whole series: a window for each bar would cost far more than the bar itself.
    by_bar = Window.partitionBy("ticker").orderBy("trade_date", "known_from")
    same_bar = F.lead("trade_date").over(by_bar).eqNullSafe(F.col("trade_date"))
    return newest.withColumn("known_until", F.when(same_bar, F.lead("known_from").over(by_bar)))


def open_stretches(versions: DataFrame, last_day) -> DataFrame:
    """Stretches of days on which an instrument lacked a version that landed later.

    One row for each day with a late landing: ``last_day`` is the day before
    it, ``first_day`` the first day of the stretch, and ``open_from`` the
    earliest bar that was still to change.
    """
    late = versions.filter(F.col("known_from") > F.col("trade_date"))
    landings = late.groupBy("ticker", "known_from").agg(F.min("trade_date").alias("changed"))
    by_day = Window.partitionBy("ticker").orderBy("known_from")
    open_from = F.min("changed").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return landings.select(
        "ticker",
        open_from.alias("open_from"),
        F.greatest(F.lag("known_from").over(by_day), open_from).alias("first_day"),
        F.date_sub("known_from", 1).alias("last_day"),
    ).filter(F.col("first_day") <= F.lit(last_day).cast("date"))


def signal_revision_audit(
    raw_bars: DataFrame, instruments: DataFrame, sectors: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Signals that read differently with today's bars: as_of, code, known_date, known_status, current_date, current_status.

    The known side of a day uses only bars fetched before the midnight (UTC)
    that ends it; the current side uses the newest version of every bar.  A
    side without a complete row is NULL.  Rows from before a stretch's first
    open bar are final in both, so a stretch is recomputed from there on, with
    74 earlier bars to warm up; its cost depends on how late bars land, not on
    how long the history is.
    """
    checkpoint_root(raw_bars.sparkSession)
    today = max_trade_date(raw_bars)
    univ = universe(instruments, sectors).select("ticker", "code")
    versions = known_versions(raw_bars.join(univ.select("ticker").distinct(), "ticker", "left_semi")).checkpoint()
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, -1)
    history = indicator_history(versions.filter("known_until IS NULL").drop("known_from", "known_until")).select(
        "ticker",
        *PANEL_VALUES,
        "_complete",
        F.coalesce("_start", F.min("trade_date").over(by_date)).alias("_warm_up"),
        F.last(F.when(F.col("_complete"), F.struct(*PANEL_VALUES)), ignorenulls=True).over(so_far).alias("_before"),
    ).checkpoint()

    at_open = history.select("ticker", F.col("trade_date").alias("open_from"), "_warm_up", "_before")
    stretches = open_stretches(versions, today).join(at_open, ["ticker", "open_from"])
    stretches = stretches.withColumn("series", F.monotonically_increasing_id()).checkpoint()
    # The months in the join key keep each stretch from meeting the whole history of its ticker.
    month = F.explode(F.sequence(F.trunc("_warm_up", "month"), "last_day", F.expr("INTERVAL 1 MONTH")))
    known = (
        stretches.drop("_before").withColumn("_month", month)
        .join(versions.withColumn("_month", F.trunc("trade_date", "month")), ["ticker", "_month"])
        .filter(F.col("trade_date").between(F.col("_warm_up"), F.col("last_day")) & (F.col("known_from") <= F.col("last_day")))
        .filter(F.col("known_until").isNull() | (F.col("known_until") > F.col("last_day")))
    )
    redone = indicator_history(known, key="series").filter(F.col("_complete") & (F.col("trade_date") >= F.col("open_from")))
    final = stretches.filter("_before IS NOT NULL")
    span = ("series", "ticker", "first_day", "last_day")
    complete = redone.select(*span, *PANEL_VALUES).unionByName(final.select(*span, "_before.*"))
    published = newest_on_each_day(complete, "series", F.col("first_day"), F.col("last_day"), raw_bars, months).select(
        "as_of", "ticker", F.col("trade_date").alias("known_date"), signal_status("rsi", "pct_b").alias("known_status")
    )

    touched = stretches.select("ticker", F.explode(F.sequence("first_day", "last_day")).alias("as_of"))
    replayed = newest_on_each_day(
        history.filter("_complete").select("ticker", *PANEL_VALUES), "ticker", F.col("trade_date"), F.lit(today).cast("date"), raw_bars, months
    )
    current = replayed.join(touched, ["ticker", "as_of"], "left_semi").select(
        "as_of", "ticker", F.col("trade_date").alias("current_date"), signal_status("rsi", "pct_b").alias("current_status")
    )
    both = published.join(current, ["as_of", "ticker"], "full_outer")
    return both.filter(~F.col("known_status").eqNullSafe(F.col("current_status"))).join(univ, "ticker").select(
        "as_of", "code", "known_date", "known_status", "current_date", "current_status"
    )
