"""Signal history over the deduplicated archive and sector-level aggregates.

Per-code sequences (transitions, streaks) are windows partitioned by code:
one partition holds one code's archived days, bounded by the calendar, not
by the table size.  Sector aggregates group by a small, fixed dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.session import checkpoint_root
from sectorscope.functions.signals import OVERHEATED, UNDERVALUED, NORMAL, change_direction, signal_status


def signal_history(dedup: DataFrame) -> DataFrame:
    """Status and direction of every code on every archived day."""
    return dedup.select(
        "code",
        "trade_date",
        "sector",
        signal_status("rsi", "pct_b").alias("status"),
        change_direction("change_pct").alias("direction"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Days whose status differs from the code's previous archived day (calendar gaps ignored)."""
    w = Window.partitionBy("code").orderBy("trade_date")
    prev = history.select(
        "code",
        "trade_date",
        "status",
        F.lag("trade_date").over(w).alias("prev_date"),
        F.lag("status").over(w).alias("prev_status"),
    )
    return prev.filter(F.col("prev_date").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status"))).select(
        "code", "trade_date", "prev_date", "prev_status", "status"
    )


def overheated_streaks(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive overheated records per code: start, end and length.

    Classic gaps-and-islands: along a code's records, the row number minus the
    row number among its overheated records is constant inside one run.
    """
    w_all = Window.partitionBy("code").orderBy("trade_date")
    w_hot = Window.partitionBy("code", "_hot").orderBy("trade_date")
    marked = history.withColumn("_hot", F.col("status") == F.lit(OVERHEATED)).withColumn(
        "_island", F.row_number().over(w_all) - F.row_number().over(w_hot)
    )
    return (
        marked.filter("_hot")
        .groupBy("code", "_island")
        .agg(F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date"), F.count(F.lit(1)).alias("n_days"))
        .select("code", "start_date", "end_date", F.col("n_days").cast("bigint"))
    )


def sector_breadth(history: DataFrame) -> DataFrame:
    """Per sector name (as stored) and day: how many codes are overheated, undervalued or normal."""
    s = F.col("status")
    return history.groupBy("sector", "trade_date").agg(
        F.count_if(s == OVERHEATED).cast("bigint").alias("n_overheated"),
        F.count_if(s == UNDERVALUED).cast("bigint").alias("n_undervalued"),
        F.count_if(s == NORMAL).cast("bigint").alias("n_normal"),
        F.count(F.lit(1)).cast("bigint").alias("n_codes"),
    )


def sector_mean_indicators(snapshot: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per sector code and day, the mean of member codes' rounded snapshot indicators."""
    codes = instruments.select("code", "sector_code").dropDuplicates(["code"])
    return (
        snapshot.join(codes, "code", "inner")
        .groupBy("sector_code", "sector", "trade_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_codes"),
            F.avg("change_pct").alias("avg_change_pct"),
            F.avg("rsi").alias("avg_rsi"),
            F.avg("pct_b").alias("avg_pct_b"),
            F.avg("dev_25").alias("avg_dev_25"),
        )
    )


def sector_change_correlation(returns: DataFrame, sector_codes: list[str]) -> DataFrame:
    """Pearson correlation of sector-average daily returns for each pair of sectors a < b.

    ``returns`` has sector_code, trade_date, change_pct per instrument-day.
    The sector dimension is small and fixed, so its codes are pivoted into
    columns and every pair's correlation is one aggregate of a single pass
    over the days; no pair of rows is ever materialised.
    """
    spark = returns.sparkSession
    checkpoint_root(spark)
    # Sector x day returns: a small table, written once so that the sector
    # list and the pivot below read it instead of recomputing the returns.
    daily = returns.groupBy("sector_code", "trade_date").agg(F.avg("change_pct").alias("ret")).checkpoint(eager=True)
    present = sorted(
        r["sector_code"] for r in daily.filter(F.col("ret").isNotNull()).select("sector_code").distinct().collect()
    )
    present = [c for c in present if c in set(sector_codes)] if sector_codes else present
    if len(present) < 2:
        return spark.createDataFrame([], "sector_a string, sector_b string, n_days bigint, corr double")
    wide = daily.groupBy("trade_date").pivot("sector_code", present).agg(F.first("ret", ignorenulls=True))
    pairs = [(a, b) for i, a in enumerate(present) for b in present[i + 1 :]]
    cols, aggs = [], []
    for i, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        cols += [F.when(both, F.col(f"`{a}`")).alias(f"x{i}"), F.when(both, F.col(f"`{b}`")).alias(f"y{i}")]
        aggs += [
            F.count(f"x{i}").alias(f"n{i}"),
            F.covar_samp(f"x{i}", f"y{i}").alias(f"cv{i}"),
            F.stddev_samp(f"x{i}").alias(f"sa{i}"),
            F.stddev_samp(f"y{i}").alias(f"sb{i}"),
        ]
    wide = wide.select(*cols)
    stats = wide.agg(*aggs)
    # Pearson r over the shared days only; a zero standard deviation on either
    # side leaves it undefined (NULL) rather than failing the division.
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("sector_a"),
                F.lit(b).alias("sector_b"),
                F.col(f"n{i}").cast("bigint").alias("n_days"),
                F.when(
                    (F.col(f"n{i}") >= 2) & (F.col(f"sa{i}") > 0) & (F.col(f"sb{i}") > 0),
                    F.try_divide(F.col(f"cv{i}"), F.col(f"sa{i}") * F.col(f"sb{i}")),
                ).alias("corr"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return stats.select(F.explode(rows).alias("p")).select("p.*")


def rsi_quantiles_by_date(dedup: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th RSI percentiles across codes per archived day.

    ``percentile_approx`` keeps a mergeable sketch per group, so each day is
    summarised map-side; every returned value is one of the day's values.
    """
    q = F.percentile_approx("rsi", [0.1, 0.5, 0.9], accuracy)
    return (
        dedup.filter(F.col("rsi").isNotNull())
        .groupBy("trade_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_values"), q.alias("q"))
        .select(
            "trade_date",
            "n_values",
            F.col("q")[0].alias("rsi_p10"),
            F.col("q")[1].alias("rsi_p50"),
            F.col("q")[2].alias("rsi_p90"),
        )
    )
