"""Fetch-log views: how each daily run's downloads went, and what a restart still has to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.bars import as_date


def final_attempts(attempts: DataFrame) -> DataFrame:
    """Per (run_date, ticker): attempt count, final status (greatest attempt_no, then attempt_id), last start."""
    return attempts.groupBy("run_date", "ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max(F.struct("attempt_no", "attempt_id", "status")).alias("_final"),
        F.max("started_at").alias("last_started"),
    ).select("run_date", "ticker", "attempts", F.col("_final.status").alias("final_status"), "last_started")


def fetch_status_summary(attempts: DataFrame) -> DataFrame:
    """Per run date: tickers attempted and how many ended ok, empty, error or unfinished, and how many retried."""
    fin = final_attempts(attempts)
    s = F.col("final_status")
    return fin.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tickers"),
        F.count_if(s == "ok").cast("bigint").alias("n_ok"),
        F.count_if(s == "empty").cast("bigint").alias("n_empty"),
        F.count_if(s == "error").cast("bigint").alias("n_error"),
        F.count_if(s.isNull()).cast("bigint").alias("n_unfinished"),
        F.count_if(F.col("attempts") > 1).cast("bigint").alias("n_retried"),
    )


def fetch_restart_plan(attempts: DataFrame, instruments: DataFrame, run_date=None) -> DataFrame:
    """Listed tickers with no ok/empty attempt on the run date: what a restarted run must fetch."""
    if run_date is None:
        run_date = attempts.agg(F.max("run_date").alias("d")).first()["d"]
    d = F.lit(as_date(run_date)).cast("date")
    listed = instruments.filter((F.col("listed_on") <= d) & (F.col("delisted_on").isNull() | (F.col("delisted_on") > d)))
    day = attempts.filter(F.col("run_date") == d)
    per = day.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max(F.struct("attempt_no", "attempt_id", "status")).alias("_last"),
        F.max(F.col("status").isin("ok", "empty")).alias("_done"),
    )
    return (
        listed.groupBy("ticker")
        .agg(F.min("code").alias("code"))
        .join(per, "ticker", "left")
        .filter(F.coalesce(F.col("_done"), F.lit(False)) == F.lit(False))
        .select(
            "ticker",
            "code",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.col("_last.status").alias("last_status"),
        )
    )
