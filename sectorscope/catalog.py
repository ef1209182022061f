"""Named queries over a data folder.

Each function takes a SparkSession and a folder holding the landed tables
(``daily_bars``, ``instruments``, ``sectors``, ``snapshot_lines``,
``fetch_attempts``, ``snapshot_runs`` as Parquet) and returns a DataFrame.  They are thin
compositions of the library's operators with the default parameters of the
daily runs, so a scheduler, a notebook or a test can call any of them by name.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.functions.numeric import round_half_even
from sectorscope.functions.signals import change_direction, is_overheated, signal_status
from sectorscope.functions.text import fixed_decimals, signed_change_text, ticker_symbol
from sectorscope.operators import fetch as fet
from sectorscope.operators import history as hist
from sectorscope.operators import quality as qual
from sectorscope.operators import report as rep
from sectorscope.operators.bars import (
    attach_codes,
    attach_first_code,
    current_bars,
    latest_versions,
    lookback,
    max_trade_date,
    nan_prices_to_null,
)
from sectorscope.operators.indicators import technical_indicators
from sectorscope.operators.ordering import global_position
from sectorscope.operators.snapshot import (
    complete_rows,
    daily_snapshot,
    tail_per_series as tail_rows,
    universe,
    universe_bars,
)
from sectorscope.plans.daily_snapshot import run_daily_snapshot, skipped_from_rows, complete_flag
from sectorscope.plans.sector_report import run_sector_report
from sectorscope.session import checkpoint_root, run_folder, table_path
from sectorscope.sources import (
    read_bars,
    read_fetch_attempts,
    read_instruments,
    read_run_log,
    read_sectors,
    read_snapshot_json,
    read_snapshot_lines,
)
from sectorscope.sources.snapshot_json import parse_snapshot_lines, snapshot_records, write_snapshot_json

TICKER_INDICATORS = (
    "close",
    "volume",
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


# ---------------------------------------------------------------- loaders


def bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_bars(spark, table_path(folder, "daily_bars"))


def instruments(spark: SparkSession, folder: str) -> DataFrame:
    return read_instruments(spark, table_path(folder, "instruments"))


def sectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_sectors(spark, table_path(folder, "sectors"))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshot_lines(spark, table_path(folder, "snapshot_lines"))


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_fetch_attempts(spark, table_path(folder, "fetch_attempts"))


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_run_log(spark, table_path(folder, "snapshot_runs"))


def records(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_records(lines(spark, folder))


def deduped(spark: SparkSession, folder: str) -> DataFrame:
    return rep.dedup_latest(records(spark, folder))


def _ticker_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return technical_indicators(current_bars(bars(spark, folder)), key="ticker")


def _as_of(spark: SparkSession, folder: str) -> dt.date | None:
    return max_trade_date(bars(spark, folder))


# ---------------------------------------------------------------- bars and indicators


def bars_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with NaN prices as NULL and the instrument code attached (NULL if unknown)."""
    raw = nan_prices_to_null(bars(spark, folder))
    coded = attach_first_code(raw, instruments(spark, folder))
    return coded.select(
        "ticker", "code", "trade_date", "open", "high", "low", "close", "volume", "dividends", "stock_splits", "fetched_at"
    )


def bars_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Bar history of each instrument code, found by the exchange symbol made from the code."""
    codes = instruments(spark, folder).select("code", ticker_symbol("code").alias("symbol")).distinct()
    current = latest_versions(bars(spark, folder).select("ticker", "trade_date", "close", "volume", "fetched_at"))
    found = nan_prices_to_null(current).join(codes, F.col("ticker") == F.col("symbol"))
    return found.select("code", "symbol", "trade_date", "close", "volume")


def lookback_window(spark: SparkSession, folder: str) -> DataFrame:
    """Current bars of the two years ending on the as-of date."""
    b = bars(spark, folder)
    cur = lookback(current_bars(b), max_trade_date(b))
    return cur.select("ticker", "trade_date", "open", "high", "low", "close", "volume", "dividends", "stock_splits")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "ma_5", "ma_20", "ma_25", "ma_75", "vol_ma_5")


def ma_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "dev_5", "dev_25", "dev_75")


def price_delta(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "delta")


def avg_gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "avg_gain", "avg_loss")


def rsi_14(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "rsi")


def rolling_stddev_20(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "sd_20")


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "bb_mid", "bb_upper", "bb_lower")


def bollinger_pct_b(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "pct_b")


def volume_ratio_5(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "volume_ratio")


def daily_change_pct(spark: SparkSession, folder: str) -> DataFrame:
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", "change_pct")


def technical_indicators_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator for every current bar of every ticker, warm-up rows included."""
    return _ticker_indicators(spark, folder).select("ticker", "trade_date", *TICKER_INDICATORS)


def _complete_ticker_rows(spark: SparkSession, folder: str) -> DataFrame:
    b = bars(spark, folder)
    cur = lookback(current_bars(b), max_trade_date(b))
    return complete_rows(technical_indicators(cur, key="ticker"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Lookback rows whose landed values and indicators are all present."""
    return _complete_ticker_rows(spark, folder).select("ticker", "trade_date", "close", "rsi", "pct_b", "dev_75")


def tail_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 250 complete rows per ticker, pos 1 = newest."""
    return tail_rows(_complete_ticker_rows(spark, folder), "ticker", 250, pos="pos").select("ticker", "trade_date", "pos")


# ---------------------------------------------------------------- snapshot


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The daily snapshot with default parameters (as_of = newest landed day, stamp 15:40)."""
    return daily_snapshot(bars(spark, folder), instruments(spark, folder), sectors(spark, folder))


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot(spark, folder)


def attach_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Current bars of universe instruments with code, sector code and sector name."""
    cur = nan_prices_to_null(latest_versions(bars(spark, folder).select("ticker", "trade_date", "close", "fetched_at")))
    coded = attach_codes(cur, instruments(spark, folder), "inner").filter(F.col("sector_code").isNotNull())
    dim = F.broadcast(sectors(spark, folder).select("sector_code", F.col("sector_name").alias("sector")))
    return coded.join(dim, "sector_code", "inner").select("code", "sector_code", "sector", "trade_date", "close")


def instrument_universe(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 12, 30)) -> DataFrame:
    """Every instrument with its sector name, universe membership and listing status on as_of."""
    dim = F.broadcast(sectors(spark, folder).select("sector_code", "sector_name"))
    d = F.lit(as_of)
    return (
        instruments(spark, folder)
        .join(dim, "sector_code", "left")
        .select(
            "code",
            "ticker",
            "sector_code",
            "sector_name",
            F.col("sector_name").isNotNull().alias("in_universe"),
            ((F.col("listed_on") <= d) & (F.col("delisted_on").isNull() | (F.col("delisted_on") > d))).alias("listed"),
        )
    )


def skipped_series(spark: SparkSession, folder: str) -> DataFrame:
    """Universe codes without snapshot rows, with their lookback bar and complete-row counts."""
    b, ins, sec = bars(spark, folder), instruments(spark, folder), sectors(spark, folder)
    as_of = max_trade_date(b)
    rows = technical_indicators(universe_bars(b, ins, sec, as_of), key="code").withColumn("_complete", complete_flag())
    return skipped_from_rows(rows, universe(ins, sec))


def snapshot_order(spark: SparkSession, folder: str) -> DataFrame:
    """Publication order: newest date first, then code descending; pos from 1."""
    snap = snapshot(spark, folder).select("code", "trade_date")
    return global_position(snap, [F.col("trade_date").desc(), F.col("code").desc()], "pos").select(
        "pos", "code", "trade_date"
    )


def snapshot_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and codes per sector name, plus a total row with a NULL sector."""
    snap = snapshot(spark, folder)
    return (
        snap.rollup("sector")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("code").alias("n_codes"), F.grouping("sector").alias("_g"))
        .filter((F.col("_g") == 1) | F.col("sector").isNotNull())
        .select("sector", F.col("n_rows").cast("bigint"), F.col("n_codes").cast("bigint"))
    )


def todays_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each code on its newest snapshot day, straight from landed bars."""
    snap = snapshot(spark, folder)
    checkpoint_root(spark)
    # One row per code: written once to the checkpoint folder, so the report
    # date and the rows come from the same single computation of the snapshot.
    latest = rep.latest_per_series(snap).checkpoint(eager=True)
    rdate = rep.report_date(latest)
    return latest.select(
        "code",
        "sector",
        "trade_date",
        F.lit(rdate).cast("date").alias("report_date"),
        "change_pct",
        change_direction("change_pct").alias("direction"),
        "rsi",
        "pct_b",
        signal_status("rsi", "pct_b").alias("status"),
    )


def daily_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily snapshot job into a fresh run folder and return the written snapshot."""
    out = run_folder(spark, "daily_snapshot")
    run = run_daily_snapshot(spark, bars(spark, folder), instruments(spark, folder), sectors(spark, folder), out)
    return read_snapshot_json(spark, run.snapshot_path)


def snapshot_write_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot as JSON Lines with the Japanese keys and read it back."""
    path = run_folder(spark, "snapshot_roundtrip")
    write_snapshot_json(snapshot(spark, folder), path)
    return read_snapshot_json(spark, path)


def full_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run snapshot and report as one job into a fresh folder and return the published report."""
    from sectorscope.plans.daily_run import published_report, run_daily

    root = run_folder(spark, "daily_run")
    run_daily(spark, bars(spark, folder), instruments(spark, folder), sectors(spark, folder), root)
    return spark.read.parquet(f"{published_report(spark, root)}/report.parquet")


def sector_basket_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot of each sector as one fund of its members, written for the report and returned unrounded."""
    from sectorscope.plans.sector_baskets import run_sector_baskets

    out = run_folder(spark, "sector_baskets")
    return run_sector_baskets(spark, bars(spark, folder), instruments(spark, folder), sectors(spark, folder), out)


# ---------------------------------------------------------------- archive and report


def snapshot_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every archive line that is a JSON object with a date key."""
    return records(spark, folder)


def snapshot_field_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines that cannot become clean records, with the first reason that applies."""
    parsed = parse_snapshot_lines(lines(spark, folder))
    return parsed.filter(F.col("problem").isNotNull()).select("line_id", "run_id", F.col("problem").alias("reason"))


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    return deduped(spark, folder).select(
        "code", "trade_date", "sector", "price", "change_pct", "rsi", "pct_b", "updated_at", "line_id"
    )


def latest_per_series(spark: SparkSession, folder: str) -> DataFrame:
    return rep.latest_per_series(deduped(spark, folder)).select(
        "code", "trade_date", "sector", "price", "change_pct", "rsi", "pct_b", "volume_ratio"
    )


def classify_signal(spark: SparkSession, folder: str) -> DataFrame:
    return rep.classify_signals(deduped(spark, folder)).select("code", "trade_date", "rsi", "pct_b", "status")


def overheated_filter(spark: SparkSession, folder: str) -> DataFrame:
    latest = rep.latest_per_series(deduped(spark, folder))
    return latest.filter(is_overheated("rsi", "pct_b")).select("code", "sector", "trade_date", "rsi", "pct_b")


def change_direction_text(spark: SparkSession, folder: str) -> DataFrame:
    latest = rep.latest_per_series(deduped(spark, folder))
    return latest.select(
        "code", "change_pct", change_direction("change_pct").alias("direction"), signed_change_text("change_pct").alias("change_text")
    )


def signal_panel(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.plans.sector_report import panel_table

    return panel_table(deduped(spark, folder))


def report_date(spark: SparkSession, folder: str) -> DataFrame:
    recs = records(spark, folder)
    return (
        recs.agg(F.max("trade_date").alias("report_date"))
        .filter(F.col("report_date").isNotNull())
        .select("report_date", F.date_format("report_date", "yyyy-MM-dd").alias("report_text"))
    )


def recent_dates(spark: SparkSession, folder: str) -> DataFrame:
    return rep.recent_dates(deduped(spark, folder))


def align_calendar(spark: SparkSession, folder: str) -> DataFrame:
    d = deduped_once(spark, folder)
    return rep.align_calendar(d, rep.axis_dates(d)).select("code", "trade_date", "price")


def deduped_once(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated archive written once to the checkpoint folder, for queries that read it several times."""
    checkpoint_root(spark)
    return deduped(spark, folder).checkpoint(eager=True)


def _perf(spark: SparkSession, folder: str):
    d = deduped_once(spark, folder)
    axis = rep.axis_dates(d)
    return d, axis, rep.performance_index(d, axis=axis)


def rebase_index(spark: SparkSession, folder: str) -> DataFrame:
    return _perf(spark, folder)[2].select("code", "trade_date", "index_val")


def index_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    return _perf(spark, folder)[2].select("code", "trade_date", "index_val", "index_filled")


def current_index(spark: SparkSession, folder: str) -> DataFrame:
    d, axis, perf = _perf(spark, folder)
    cur = rep.current_index(perf, axis[-1] if axis else None)
    latest = rep.latest_per_series(d).select("code", "sector", "rsi")
    return latest.join(cur, "code", "left").select("code", "sector", "index_val", "rsi")


def overheated_top_k(spark: SparkSession, folder: str) -> DataFrame:
    d, axis, perf = _perf(spark, folder)
    cur = rep.current_index(perf, axis[-1] if axis else None)
    return rep.overheated_top_k(rep.latest_per_series(d), cur, rep.TOP_K)


def performance_index(spark: SparkSession, folder: str) -> DataFrame:
    return _perf(spark, folder)[2].select("code", "sector", "trade_date", "index_val", "index_filled")


def sector_performance_index(spark: SparkSession, folder: str) -> DataFrame:
    """The base-100 line of each sector, the mean of its codes' lines."""
    return rep.sector_index(_perf(spark, folder)[2])


def sector_overheated_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The three strongest overheated sectors by their current base-100 index."""
    d, axis, perf = _perf(spark, folder)
    return rep.sector_overheated_top_k(rep.latest_per_series(d), rep.sector_index(perf), axis[-1] if axis else None)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    d, axis, perf = _perf(spark, folder)
    return rep.chart_series(perf, axis)


def chart_json(spark: SparkSession, folder: str) -> DataFrame:
    d, axis, perf = _perf(spark, folder)
    return rep.chart_json(rep.chart_series(perf, axis))


def pivot_prices(spark: SparkSession, folder: str) -> DataFrame:
    d = deduped_once(spark, folder)
    return rep.pivot_prices(d, rep.axis_dates(d))


def panel_display_text(spark: SparkSession, folder: str) -> DataFrame:
    panel = rep.signal_panel(deduped(spark, folder))
    return panel.select(
        "code",
        signed_change_text("change_pct").alias("change_text"),
        fixed_decimals("rsi", 1).alias("rsi_text"),
        fixed_decimals("pct_b", 2).alias("pct_b_text"),
        F.date_format("report_date", "yyyy-MM-dd").alias("report_text"),
    )


def sector_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report job into a fresh run folder and return the written signal panel."""
    run = run_sector_report(spark, lines(spark, folder), run_folder(spark, "sector_report"))
    return spark.read.parquet(run.table("signal_panel")).drop("pos")


# ---------------------------------------------------------------- history and sectors


def signal_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.signal_history(deduped(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return hist.status_transitions(hist.signal_history(deduped(spark, folder)))


def overheated_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return hist.overheated_streaks(hist.signal_history(deduped(spark, folder)))


def sector_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return hist.sector_breadth(hist.signal_history(deduped(spark, folder)))


def sector_mean_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return hist.sector_mean_indicators(snapshot(spark, folder), instruments(spark, folder))


def sector_change_correlation(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_bars(bars(spark, folder))
    rets = technical_indicators(cur, key="ticker").select("ticker", "trade_date", "change_pct")
    coded = attach_codes(rets, instruments(spark, folder), "inner").filter(F.col("sector_code").isNotNull())
    sec = sectors(spark, folder)
    coded = coded.join(F.broadcast(sec.select("sector_code")), "sector_code", "inner")
    return hist.sector_change_correlation(coded, [])


def rsi_quantiles_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return hist.rsi_quantiles_by_date(deduped(spark, folder))


# ---------------------------------------------------------------- data quality and fetch log


def bars_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return qual.bars_quality_report(bars(spark, folder))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return qual.bar_gaps(bars(spark, folder))


def late_bars(spark: SparkSession, folder: str) -> DataFrame:
    return qual.late_bars(bars(spark, folder))


def invalid_bars(spark: SparkSession, folder: str) -> DataFrame:
    return qual.invalid_bars(bars(spark, folder))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return qual.bar_revisions(bars(spark, folder))


def orphan_bars(spark: SparkSession, folder: str) -> DataFrame:
    return qual.orphan_bars(bars(spark, folder), instruments(spark, folder))


def stale_series(spark: SparkSession, folder: str) -> DataFrame:
    b = bars(spark, folder)
    return qual.stale_series(b, instruments(spark, folder), max_trade_date(b))


def restated_series(
    spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2026, 12, 23, tzinfo=dt.timezone.utc)
) -> DataFrame:
    b = bars(spark, folder)
    return qual.restated_series(b, instruments(spark, folder), since, max_trade_date(b))


def approx_distinct_tickers_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return qual.approx_distinct_tickers_by_date(bars(spark, folder))


def fetch_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fet.fetch_status_summary(attempts(spark, folder))


def fetch_restart_plan(spark: SparkSession, folder: str) -> DataFrame:
    return fet.fetch_restart_plan(attempts(spark, folder), instruments(spark, folder))


# ---------------------------------------------------------------- landing, merges and incremental jobs

DEFAULT_CUTOFF = dt.datetime(2026, 12, 23, tzinfo=dt.timezone.utc)


def bars_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows and publish the curated current bars; returns the curated table."""
    from sectorscope.plans.ingest import run_bars_ingest

    path = run_bars_ingest(spark, bars(spark, folder), run_folder(spark, "bars_ingest"))
    return spark.read.parquet(path)


def bars_history_upsert(spark: SparkSession, folder: str, watermark: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the history from rows fetched before the watermark, then upsert the rows after it."""
    from sectorscope.plans.ingest import bar_history_store, upsert_bars

    b = bars(spark, folder)
    store = bar_history_store(spark, run_folder(spark, "bar_history"))
    before = F.col("fetched_at") < F.lit(watermark)
    upsert_bars(store, b.filter(before), "initial")
    upsert_bars(store, b.filter(~before), f"from-{watermark.isoformat()}", watermark.isoformat())
    return store.read().drop("_month")


def stored_bar_indicators(spark: SparkSession, folder: str, watermark: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Every indicator of every current bar, from a bar table bucketed by ticker.

    The rows fetched before the watermark are stored first and those after it
    are added, as a daily run does.  Equal to :func:`technical_indicators_all`,
    but reading the table takes no shuffle.  The table has as many buckets as
    the session's shuffles have partitions, or more if it has many rows.
    """
    from sectorscope.plans.bar_table import append_bars, buckets_for, stored_bars

    b = bars(spark, folder)
    buckets = buckets_for(b, at_least=int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = run_folder(spark, "bar_table")
    table = f"bars_{os.path.basename(path)}"
    before = F.col("fetched_at") < F.lit(watermark)
    append_bars(b.filter(before), table, path, buckets)
    append_bars(b.filter(~before), table, path, buckets)
    return technical_indicators(stored_bars(spark, table), key="ticker").select("ticker", "trade_date", *TICKER_INDICATORS)


def snapshot_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archive's runs, in run order, into the deduplicated snapshot history."""
    from sectorscope.plans.ingest import HISTORY_COLUMNS, merge_all_runs, snapshot_history_store

    store = snapshot_history_store(spark, run_folder(spark, "snapshot_history"))
    merge_all_runs(store, lines(spark, folder))
    return store.read().select(*HISTORY_COLUMNS)


def complete_runs_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the archive's complete runs into the snapshot history; returns the report of all runs."""
    from sectorscope.plans.complete_runs import merge_complete_runs
    from sectorscope.plans.ingest import snapshot_history_store

    store = snapshot_history_store(spark, run_folder(spark, "complete_history"))
    return merge_complete_runs(store, lines(spark, folder), run_log(spark, folder))


def incremental_indicators(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store indicators of rows fetched before the cutoff, then update with the later rows."""
    from sectorscope.plans.resume import build_indicator_table, indicator_store, update_indicator_table

    b = bars(spark, folder)
    store = indicator_store(spark, run_folder(spark, "indicators"))
    build_indicator_table(store, b.filter(F.col("fetched_at") < F.lit(cutoff)), "initial")
    update_indicator_table(store, b, b.filter(F.col("fetched_at") >= F.lit(cutoff)), f"from-{cutoff.isoformat()}")
    return store.read().select("ticker", "trade_date", "close", "rsi", "pct_b", "dev_25", "volume_ratio", "change_pct")


# ---------------------------------------------------------------- streaming


def stream_table(spark: SparkSession, folder: str, table: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a file stream.

    A file stream source takes a folder or a glob; the last character of the
    table path is written as a one-character class, which makes it a glob that
    matches the table whether it is one file or a folder of files.  Without
    ``files_per_batch`` the available-now trigger takes what has landed in as
    few micro-batches as Spark chooses; new files form the next batches.
    """
    path = table_path(folder, table)
    glob = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(glob)


def bars_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.sources.bars import BAR_SCHEMA
    from sectorscope.streaming.bars import read_current, run_bars_latest

    log = run_bars_latest(spark, stream_table(spark, folder, "daily_bars", BAR_SCHEMA), run_folder(spark, "bars_stream"))
    return read_current(spark, log).select("ticker", "trade_date", "close", "volume", "fetched_at")


def market_daily_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.sources.bars import BAR_SCHEMA
    from sectorscope.streaming.bars import run_market_totals

    return run_market_totals(spark, stream_table(spark, folder, "daily_bars", BAR_SCHEMA), run_folder(spark, "totals_stream"))


def bars_stream_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.sources.bars import BAR_SCHEMA
    from sectorscope.streaming.bars import run_snapshot_refresh

    return run_snapshot_refresh(
        spark,
        stream_table(spark, folder, "daily_bars", BAR_SCHEMA),
        instruments(spark, folder),
        sectors(spark, folder),
        run_folder(spark, "snapshot_stream"),
    )


def snapshot_stream_panel(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.sources.snapshot_json import LINE_SCHEMA
    from sectorscope.streaming.snapshot import run_snapshot_panel

    return run_snapshot_panel(spark, stream_table(spark, folder, "snapshot_lines", LINE_SCHEMA), run_folder(spark, "panel_stream"))


def fetch_stream_status(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.sources.fetch_log import FETCH_ATTEMPT_SCHEMA
    from sectorscope.streaming.fetch import run_fetch_status

    return run_fetch_status(
        spark, stream_table(spark, folder, "fetch_attempts", FETCH_ATTEMPT_SCHEMA), run_folder(spark, "fetch_stream")
    )


def fetched_not_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Successful fetches that brought no bar for their day, or brought it late, from both tables as streams."""
    from sectorscope.sources.bars import BAR_SCHEMA
    from sectorscope.sources.fetch_log import FETCH_ATTEMPT_SCHEMA
    from sectorscope.streaming.landing import run_fetched_not_landed

    return run_fetched_not_landed(
        spark,
        stream_table(spark, folder, "fetch_attempts", FETCH_ATTEMPT_SCHEMA),
        stream_table(spark, folder, "daily_bars", BAR_SCHEMA),
        run_folder(spark, "landing_stream"),
    )


# ---------------------------------------------------------------- backfills


def panel_replay(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.operators.replay import panel_replay as replay

    return replay(bars(spark, folder), instruments(spark, folder), sectors(spark, folder))


def top_k_history(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.operators.replay import top_k_history as history

    return history(deduped(spark, folder)).drop("sector")


def top_k_history_index_text(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking of each archived date with sector names and the one-decimal index text of the page."""
    from sectorscope.operators.replay import top_k_history as history

    text = fixed_decimals(round_half_even("index_val", 1), 1)
    return history(deduped(spark, folder)).select("report_date", "rank", "code", "sector", "index_val", text.alias("index_text"), "rsi")


def signal_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Published signals that would read differently today, since bars landed late or were revised."""
    from sectorscope.operators.revisions import signal_revision_audit as audit

    return audit(bars(spark, folder), instruments(spark, folder), sectors(spark, folder))


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Returns after overheated, undervalued and normal days over 5, 25 and 75 rows."""
    from sectorscope.operators.backtest import signal_backtest as backtest

    return backtest(_ticker_indicators(spark, folder))


def signal_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade that following the panel would have made: buy undervalued, sell overheated."""
    from sectorscope.operators.performance import signal_trades as trades

    return trades(_ticker_indicators(spark, folder))


def instrument_factsheet(spark: SparkSession, folder: str) -> DataFrame:
    """Performance and risk of every instrument over the report's 300 trading days."""
    from sectorscope.operators.performance import instrument_factsheet as factsheet

    b = bars(spark, folder)
    axis = rep.axis_dates(b)
    return factsheet(current_bars(b), axis[0] if axis else None)


def co_moving_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """For every instrument, the ten others whose daily returns move most closely with it."""
    from sectorscope.operators.comovement import co_moving_instruments as partners

    return partners(daily_change_pct(spark, folder))


# ---------------------------------------------------------------- models


def next_day_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.operators.models import next_day_direction

    return next_day_direction(snapshot(spark, folder))


def status_persistence_model(spark: SparkSession, folder: str) -> DataFrame:
    from sectorscope.operators.models import status_persistence

    return status_persistence(hist.signal_history(deduped(spark, folder)))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records the latest run added or changed relative to the previous run."""
    raw = lines(spark, folder)
    return rep.snapshot_diff(snapshot_records(raw), raw.agg(F.max("run_id")).first()[0])


def sector_signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector on the report day: how many member codes are overheated, undervalued or normal.

    The per-sector summary of the signal panel, for universes too large to
    read code by code.  n_current counts the codes whose newest row is on the
    report date itself (the others are stale).
    """
    sig = todays_signals(spark, folder)
    codes = instruments(spark, folder).select("code", "sector_code").dropDuplicates(["code"])
    s = F.col("status")
    return (
        sig.join(codes, "code", "inner")
        .groupBy("sector_code", "sector", "report_date")
        .agg(
            F.count_if(s == "overheated").cast("bigint").alias("n_overheated"),
            F.count_if(s == "undervalued").cast("bigint").alias("n_undervalued"),
            F.count_if(s == "normal").cast("bigint").alias("n_normal"),
            F.count_if(F.col("trade_date") == F.col("report_date")).cast("bigint").alias("n_current"),
        )
    )
