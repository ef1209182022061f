"""Every query with a DuckDB statement agrees with it on the small tables and on the odd-rows copy."""

import pytest

from sectorscope import catalog as C
from sectorscope import duckdb_sql as S
from tests.oracle import compare, duck

CHECKED = [
    ("daily_snapshot_job", C.daily_snapshot_job, S.SNAPSHOT_SQL),
    ("sector_report_job", C.sector_report_job, S.SECTOR_REPORT_JOB_SQL),
    ("todays_signals", C.todays_signals, S.TODAYS_SIGNALS_SQL),
    ("instrument_universe", C.instrument_universe, S.INSTRUMENT_UNIVERSE_SQL),
    ("bars_scan", C.bars_scan, S.BARS_SCAN_SQL),
    ("bars_by_symbol", C.bars_by_symbol, S.BARS_BY_SYMBOL_SQL),
    ("lookback_window", C.lookback_window, S.LOOKBACK_WINDOW_SQL),
    ("technical_indicators", C.technical_indicators_all, S.TECHNICAL_INDICATORS_SQL),
    ("moving_averages", C.moving_averages, S.MOVING_AVERAGES_SQL),
    ("rsi_14", C.rsi_14, S.RSI_14_SQL),
    ("bollinger_pct_b", C.bollinger_pct_b, S.BOLLINGER_PCT_B_SQL),
    ("drop_incomplete", C.drop_incomplete, S.DROP_INCOMPLETE_SQL),
    ("tail_per_series", C.tail_per_series, S.TAIL_PER_SERIES_SQL),
    ("snapshot_rows", C.snapshot_rows, S.SNAPSHOT_SQL),
    ("attach_sector", C.attach_sector, S.ATTACH_SECTOR_SQL),
    ("skipped_series", C.skipped_series, S.SKIPPED_SERIES_SQL),
    ("snapshot_order", C.snapshot_order, S.SNAPSHOT_ORDER_SQL),
    ("snapshot_row_count", C.snapshot_row_count, S.SNAPSHOT_ROW_COUNT_SQL),
    ("snapshot_write_roundtrip", C.snapshot_write_roundtrip, S.SNAPSHOT_SQL),
    ("sector_mean_indicators", C.sector_mean_indicators, S.SECTOR_MEAN_INDICATORS_SQL),
    ("snapshot_archive_load", C.snapshot_archive_load, S.SNAPSHOT_ARCHIVE_LOAD_SQL),
    ("dedup_latest", C.dedup_latest, S.DEDUP_LATEST_SQL),
    ("latest_per_series", C.latest_per_series, S.LATEST_PER_SERIES_SQL),
    ("classify_signal", C.classify_signal, S.CLASSIFY_SIGNAL_SQL),
    ("overheated_filter", C.overheated_filter, S.OVERHEATED_FILTER_SQL),
    ("signal_panel", C.signal_panel, S.SIGNAL_PANEL_SQL),
    ("report_date", C.report_date, S.REPORT_DATE_SQL),
    ("recent_dates", C.recent_dates, S.RECENT_DATES_SQL),
    ("align_calendar", C.align_calendar, S.ALIGN_CALENDAR_SQL),
    ("index_forward_fill", C.index_forward_fill, S.INDEX_FORWARD_FILL_SQL),
    ("current_index", C.current_index, S.CURRENT_INDEX_SQL),
    ("overheated_top_k", C.overheated_top_k, S.OVERHEATED_TOP_K_SQL),
    ("performance_index", C.performance_index, S.PERFORMANCE_INDEX_SQL),
    ("signal_history", C.signal_history, S.SIGNAL_HISTORY_SQL),
    ("status_transitions", C.status_transitions, S.STATUS_TRANSITIONS_SQL),
    ("overheated_streaks", C.overheated_streaks, S.OVERHEATED_STREAKS_SQL),
    ("sector_breadth", C.sector_breadth, S.SECTOR_BREADTH_SQL),
    ("bars_quality_report", C.bars_quality_report, S.BARS_QUALITY_REPORT_SQL),
    ("bar_gaps", C.bar_gaps, S.BAR_GAPS_SQL),
    ("late_bars", C.late_bars, S.LATE_BARS_SQL),
    ("invalid_bars", C.invalid_bars, S.INVALID_BARS_SQL),
    ("bar_revisions", C.bar_revisions, S.BAR_REVISIONS_SQL),
    ("orphan_bars", C.orphan_bars, S.ORPHAN_BARS_SQL),
    ("stale_series", C.stale_series, S.STALE_SERIES_SQL),
    ("restated_series", C.restated_series, S.RESTATED_SERIES_SQL),
    ("fetch_status_summary", C.fetch_status_summary, S.FETCH_STATUS_SUMMARY_SQL),
    ("fetch_restart_plan", C.fetch_restart_plan, S.FETCH_RESTART_PLAN_SQL),
    ("bars_landing_ingest", C.bars_landing_ingest, S.BARS_LANDING_INGEST_SQL),
    ("bars_history_upsert", C.bars_history_upsert, S.BARS_HISTORY_UPSERT_SQL),
    ("incremental_indicators", C.incremental_indicators, S.INCREMENTAL_INDICATORS_SQL),
    ("bars_stream_latest", C.bars_stream_latest, S.BARS_STREAM_LATEST_SQL),
    ("market_daily_totals_stream", C.market_daily_totals_stream, S.MARKET_DAILY_TOTALS_STREAM_SQL),
    ("bars_stream_snapshot", C.bars_stream_snapshot, S.SNAPSHOT_SQL),
    ("snapshot_stream_panel", C.snapshot_stream_panel, S.SECTOR_REPORT_JOB_SQL),
    ("fetch_stream_status", C.fetch_stream_status, S.FETCH_STREAM_STATUS_SQL),
    ("sector_change_correlation", C.sector_change_correlation, S.SECTOR_CHANGE_CORRELATION_SQL),
    ("snapshot_field_validation", C.snapshot_field_validation, S.SNAPSHOT_FIELD_VALIDATION_SQL),
    ("sector_signal_counts", C.sector_signal_counts, S.SECTOR_SIGNAL_COUNTS_SQL),
    ("snapshot_history_merge", C.snapshot_history_merge, S.SNAPSHOT_HISTORY_MERGE_SQL),
    ("chart_series", C.chart_series, S.CHART_SERIES_SQL),
    ("snapshot_diff", C.snapshot_diff, S.SNAPSHOT_DIFF_SQL),
    ("change_direction", C.change_direction_text, S.CHANGE_DIRECTION_SQL),
    ("panel_display_text", C.panel_display_text, S.PANEL_DISPLAY_TEXT_SQL),
    ("top_k_history", C.top_k_history, S.TOP_K_HISTORY_SQL),
    ("panel_replay", C.panel_replay, S.PANEL_REPLAY_SQL),
    ("status_persistence_model", C.status_persistence_model, S.STATUS_PERSISTENCE_MODEL_SQL),
    ("pivot_prices", C.pivot_prices, S.PIVOT_PRICES_SQL),
    ("complete_runs_merge", C.complete_runs_merge, S.COMPLETE_RUNS_MERGE_SQL),
    ("sector_basket_snapshot", C.sector_basket_snapshot, S.SECTOR_BASKET_SNAPSHOT_SQL),
    ("signal_backtest", C.signal_backtest, S.SIGNAL_BACKTEST_SQL),
    ("co_moving_instruments", C.co_moving_instruments, S.CO_MOVING_INSTRUMENTS_SQL),
    ("top_k_history_index_text", C.top_k_history_index_text, S.TOP_K_HISTORY_INDEX_TEXT_SQL),
    ("fetched_not_landed", C.fetched_not_landed, S.FETCHED_NOT_LANDED_SQL),
    ("signal_revision_audit", C.signal_revision_audit, S.SIGNAL_REVISION_AUDIT_SQL),
    ("signal_trades", C.signal_trades, S.SIGNAL_TRADES_SQL),
    ("instrument_factsheet", C.instrument_factsheet, S.INSTRUMENT_FACTSHEET_SQL),
    ("full_daily_run", C.full_daily_run, S.FULL_DAILY_RUN_SQL),
]


@pytest.mark.parametrize("name,query,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_small_tables(spark, small, name, query, sql):
    df = query(spark, small)
    assert compare(df.collect(), df.columns, duck(small).execute(sql).df()) == []


ODD = ["daily_snapshot_job", "technical_indicators", "signal_panel", "performance_index", "overheated_top_k",
       "bars_quality_report", "bar_gaps", "fetch_status_summary", "snapshot_archive_load", "skipped_series",
       "snapshot_field_validation", "attach_sector"]


@pytest.mark.parametrize("name,query,sql", [c for c in CHECKED if c[0] in ODD], ids=ODD)
def test_odd_rows(spark, odd, name, query, sql):
    df = query(spark, odd)
    assert compare(df.collect(), df.columns, duck(odd).execute(sql).df()) == []
