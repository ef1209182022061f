"""Physical plan shape: one shuffle for the indicator windows, pushed filters, no Python evaluation."""

from sectorscope import catalog as C
from sectorscope.operators.bars import current_bars, lookback, max_trade_date
from sectorscope.operators.indicators import technical_indicators


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_windows_share_one_shuffle(spark, small):
    cur = spark.read.parquet(f"{small}/daily_bars.parquet").select("ticker", "trade_date", "close", "volume")
    plan = plan_text(technical_indicators(cur, key="ticker"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 2


def test_snapshot_plan_stays_on_the_jvm_and_pushes_the_lookback(spark, small):
    snap = C.snapshot(spark, small)
    plan = plan_text(snap)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    b = C.bars(spark, small)
    scan = plan_text(lookback(current_bars(b), max_trade_date(b)))
    assert "PushedFilters" in scan and "trade_date" in scan.split("PushedFilters")[1][:300]


def test_version_pick_is_partially_aggregated(spark, small):
    plan = plan_text(current_bars(C.bars(spark, small)))
    assert "partial_max" in plan


def test_an_archive_line_is_parsed_once(spark, small):
    plan = C.records(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_json") == 1
