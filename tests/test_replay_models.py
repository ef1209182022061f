"""Backfills against brute force, and held-out quality of the learned views."""

import math

from pyspark.sql import functions as F

from sectorscope import catalog as C
from sectorscope.functions.signals import signal_status
from sectorscope.operators import report as rep
from sectorscope.operators.models import direction_examples, next_day_direction, status_persistence
from sectorscope.operators.history import signal_history
from sectorscope.operators.replay import panel_replay, top_k_history
from sectorscope.operators.snapshot import daily_snapshot


def test_panel_replay_matches_rerunning_the_daily_job(spark, small):
    b, ins, sec = C.bars(spark, small), C.instruments(spark, small), C.sectors(spark, small)
    replay = panel_replay(b, ins, sec).cache()
    days = sorted(r[0] for r in b.select("trade_date").distinct().collect())
    for day in [days[0], days[80], days[len(days) // 2], days[-2], days[-1]]:
        snap = daily_snapshot(b, ins, sec, day)
        want = rep.latest_per_series(snap).select(
            "code", "trade_date", "change_pct", "rsi", "pct_b", signal_status().alias("status")
        )
        got = replay.filter(F.col("as_of") == F.lit(day)).drop("as_of")
        assert set(got.collect()) == set(want.collect()), day


def test_top_k_history_matches_the_report_on_each_day(spark, small):
    dedup = C.deduped(spark, small).cache()
    hist = top_k_history(dedup).cache()
    days = sorted(r[0] for r in dedup.select("trade_date").distinct().collect())
    for day in days[:2] + days[len(days) // 2 : len(days) // 2 + 2] + days[-2:]:
        sub = dedup.filter(F.col("trade_date") <= F.lit(day))
        axis = rep.axis_dates(sub)
        perf = rep.performance_index(sub, axis=axis)
        want = rep.overheated_top_k(rep.latest_per_series(sub), rep.current_index(perf, axis[-1]), 3)
        got = hist.filter(F.col("report_date") == F.lit(day)).drop("report_date")
        assert set(got.collect()) == set(want.select("rank", "code", "sector", "index_val", "rsi").collect()), day


def _log_loss(rows, p_of):
    eps = 1e-12
    return sum(-(r.label * math.log(max(eps, p_of(r))) + (1 - r.label) * math.log(max(eps, 1 - p_of(r)))) for r in rows) / len(rows)


def test_direction_model_beats_or_matches_the_base_rate(spark, data_root):
    folder = f"{data_root}/sf0.01"
    snap = C.snapshot(spark, folder)
    scored = next_day_direction(snap).collect()
    ex = direction_examples(snap)
    days = sorted(r[0] for r in ex.select("trade_date").distinct().collect())
    cutoff = days[int(0.8 * len(days))]
    base = ex.filter(F.col("trade_date") < F.lit(cutoff)).agg(F.avg("label")).first()[0]
    assert scored and all(0.0 <= r.prob_up <= 1.0 for r in scored)
    assert all(r.trade_date >= cutoff for r in scored)
    assert _log_loss(scored, lambda r: r.prob_up) <= _log_loss(scored, lambda r: base) + 0.01


def test_status_persistence_counts_are_consistent(spark, small):
    hist = signal_history(C.deduped(spark, small))
    rows = status_persistence(hist).collect()
    assert rows
    for r in rows:
        assert r.status in ("overheated", "undervalued")
        assert 0 <= r.n_persisted <= r.n_events
        assert 0.0 <= r.p_persist <= 1.0 and 0.0 <= r.p_code <= 1.0


def test_sector_correlation_edge_cases(spark):
    from sectorscope.operators.history import sector_change_correlation

    # A constant sector, a moving one and one seen on a single day.
    r = spark.createDataFrame(
        [("A", "d1", 1.0), ("A", "d2", 1.0), ("A", "d3", 1.0), ("B", "d1", 1.0), ("B", "d2", 2.0), ("B", "d3", 4.0),
         ("C", "d3", 5.0), ("D", "d1", 2.0), ("D", "d2", 4.0), ("D", "d3", 8.0)],
        "sector_code string, trade_date string, change_pct double",
    )
    got = {(x.sector_a, x.sector_b): (x.n_days, x.corr) for x in sector_change_correlation(r, []).collect()}
    assert got[("A", "B")] == (3, None) and got[("A", "C")] == (1, None)
    assert got[("B", "D")][0] == 3 and abs(got[("B", "D")][1] - 1.0) < 1e-12
