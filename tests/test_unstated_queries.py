"""Queries without a DuckDB statement, checked against brute force, exact round trips or their error bounds."""

import json
import math

from pyspark.sql import functions as F

from sectorscope import catalog as C
from sectorscope.operators import report as rep
from sectorscope.sources.snapshot_json import snapshot_records

VALUES = ("price", "change_pct", "dev_5", "dev_25", "dev_75", "rsi", "pct_b", "volume_ratio")


def test_snapshot_diff_against_two_full_dedups(spark, small):
    lines = C.lines(spark, small)
    recs = snapshot_records(lines)
    latest = lines.agg(F.max("run_id")).first()[0]
    new = {(r.code, r.trade_date): tuple(r[v] for v in VALUES) for r in rep.dedup_latest(recs).collect()}
    old = {(r.code, r.trade_date): tuple(r[v] for v in VALUES)
           for r in rep.dedup_latest(recs.filter(F.col("run_id") < latest)).collect()}
    want = {k: "added" for k in new.keys() - old.keys()}
    want.update({k: "removed" for k in old.keys() - new.keys()})
    want.update({k: "changed" for k in new.keys() & old.keys() if new[k] != old[k]})
    got = {(r.code, r.trade_date): r.change for r in C.snapshot_diff(spark, small).collect()}
    assert got == want


def test_chart_json_round_trips_to_the_chart_series(spark, small):
    chart = {r.code: r for r in C.chart_series(spark, small).collect()}
    payloads = {r.code: json.loads(r.payload) for r in C.chart_json(spark, small).collect()}
    assert payloads.keys() == chart.keys()
    for code, p in payloads.items():
        assert p["label"] == chart[code].sector and p["labels"] == chart[code].labels and p["data"] == chart[code].data


def test_pivot_prices_cells_are_the_mean_of_codes_sharing_a_name(spark, small):
    d = C.deduped(spark, small)
    axis = rep.axis_dates(d)
    wide = C.pivot_prices(spark, small)
    assert [r.trade_date for r in wide.select("trade_date").collect()] == axis
    on_axis = d.filter(F.col("trade_date").isin(*axis)).groupBy("trade_date", "sector").agg(F.avg("price").alias("p"))
    cells = {(r.trade_date, r.sector): r.p for r in on_axis.collect()}
    for row in wide.collect():
        for name in wide.columns[1:]:
            want = cells.get((row.trade_date, name))
            assert (row[name] is None and want is None) or math.isclose(row[name], want, rel_tol=1e-12)


def test_approx_distinct_tickers_within_five_percent(spark, small):
    exact = {r.trade_date: r.n for r in C.bars(spark, small).groupBy("trade_date").agg(F.countDistinct("ticker").alias("n")).collect()}
    est = {r.trade_date: r.n_tickers_est for r in C.approx_distinct_tickers_by_date(spark, small).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_rsi_quantiles_are_values_near_the_exact_rank(spark, small):
    d = C.deduped(spark, small).filter(F.col("rsi").isNotNull())
    per_day = {}
    for r in d.select("trade_date", "rsi").collect():
        per_day.setdefault(r.trade_date, []).append(r.rsi)
    got = {r.trade_date: r for r in C.rsi_quantiles_by_date(spark, small).collect()}
    assert got.keys() == per_day.keys()
    for day, vals in per_day.items():
        vals.sort()
        n = len(vals)
        assert got[day].n_values == n
        for q, v in ((0.1, got[day].rsi_p10), (0.5, got[day].rsi_p50), (0.9, got[day].rsi_p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (day, q)
            slack = math.ceil(0.01 * n)
            assert min(abs(rk - exact_rank) for rk in ranks) <= slack


def test_panel_display_text(spark, small):
    panel = {r.code: r for r in C.signal_panel(spark, small).collect()}
    for r in C.panel_display_text(spark, small).collect():
        p = panel[r.code]
        assert r.report_text == p.report_date.isoformat()
        assert (r.rsi_text is None) == (p.rsi is None)
        if p.rsi is not None:
            assert r.rsi_text == f"{p.rsi:.1f}"
        if p.pct_b is not None:
            assert r.pct_b_text == f"{p.pct_b:.2f}"
        if p.change_pct is not None:
            text = r.change_text.lstrip("+")
            assert float(text) == p.change_pct and r.change_text.startswith("+") == (p.change_pct > 0)
