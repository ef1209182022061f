"""The bucketed bar table: no shuffle to read, the same rows as from the landed bars."""

import os
import uuid

from pyspark.sql import functions as F

from sectorscope import catalog as C
from sectorscope.operators.bars import current_bars
from sectorscope.operators.indicators import technical_indicators
from sectorscope.plans.bar_table import append_bars, buckets_for, stored_bars
from tests.helpers import bars_df, series_rows
from tests.test_plans import plan_text


def new_table(scratch):
    return f"bars_{uuid.uuid4().hex}", os.path.join(scratch, "bars")


def test_versions_and_indicators_of_a_stored_table_need_no_shuffle(spark, small, scratch):
    table, path = new_table(scratch)
    append_bars(C.bars(spark, small), table, path, 4)
    # At a real size Spark reads by bucket, whatever it would choose for a few small files.
    plan = plan_text(technical_indicators(stored_bars(spark, table), key="ticker"))
    assert "Exchange" not in plan and "Window [" in plan


def test_stored_in_parts_twice_and_in_any_order_gives_the_landed_bars(spark, odd, scratch):
    table, path = new_table(scratch)
    raw = C.bars(spark, odd)
    late = F.coalesce(F.pmod(F.xxhash64("fetched_at"), F.lit(2)) == 1, F.lit(False))
    for part in (raw.filter(late), raw.filter(~late), raw.filter(late)):
        append_bars(part, table, path, 4)
    got, want = stored_bars(spark, table), current_bars(raw)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == want.count() > 0


def test_a_revision_replaces_its_bar_and_an_older_one_does_not(spark, scratch):
    table, path = new_table(scratch)
    (ticker, day, *_, fetched), = series_rows("A.T", [10.0])
    row = lambda close, hour: (ticker, day, close, close, close, close, 5, 0.0, 0.0, fetched.replace(hour=hour))
    append_bars(bars_df(spark, []), table, path, 2)
    assert stored_bars(spark, table).count() == 0
    for close, hour in ((10.0, 6), (12.0, 9), (11.0, 7)):
        append_bars(bars_df(spark, [row(close, hour)]), table, path, 2)
    assert [r["close"] for r in stored_bars(spark, table).collect()] == [12.0]


def test_the_query_equals_the_one_on_landed_bars(spark, small):
    got, want = C.stored_bar_indicators(spark, small), C.technical_indicators_all(spark, small)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_a_table_of_more_rows_gets_more_buckets(spark, monkeypatch):
    monkeypatch.setattr("sectorscope.plans.bar_table.BUCKET_ROWS", 10)
    rows = bars_df(spark, series_rows("A.T", [10.0] * 31))
    assert [buckets_for(rows), buckets_for(rows, at_least=8), buckets_for(rows.limit(0))] == [4, 8, 1]
