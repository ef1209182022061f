"""Snapshot files and archive lines: Japanese keys, round trips, quarantine reasons."""

import datetime as dt
import os

import pytest
from pyspark.sql.utils import AnalysisException

from sectorscope.sources.snapshot_json import (
    SNAPSHOT_SCHEMA,
    parse_snapshot_lines,
    quarantined_lines,
    read_snapshot_json,
    snapshot_records,
    write_snapshot_json,
)

# A snapshot record made up for the test.
ROW = ("1617", "食品", dt.date(2001, 3, 26), 179.0, 0.56, 1.13, 7.19, 26.06, 100.0, 0.9, 1.0, dt.datetime(2001, 3, 26, 15, 40))


def test_round_trip_with_japanese_keys(spark, scratch):
    df = spark.createDataFrame([ROW, ("1618", "金融(除く銀行)", dt.date(2001, 3, 26), 1e-4, -0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, ROW[-1])], SNAPSHOT_SCHEMA)
    path = os.path.join(scratch, "snap")
    write_snapshot_json(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-"))
    for key in ("コード", "セクター名", "日付", "現在値", "前日比(%)", "短期(5日乖離)", "RSI", "BB%B(過熱)", "出来高倍率", "更新日時"):
        assert key in text
    assert '"日付":"2001-03-26"' in text and '"更新日時":"2001-03-26 15:40"' in text
    back = read_snapshot_json(spark, path)
    assert set(back.collect()) == set(df.collect())
    write_snapshot_json(df.limit(0), path)
    assert read_snapshot_json(spark, path).count() == 0


def test_missing_path_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        read_snapshot_json(spark, os.path.join(scratch, "nothing-here")).collect()


def test_malformed_file_fails(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as f:
        f.write('{"コード": "1617", "日付": "2001-03-26", "現在値": \n')
    with pytest.raises(Exception):
        read_snapshot_json(spark, path).collect()


def test_archive_lines_are_typed_and_quarantined(spark):
    # Archive lines made up for the test, one per kind of dirt.
    lines = [
        (1, 10, '{"コード": "A", "セクター名": "食品 ", "日付": "2026-01-05", "現在値": 10.5, "RSI": 71.0, "BB%B(過熱)": 0.5, "更新日時": "2026-01-05 15:40"}'),
        (2, 10, '{"コード": "A", "日付": "2026-01-06", "現在値": "11.5", "RSI": NaN, "BB%B(過熱)": NaN}'),
        (3, 10, '{"\\u30b3\\u30fc\\u30c9": "B", "\\u65e5\\u4ed8": "2026-01-05", "RSI": 20.0}'),
        (4, 10, '{"コード": "C", "現在値": 1.0}'),
        (5, 10, '{"コード": "C", "日付": "2026-01-05", "現在値": 1.0, "RSI": 50.'),
        (6, 10, '{"コード": "D", "日付": "2026-01-05", "現在値": "abc"}'),
        (7, 10, '{"コード": "E", "日付": null}'),
        (8, 10, '[1, 2]'),
    ]
    df = spark.createDataFrame([(a, b, c, dt.datetime(2026, 1, 5)) for a, b, c in lines], "line_id long, run_id long, body string, landed_at timestamp")
    reasons = {r.line_id: r.problem for r in parse_snapshot_lines(df).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "missing_date", 5: "malformed", 6: "bad_value", 7: "missing_date", 8: "malformed"}
    recs = {r.line_id: r for r in snapshot_records(df).collect()}
    assert sorted(recs) == [1, 2, 3, 6]
    assert recs[1].sector == "食品 " and recs[1].updated_at == dt.datetime(2026, 1, 5, 15, 40)
    assert recs[2].price == 11.5 and recs[2].rsi is None and recs[2].pct_b is None and recs[2].updated_at is None
    assert recs[3].code == "B" and recs[3].rsi == 20.0
    assert recs[6].price is None
    assert {r.line_id: r.reason for r in quarantined_lines(df).collect()} == {4: "missing_date", 5: "malformed", 7: "missing_date", 8: "malformed"}
