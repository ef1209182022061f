"""Builders of small, hand-made inputs for the tests."""

from __future__ import annotations

import datetime as dt

from sectorscope.sources.bars import BAR_SCHEMA
from sectorscope.sources.reference import INSTRUMENT_SCHEMA, SECTOR_SCHEMA

START = dt.date(2001, 1, 1)


def weekdays(n: int, start: dt.date = START) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def series_rows(ticker: str, closes: list, volumes: list | None = None, start: dt.date = START) -> list[tuple]:
    """One landed row per day: OHLC all equal to the close, volume 1000 unless given."""
    days = weekdays(len(closes), start)
    vols = volumes if volumes is not None else [1000] * len(closes)
    rows = []
    for d, c, v in zip(days, closes, vols):
        fetched = dt.datetime(d.year, d.month, d.day, 6, 40, tzinfo=dt.timezone.utc)
        rows.append((ticker, d, c, c, c, c, v, 0.0, 0.0, fetched))
    return rows


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def instruments_df(spark, codes: list[str], sector: str = "S01"):
    rows = [
        (c, f"{c}.T", f"name {c}", sector, "etf", dt.date(2000, 1, 1), None, 1, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
        for c in codes
    ]
    return spark.createDataFrame(rows, INSTRUMENT_SCHEMA)


def sectors_df(spark):
    return spark.createDataFrame([("S01", "食品", "Food", None), ("S02", "機械", "Machinery", None)], SECTOR_SCHEMA)
