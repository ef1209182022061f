"""Landed bars as a table bucketed by ticker, on which every series job runs without a shuffle.

All rows of a ticker lie in one bucket.  Picking the current version of a bar
groups by ticker and day, and the indicators look along one ticker, so both
find their rows in place.  The shuffle is paid once, when rows are stored,
instead of by every job that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorscope.operators.bars import BAR_KEY, current_bars, latest_versions

#: Buckets of a new table.  A bucket is one task's share of a job, so that a
#: table of 100 GB has some 200 MB in each.
BUCKETS = 512
#: Landed rows for each bucket of a table that is sized by its rows.
BUCKET_ROWS = 500_000


def buckets_for(raw: DataFrame, at_least: int = 1) -> int:
    """Buckets for a table of the rows of ``raw``: their number grows with the rows, so that a bucket does not."""
    return max(at_least, -(-raw.count() // BUCKET_ROWS))


def append_bars(raw: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Add landed rows to ``table``, whose files lie under ``path``; the first call makes it.

    Of several versions of a bar in ``raw`` only the newest is stored.  Versions
    stored by earlier calls stay, and readers take the newest, so storing the
    same rows again after a failure changes no result.  Later calls have to name
    the same path and number of buckets.  An empty table adds nothing.
    """
    # The shuffle deals rows as the buckets do: each task writes one file.
    rows = latest_versions(raw).repartition(buckets, "ticker")
    rows.write.mode("append").option("path", path).bucketBy(buckets, "ticker").sortBy(*BAR_KEY).saveAsTable(table)


def stored_bars(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every stored bar, with bad values as NULL."""
    return current_bars(spark.table(table))
