"""Positions along a total order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.session import checkpoint_root


def global_position(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... along ``order`` (which must be a total order).

    A window with no partition would pull every row into one task.  Instead
    the rows are range-partitioned on the order and sorted inside each
    partition; each row's index inside its partition plus the row count of
    all earlier partitions gives its position.  The per-partition counts are
    one row per partition, so only they are broadcast.  The ranged rows are
    checkpointed to the shared checkpoint folder so that partition ids stay
    fixed if a task is retried on another executor.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
