"""Streaming signal panel over arriving snapshot archive lines.

Each micro-batch is parsed; lines that cannot become records go to the
quarantine log as they arrive, and the batch's records are deduplicated and
appended to the dedup log.  Dedup is a ``max`` over a ranking struct, so
deduplicating the union of per-batch results equals deduplicating all lines
at once, in any order and batching.  The panel is derived from that log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.operators.report import dedup_latest, signal_panel
from sectorscope.sources.snapshot_json import MALFORMED, MISSING_DATE, SNAPSHOT_SCHEMA, parse_snapshot_lines
from sectorscope.streaming.batch_log import compact, read_log, run_available, write_batch

RECORD_SCHEMA = T.StructType(
    [*SNAPSHOT_SCHEMA.fields, T.StructField("line_id", T.LongType()), T.StructField("run_id", T.LongType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("run_id", T.LongType()), T.StructField("reason", T.StringType())]
)


def run_snapshot_panel(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Consume a stream of archive lines; return the current panel (without positions)."""
    dedup_log = os.path.join(root, "dedup")
    quarantine_log = os.path.join(root, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_snapshot_lines(batch).persist()
        try:
            bad = F.col("problem").isin(MALFORMED, MISSING_DATE)
            write_batch(
                parsed.filter(bad).select("line_id", "run_id", F.col("problem").alias("reason")), quarantine_log, batch_id
            )
            recs = parsed.filter(~bad | F.col("problem").isNull()).drop("problem")
            write_batch(dedup_latest(recs).select(*RECORD_SCHEMA.fieldNames()), dedup_log, batch_id)
        finally:
            parsed.unpersist()

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(root, "checkpoint"))
    compact(spark, dedup_log, RECORD_SCHEMA, lambda df: dedup_latest(df.drop("batch")))
    dedup = dedup_latest(read_log(spark, dedup_log, RECORD_SCHEMA).drop("batch"))
    return signal_panel(dedup).select(
        "code", "sector", "trade_date", "report_date", "change_pct", "direction", "rsi", "pct_b", "status"
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, os.path.join(root, "quarantine"), QUARANTINE_SCHEMA)
