"""sectorscope: daily market-signal analytics on Spark.

From landed daily price bars it computes per-instrument technical indicators
(moving-average deviations, RSI, Bollinger %B, volume ratio, daily change),
builds a deduplicated daily snapshot, labels instruments overheated,
undervalued or normal, rebases prices to a common index and ranks the
strongest overheated instruments.  Every step is a DataFrame -> DataFrame
function built on Spark's own operators, so the work partitions by
instrument and scales with the number of series.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
