"""Report stage: dedup the snapshot archive, label signals, rebase and rank.

Every series is keyed by ``code``; sector names are display values only,
since several codes share one name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.functions.numeric import round_half_even
from sectorscope.functions.signals import change_direction, is_overheated, signal_status
from sectorscope.functions.text import fixed_decimals

AXIS_DATES = 300
TOP_K = 3
LABEL_FORMAT = "yyyy/MM/dd"


def dedup_latest(records: DataFrame, keys: tuple[str, ...] = ("code", "trade_date")) -> DataFrame:
    """One record per (code, trade_date): the newest stamp wins, ties go to the greater line_id.

    A NULL stamp ranks above every stamp.  The winner is a ``max`` over a
    struct led by (stamp is NULL, stamp, line_id), so partial aggregation
    shrinks a heavily restated code before the shuffle.  Idempotent: applying
    it to its own output changes nothing.
    """
    others = [c for c in records.columns if c not in keys and c not in ("updated_at", "line_id")]
    win = F.max(F.struct(F.col("updated_at").isNull().alias("_ns"), "updated_at", "line_id", *others)).alias("_w")
    return records.groupBy(*keys).agg(win).select(*keys, *[F.col(f"_w.{c}") for c in ("updated_at", "line_id", *others)])


def latest_per_series(dedup: DataFrame, key: str = "code") -> DataFrame:
    """The newest record of each code, however stale."""
    others = [c for c in dedup.columns if c not in (key, "trade_date")]
    return dedup.groupBy(key).agg(F.max(F.struct("trade_date", *others)).alias("_l")).select(
        key, "_l.trade_date", *[F.col(f"_l.{c}") for c in others]
    )


def classify_signals(df: DataFrame) -> DataFrame:
    """Add ``status`` from the stored (already rounded) RSI and %B."""
    return df.withColumn("status", signal_status("rsi", "pct_b"))


def with_direction(df: DataFrame) -> DataFrame:
    return df.withColumn("direction", change_direction("change_pct"))


def report_date(records: DataFrame):
    """Greatest trade_date over the records (a scalar, or None when there are none)."""
    row = records.agg(F.max("trade_date").alias("d")).first()
    return row["d"] if row else None


def signal_panel(dedup: DataFrame) -> DataFrame:
    """One row per code: its newest record with status, direction and the report date."""
    latest = latest_per_series(dedup)
    rdate = report_date(latest)
    return with_direction(classify_signals(latest)).withColumn("report_date", F.lit(rdate).cast("date"))


def axis_dates(dedup: DataFrame, n: int = AXIS_DATES) -> list[dt.date]:
    """The chart axis: the ``n`` most recent distinct trade dates over all codes, oldest first.

    At most ``n`` dates reach the driver; the distinct step is a map-side
    combined aggregate.
    """
    rows = (
        dedup.filter(F.col("trade_date").isNotNull())
        .select("trade_date")
        .distinct()
        .orderBy(F.col("trade_date").desc())
        .limit(n)
        .collect()
    )
    return sorted(r["trade_date"] for r in rows)


def recent_dates(dedup: DataFrame, n: int = AXIS_DATES) -> DataFrame:
    """Axis as a table: trade_date and axis_pos (1 = oldest kept date)."""
    top = dedup.filter(F.col("trade_date").isNotNull()).select("trade_date").distinct().orderBy(
        F.col("trade_date").desc()
    ).limit(n)
    return top.withColumn("axis_pos", F.row_number().over(Window.orderBy("trade_date")).cast("bigint"))


def _date_array(dates: list[dt.date]):
    return F.array(*[F.lit(d) for d in dates]).cast(T.ArrayType(T.DateType()))


def align_calendar(dedup: DataFrame, axis: list[dt.date]) -> DataFrame:
    """Every code that has any record, on every axis date, with its price there or NULL.

    The axis is a bounded literal (at most ``n`` dates), so each code expands
    into exactly ``len(axis)`` rows without a join against the axis.
    """
    spark = dedup.sparkSession
    if not axis:
        schema = "code string, trade_date date, price double"
        return spark.createDataFrame([], schema)
    codes = dedup.select("code").distinct()
    grid = codes.select("code", F.explode(_date_array(axis)).alias("trade_date"))
    prices = dedup.filter(F.col("trade_date") >= F.lit(axis[0])).select("code", "trade_date", "price")
    return grid.join(prices, ["code", "trade_date"], "left")


def rebase_index(aligned: DataFrame, base_date: dt.date) -> DataFrame:
    """index_val = r(price / base * 100, 2), base = the code's price on the shared first axis date.

    A NULL or zero base nulls the whole series; the base is never a later
    first price of the code.
    """
    per_code = Window.partitionBy("code")
    base = F.max(F.when(F.col("trade_date") == F.lit(base_date), F.col("price"))).over(per_code)
    idx = F.when(base.isNull() | (base == 0), F.lit(None).cast("double")).otherwise(
        round_half_even(F.try_divide(F.col("price"), base) * F.lit(100.0), 2)
    )
    return aligned.withColumn("index_val", idx)


def forward_fill(df: DataFrame, col: str = "index_val", out: str = "index_filled") -> DataFrame:
    """Carry the last non-null value forward along the axis, without limit; never backwards."""
    w = Window.partitionBy("code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(col, ignorenulls=True).over(w))


def performance_index(dedup: DataFrame, n: int = AXIS_DATES, axis: list[dt.date] | None = None) -> DataFrame:
    """Deduped archive to gap-filled base-100 series: code, sector, trade_date, price, index_val, index_filled.

    ``sector`` is the name on the code's latest record.
    """
    axis = axis if axis is not None else axis_dates(dedup, n)
    spark = dedup.sparkSession
    if not axis:
        return spark.createDataFrame(
            [], "code string, sector string, trade_date date, price double, index_val double, index_filled double"
        )
    codes = latest_per_series(dedup).select("code", "sector")
    grid = codes.select("code", "sector", F.explode(_date_array(axis)).alias("trade_date"))
    prices = dedup.filter(F.col("trade_date") >= F.lit(axis[0])).select("code", "trade_date", "price")
    aligned = grid.join(prices, ["code", "trade_date"], "left")
    return forward_fill(rebase_index(aligned, axis[0]))


def current_index(perf: DataFrame, last_date: dt.date | None) -> DataFrame:
    """Each code's unfilled index on the last axis date: code, index_val."""
    if last_date is None:
        return perf.select("code", "index_val").limit(0)
    return perf.filter(F.col("trade_date") == F.lit(last_date)).select("code", "index_val")


def overheated_top_k(latest: DataFrame, current: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` strongest overheated codes by current index: rank, code, sector, index_val, index_text, rsi.

    Descending index with NULLs last, then code.  Spark plans the order with
    a limit as a per-task top-k followed by a merge of at most ``k`` rows per task.
    """
    cands = latest.filter(is_overheated("rsi", "pct_b")).select("code", "sector", "rsi").join(current, "code", "left")
    top = cands.orderBy(F.col("index_val").desc_nulls_last(), F.col("code").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("index_val").desc_nulls_last(), F.col("code").asc())).cast("bigint"),
    )
    return ranked.select(
        "rank",
        "code",
        "sector",
        "index_val",
        fixed_decimals(round_half_even("index_val", 1), 1).alias("index_text"),
        "rsi",
    )


def sector_index(perf: DataFrame) -> DataFrame:
    """The mean base-100 index of each sector's codes: sector, trade_date, index_val, index_filled.

    Every code weighs alike, with its gap-filled index, so a missing day causes
    no jump.  ``index_val`` is NULL on days when no code has a record.  Codes
    without a sector name are left out.
    """
    mean = F.avg("index_filled")
    return perf.filter(F.col("sector").isNotNull()).groupBy("sector", "trade_date").agg(
        F.when(F.count("index_val") > 0, mean).alias("index_val"), mean.alias("index_filled")
    )


def sector_overheated_top_k(latest: DataFrame, sectors: DataFrame, last_date: dt.date | None, k: int = TOP_K) -> DataFrame:
    """The ``k`` strongest overheated sectors: rank, sector, index_val, rsi, pct_b.

    A sector's RSI and %B are the means of its codes' latest records;
    ``sectors`` is the table that ``sector_index`` returns.
    """
    means = latest.filter(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.round(F.avg("rsi"), 6).alias("rsi"), F.round(F.avg("pct_b"), 6).alias("pct_b")
    )
    current = sectors.filter(F.col("trade_date") == F.lit(last_date).cast("date")).select("sector", "index_val")
    order = (F.col("index_val").desc_nulls_last(), F.col("sector").asc())
    top = means.filter(is_overheated("rsi", "pct_b")).join(current, "sector", "left").orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(rank.alias("rank"), "sector", "index_val", "rsi", "pct_b")


def chart_series(perf: DataFrame, axis: list[dt.date]) -> DataFrame:
    """Per code: the axis labels (yyyy/MM/dd) and the filled index as date-ordered arrays.

    ``collect_list`` of (date, value) structs keeps NULL values, and each
    list holds at most one entry per axis date.
    """
    labels = F.array(*[F.lit(d.strftime("%Y/%m/%d")) for d in axis]) if axis else F.array().cast("array<string>")
    data = F.transform(
        F.array_sort(F.collect_list(F.struct("trade_date", "index_filled"))), lambda s: s.getField("index_filled")
    )
    return perf.groupBy("code", "sector").agg(data.alias("data")).select(
        "code", "sector", labels.alias("labels"), F.col("data").cast("array<double>").alias("data")
    )


def chart_json(chart: DataFrame) -> DataFrame:
    """Per code, the chart series as JSON text: {label, labels, data}, NULL elements kept."""
    payload = F.to_json(F.struct(F.col("sector").alias("label"), F.col("labels"), F.col("data")))
    return chart.select("code", payload.alias("payload"))


def pivot_prices(dedup: DataFrame, axis: list[dt.date]) -> DataFrame:
    """Date x sector-name matrix of prices on the axis.

    Several codes can share one sector name; such a cell holds the mean of
    their prices that day.  The column set is the distinct sector names, a
    small dimension, gathered before the pivot so Spark does not guess it.
    """
    on_axis = dedup.filter(F.col("trade_date").isin(*axis)) if axis else dedup.limit(0)
    names = sorted(r["sector"] for r in on_axis.select("sector").distinct().collect() if r["sector"] is not None)
    return on_axis.groupBy("trade_date").pivot("sector", names).agg(F.avg("price")).orderBy("trade_date")


DIFF_FIELDS = ("price", "change_pct", "dev_5", "dev_25", "dev_75", "rsi", "pct_b", "volume_ratio")


def snapshot_diff(records: DataFrame, latest_run: int | None = None) -> DataFrame:
    """What the latest run changed in the deduplicated snapshot: added or changed records.

    Old is the dedup of lines from runs before the latest run (by default the
    greatest run_id of the records), new the dedup of all lines.  Only keys with a line in the latest run can differ, so both
    dedups are restricted to those keys (a semi join) before they run.
    Values compare NULL-safely; stamps and line ids alone do not count.
    """
    spark = records.sparkSession
    latest = latest_run if latest_run is not None else records.agg(F.max("run_id")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "code string, trade_date date, change string")
    keys = records.filter(F.col("run_id") == F.lit(latest)).select("code", "trade_date").distinct()
    touched = records.join(keys, ["code", "trade_date"], "left_semi")
    new = dedup_latest(touched).select("code", "trade_date", *DIFF_FIELDS)
    old = dedup_latest(touched.filter(F.col("run_id") < F.lit(latest))).select("code", "trade_date", *DIFF_FIELDS)
    same = None
    for c in DIFF_FIELDS:
        term = F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
        same = term if same is None else (same & term)
    # Old records come from a part of the lines, so each of their keys is among the new ones.
    change = F.when(F.col("_in_old").isNull(), F.lit("added")).when(~same, F.lit("changed"))
    marked = new.alias("n").join(old.withColumn("_in_old", F.lit(True)).alias("o"), ["code", "trade_date"], "left")
    return marked.select("code", "trade_date", change.alias("change")).filter(F.col("change").isNotNull())
