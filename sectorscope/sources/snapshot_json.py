"""Snapshot records as JSON: the archive of past lines, and the daily snapshot files.

The daily snapshot is exchanged as one JSON object per line with Japanese
keys.  Inside the library the columns carry English names; the mapping below
is applied only when reading or writing JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.functions.numeric import nan_to_null

# Snapshot record keys as the snapshot writer emits them, paired with our column names.
SNAPSHOT_KEYS = (
    ("コード", "code"),
    ("セクター名", "sector"),
    ("日付", "trade_date"),
    ("現在値", "price"),
    ("前日比(%)", "change_pct"),
    ("短期(5日乖離)", "dev_5"),
    ("中期(25日乖離)", "dev_25"),
    ("長期(75日乖離)", "dev_75"),
    ("RSI", "rsi"),
    ("BB%B(過熱)", "pct_b"),
    ("出来高倍率", "volume_ratio"),
    ("更新日時", "updated_at"),
)

# Text formats of the date and the stamp inside a record.
DATE_FORMAT = "yyyy-MM-dd"
STAMP_FORMAT = "yyyy-MM-dd HH:mm"

NUMERIC_FIELDS = ("price", "change_pct", "dev_5", "dev_25", "dev_75", "rsi", "pct_b", "volume_ratio")
SNAPSHOT_COLUMNS = tuple(name for _, name in SNAPSHOT_KEYS)
JP = {name: key for key, name in SNAPSHOT_KEYS}

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *[T.StructField(n, T.DoubleType()) for n in NUMERIC_FIELDS],
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

_CORRUPT = "_corrupt_record"
# Every key is first taken as raw text, so a number written as a string, a bare
# NaN and a non-numeric value can be told apart before typing.
_RAW_SCHEMA = T.StructType(
    [T.StructField(key, T.StringType()) for key, _ in SNAPSHOT_KEYS] + [T.StructField(_CORRUPT, T.StringType())]
)
# How a bare non-finite JSON number reaches us when read as text.
_NON_FINITE_TOKENS = ('"NaN"', '"Infinity"', '"+Infinity"', '"-Infinity"', "NaN")

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

MALFORMED = "malformed"
MISSING_DATE = "missing_date"
BAD_VALUE = "bad_value"


def read_snapshot_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Archive of snapshot lines: line_id, run_id, body (JSON text), landed_at."""
    return spark.read.schema(LINE_SCHEMA).format(fmt).load(path)


def _number(text: Column) -> tuple[Column, Column]:
    """(value, is_bad) for a numeric field given as raw JSON text."""
    unquoted = F.regexp_replace(text, r'^"(.*)"$', "$1")
    # The cast alone would also take "12d" and "Infinity".
    value = F.when(unquoted.rlike(_NUMBER), unquoted.try_cast("double"))
    bad = text.isNotNull() & value.isNull() & ~text.isin(*_NON_FINITE_TOKENS)
    return value, bad


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Type every archive line and give each failing line one reason.

    Output: line_id, run_id, the twelve snapshot columns and ``problem``:
    ``malformed`` (not one JSON object), ``missing_date`` (no 日付 or a null
    one), ``bad_value`` (a date or stamp in the wrong format, or a numeric
    field holding text that is not a number) or NULL for a clean line.
    Keys written with ``\\u`` escapes are the same keys.
    """
    # Read as the one element of an array, so that text after the object or a second object fails the line.
    options = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    found = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(_RAW_SCHEMA), options)
    # Exploding a one-element array keeps Spark from repeating the parse in
    # every expression and filter that uses a field of the record.
    raw = lines.select("line_id", "run_id", found.alias("found")).select(
        "line_id", "run_id", F.explode(F.array(F.when(F.size("found") == 1, F.get("found", F.lit(0))))).alias("j")
    )
    field = {name: F.col("j").getField(key) for key, name in SNAPSHOT_KEYS}

    cols = [
        F.col("line_id"),
        F.col("run_id"),
        field["code"].alias("code"),
        field["sector"].alias("sector"),
        F.try_to_date(field["trade_date"], DATE_FORMAT).alias("trade_date"),
    ]
    bad_flags = [field["trade_date"].isNotNull() & F.try_to_date(field["trade_date"], DATE_FORMAT).isNull()]
    for name in NUMERIC_FIELDS:
        value, bad = _number(field[name])
        cols.append(value.alias(name))
        bad_flags.append(bad)
    stamp = field["updated_at"]
    stamp_ok = F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)).isNotNull()
    cols.append(
        F.when(stamp_ok, F.to_timestamp_ntz(stamp, F.lit(STAMP_FORMAT))).otherwise(F.lit(None).cast("timestamp_ntz")).alias("updated_at")
    )
    bad_flags.append(stamp.isNotNull() & ~stamp_ok)

    any_bad = bad_flags[0]
    for flag in bad_flags[1:]:
        any_bad = any_bad | flag
    problem = (
        F.when(F.col("j").isNull() | F.col("j").getField(_CORRUPT).isNotNull(), F.lit(MALFORMED))
        .when(field["trade_date"].isNull(), F.lit(MISSING_DATE))
        .when(any_bad, F.lit(BAD_VALUE))
    )
    return raw.select(*cols, problem.alias("problem"))


def snapshot_records(lines: DataFrame) -> DataFrame:
    """Archive lines that are JSON objects with a 日付, typed, one row per line (no dedup)."""
    parsed = parse_snapshot_lines(lines)
    return parsed.filter(F.col("problem").isNull() | (F.col("problem") == BAD_VALUE)).drop("problem")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become records: line_id, run_id, reason."""
    parsed = parse_snapshot_lines(lines)
    return parsed.filter(F.col("problem").isin(MALFORMED, MISSING_DATE)).select(
        "line_id", "run_id", F.col("problem").alias("reason")
    )


def to_snapshot_json_columns(snapshot: DataFrame) -> DataFrame:
    """Rename snapshot columns to their Japanese keys, with dates and stamps as text."""
    out = []
    for key, name in SNAPSHOT_KEYS:
        if name == "trade_date":
            out.append(F.date_format(name, DATE_FORMAT).alias(key))
        elif name == "updated_at":
            out.append(F.date_format(name, STAMP_FORMAT).alias(key))
        else:
            out.append(F.col(name).alias(key))
    return snapshot.select(*out)


def write_snapshot_json(snapshot: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with the snapshot as UTF-8 JSON Lines with Japanese keys.

    An empty snapshot still writes the folder (with no records), so readers
    see an empty day rather than a missing one.
    """
    to_snapshot_json_columns(snapshot).write.mode("overwrite").option("encoding", "UTF-8").json(path)


_JSON_READ_SCHEMA = T.StructType(
    [
        T.StructField(JP["code"], T.StringType()),
        T.StructField(JP["sector"], T.StringType()),
        T.StructField(JP["trade_date"], T.StringType()),
        *[T.StructField(JP[n], T.DoubleType()) for n in NUMERIC_FIELDS],
        T.StructField(JP["updated_at"], T.StringType()),
    ]
)


def read_snapshot_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a snapshot folder written by :func:`write_snapshot_json`.

    A missing path or a malformed line fails the read.  ``multiline=True``
    reads one JSON array per file instead of JSON Lines.  Rows without a date
    are dropped, so a file without dates gives an empty result.
    """
    raw = (
        spark.read.schema(_JSON_READ_SCHEMA)
        .option("mode", "FAILFAST")
        .option("multiLine", str(bool(multiline)).lower())
        .option("encoding", "UTF-8")
        .json(path)
    )
    cols = [
        F.col(JP["code"]).alias("code"),
        F.col(JP["sector"]).alias("sector"),
        F.to_date(F.col(JP["trade_date"]), DATE_FORMAT).alias("trade_date"),
        *[nan_to_null(F.col(JP[n])).alias(n) for n in NUMERIC_FIELDS],
        F.to_timestamp_ntz(F.col(JP["updated_at"]), F.lit(STAMP_FORMAT)).alias("updated_at"),
    ]
    return raw.select(*cols).filter(F.col("trade_date").isNotNull())
