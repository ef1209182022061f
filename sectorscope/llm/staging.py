"""Written intermediate tables, so that lost executors never force a long recomputation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.session import run_folder

#: The code points that end and pad words in the text operators: space and the controls 9 to 13.
ASCII_SPACE = " \t\n\x0b\x0c\r"
#: Most words of 64 bits in the table that sorts out rows before a join.
MOST_WORDS = 1 << 20


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read files that every executor can
    reach, with sizes that the optimizer knows.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_matches(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` without most of those whose ``name`` is not in ``keys``; a join with ``keys`` then has few rows to shuffle.

    A broadcast table holds one bit for each remainder of a hash, about 16 bits
    a key and never more than ``MOST_WORDS`` words of 64.  With more keys it
    only keeps more rows that match nothing.  ``keys`` is best a written table.
    """
    words = min(keys.count() // 4 + 1, MOST_WORDS)
    place = F.pmod(F.xxhash64(name), F.lit(64 * words))
    marks = keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")).alias("_bits")
    )
    placed = rows.withColumn("_place", place)
    met = placed.join(F.broadcast(marks), F.shiftright("_place", 6) == F.col("_word"))
    return met.where(F.getbit("_bits", F.col("_place") % 64) == 1).select(*rows.columns)


def wide_hash(prefix: str, *cols: Column) -> list[Column]:
    """128 bits of hash as two bigint columns, ``<prefix>1`` and ``<prefix>2``."""
    return [F.xxhash64(*cols).alias(f"{prefix}1"), F.xxhash64(F.lit(prefix), *cols).alias(f"{prefix}2")]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def sorted_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key, from frames that arrive sorted by ``keys``; a group may span frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        where = frame[keys].to_numpy()
        starts = np.append(0, np.flatnonzero((where[1:] != where[:-1]).any(axis=1)) + 1)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield frame.iloc[a:b]
        rest = frame.iloc[starts[-1] :]
    if rest is not None and len(rest):
        yield rest


def tiled(rows: DataFrame, sizes: DataFrame, keys: list[str], tile: int, spread: Column) -> DataFrame:
    """Deal the rows of large keys over the cells of a square of tiles, for comparing all with all.

    ``sizes`` has the keys that matter and their row counts ``n``.  A key with
    up to ``tile`` rows is one cell (0, 0).  In a larger one each row goes to
    the cells of its own tile's row and column, so that every two rows meet in
    one cell ``(i, j)``, i <= j.  ``side`` is 0 for rows of tile i, 1 for rows
    of tile j, and 2 where i = j.
    """
    counted = rows.join(sizes.select(*keys, F.ceil(F.col("n") / tile).cast("int").alias("_tiles")), keys)
    own = counted.withColumn("_own", F.pmod(F.xxhash64(spread), F.col("_tiles")).cast("int"))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("_tiles") - 1),
        lambda t: F.struct(
            F.least(t, F.col("_own")).alias("i"), F.greatest(t, F.col("_own")).alias("j"),
            F.when(t == F.col("_own"), 2).when(t > F.col("_own"), 0).otherwise(1).alias("side"),
        ),
    )
    return own.select(*rows.columns, F.inline(cells))


def finite_vector(vector: Column) -> Column:
    """True for arrays without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))
