"""Removal of lines that many documents share, with built-in functions only.

Hashes of long lines are partitioned by range with a secondary sort by
document and position, so that a line which a third of all documents hold is
spread over many tasks.  Each task streams through its sorted rows, keeps one
entry per line and document, and counts documents per line before anything is
shuffled again.  The verdicts return to the documents as sparse bitmaps of the
lines to drop: a word of 64 lines is stored only if it has a dropped line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.staging import ASCII_SPACE, ascii_lower, staged, wide_hash


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """(doc_id, t1, t2, words): for documents that lose lines, which ones.

    ``t1`` and ``t2`` hash the text, so that rows which share a document id
    keep their own bitmap.  ``words`` maps a word index (line position div 64)
    to the bits of its dropped lines.  A line's key is the line without ASCII
    white space at its ends and with A-Z lower-cased.  Keys of at least
    ``min_chars`` code points in at least ``min_documents`` documents keep
    their lines only in the document of largest id.  Equal ids count as one
    document; a null id counts as the smallest.
    """
    lines = docs.select("doc_id", *wide_hash("t", F.col("text")), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    keyed = lines.where(F.char_length("line") >= min_chars).withColumn("key", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE))))
    found = staged(
        keyed.where(F.char_length("key") >= min_chars).select(*wide_hash("h", F.col("key")), "doc_id", "t1", "t2", "pos"),
        "line-hashes",
    )
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = found.repartitionByRange(parts, "h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "pos")
    once = ordered.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
    shared = (
        once.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents).select("h1", "h2", "keeper")
    )
    drops = found.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return line_bitmaps(drops)


def line_bitmaps(lines: DataFrame) -> DataFrame:
    """(doc_id, t1, t2, words) from single lines (doc_id, t1, t2, pos) to drop."""
    words = lines.groupBy("doc_id", "t1", "t2", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(pos % 64 AS INT))")).alias("bits")
    )
    return words.groupBy("doc_id", "t1", "t2").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with the shared lines gone from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and stays as it is.  All other
    columns and repeated rows are kept, except former columns of those two names.
    """
    return without_lines(docs, dropped_lines(docs, min_chars, min_documents))


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``bitmaps`` drops, plus ``n_lines`` (before) and ``n_dropped``."""
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    drops = bitmaps.select(
        F.col("doc_id").alias("_id"), F.col("t1").alias("_t1"), F.col("t2").alias("_t2"), F.col("words").alias("_words")
    )
    t1, t2 = wide_hash("t", F.col("text"))
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("_id")) & (t1 == F.col("_t1")) & (t2 == F.col("_t2")), "left")
    kept = F.filter(
        _lines(F.col("text")),
        lambda line, i: F.coalesce(F.getbit(F.element_at("_words", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0,
    )
    lines = F.size(_lines(F.col("text")))
    return joined.select(
        *[F.when(F.col("_words").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else F.col(c) for c in names],
        lines.cast("long").alias("n_lines"),
        F.when(F.col("_words").isNull(), 0).otherwise(F.aggregate(F.map_values("_words"), F.lit(0), lambda n, w: n + F.bit_count(w))).cast("long").alias("n_dropped"),
    )
