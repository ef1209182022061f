"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm import language, line_dedup, packing, passage_dedup, simhash
from sectorscope.llm.queries import CAPACITY, MAX_BITS, SHINGLE_WORDS
from sectorscope.llm.staging import staged
from sectorscope.session import table_path


#: The likeliest language of a kept document is likelier than all others together.
MIN_SCORE = 0.5


def _with_row(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): ``row`` holds all columns, so that an operator's own columns cannot replace them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are clearly in one of the languages learned from the labelled ones.

    Null and empty texts, those without a letter and those that fit several
    languages alike go.  Repeated rows share one decision.  If no document is
    labelled there is nothing to learn from, and all that have a letter stay.
    """
    net = language.train(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_with_row(docs), net)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_SCORE)).select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that five or more documents share, but for the document of largest id.

    Rows that repeat an id count as one document and all keep their lines
    there.  Null and empty texts stay as they are; no row is dropped.
    """
    left = line_dedup.drop_shared_lines(_with_row(docs))
    return left.select(*["text" if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that of the smallest id."""
    return simhash.first_of_each_group(docs, SHINGLE_WORDS, MAX_BITS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but the first occurrence of passages that repeat across documents.

    The first is that of the smallest id, and there the first in the text; a
    null id sorts first.  Null and empty texts stay as they are, and no row is
    dropped, even if nothing is left of its text.
    """
    return passage_dedup.drop_repeated_passages(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of fixed length, one row for each piece with its token ids.

    Null and empty texts give an end mark alone; repeated rows are packed as often as they occur.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), CAPACITY, with_ids=True)


STAGES = [
    ("language", known_language),
    ("line dedup", without_shared_lines),
    ("near-duplicates", one_of_each_group),
    ("passage dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is a written table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
