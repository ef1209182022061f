"""The operators applied to the tables of a data folder, each as a function of (spark, folder).

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm import ann_search, bpe, embedding_dedup, language, license_scan, line_dedup, packing, passage_dedup, quality, simhash, warc, whitening
from sectorscope.llm.staging import staged
from sectorscope.session import run_folder, table_path

SHINGLE_WORDS, MAX_BITS = 4, 4
CAPACITY = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed share of documents, by the CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the text decoded from them."""
    vocabulary = _tokenizer("byte_bpe_50k.json")
    tokens = bpe.decode(bpe.encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labelled ones."""
    held_out = _fold("doc_id", 3) == 1
    stats = staged(quality.document_statistics(_table(spark, folder, "documents")), "document-statistics")
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    known = stats.join(labels, "doc_id").select("stats", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("calibrate"))
    scored = quality.score(stats, quality.train(staged(known, "quality-training")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.license_notices(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every 20th one, by inner product."""
    return ann_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors of equal label with cosine 0.93 or more."""
    found = embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across documents, with the occurrence that stays."""
    return passage_dedup.repeated_passages(_table(spark, folder, "documents")).drop("text_hash")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by few differing bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), CAPACITY)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    found = language.identify(docs.select("doc_id", "text"), language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long lines that five or more documents share."""
    kept = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the web archive that was written from the table gives it back."""
    path = run_folder(spark, "web-archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    found = warc.read_archive(spark, path)
    digest = F.coalesce(F.sha1("payload"), F.col("payload_digest"))
    return found.select(F.col("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whitened(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
