"""Stages of the corpus pipeline on small made-up rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_dedup import prose
from tokenizers import Tokenizer


def test_unlabelled_documents_with_a_letter_stay(spark, documents):
    docs = documents([(1, "some words"), (2, "12 34"), (3, None), (4, "é")]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_one_row_of_each_group_stays(spark, documents):
    rng = random.Random(6)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (None, c), (2, d)]  # ids and texts repeat
    kept = corpus_pipeline.one_of_each_group(spark, documents(rows), "")
    assert kept.columns == ["doc_id", "text", "length"]
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, a), (None, b), (3, c), (2, d)} and kept.count() == 4


def test_whole_pipeline_keeps_each_text_once_and_gives_its_tokens(spark, scratch, tokenizers_dir):
    rng = random.Random(7)
    english = "the and that have with this from they will would there their what about which when make like time just know".split()
    french = "les des que une dans pour qui sur pas plus avec tout faire son mettre autre bien aussi comme nous".split()
    text = lambda words, n: " ".join(rng.choice(words) + rng.choice("aeiou") * (rng.random() < 0.3) for _ in range(n))
    rows = [(i, text(w, 120), lang, 0.5, "x") for i, (w, lang) in enumerate([(english, "en"), (french, "fr")] * 40)]
    line, passage = text(english, 15), text(french, 60)
    rows += [(100 + i, f"{text(english, 90)}\n{line}", "en", None, None) for i in range(6)]
    rows += [(200 + i, f"{text(french, 90)}\n{passage}\n{text(french, 30)}", "fr", None, None) for i in range(3)]
    rows += [(300, rows[4][1], "en", 0.5, "x"), (301, None, None, None, None), (302, "12 34 !", "en", None, None), (303, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, row string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    kept = {r["doc_id"]: (r["score"], r["row"]) for r in corpus_pipeline.known_language(spark, docs, scratch).collect()}
    assert kept == {r[0]: r[3:] for r in rows if r[0] < 301}

    left = {r[0]: r[1] for r in rows if r[0] < 300}
    left |= {i: left[i].split("\n")[0] for i in range(100, 105)}
    left |= {i: left[i].replace(passage + "\n", "") for i in (201, 202)}
    library, tokens = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json")), {}
    for r in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        tokens.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert tokens == {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in left.items()}
