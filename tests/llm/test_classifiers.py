"""Language, quality and licence operators: held-out accuracy and small made-up cases."""

import os

from pyspark.sql import functions as F

from sectorscope.llm import language, license_scan, quality, queries


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = queries.document_language(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 150 and right > 0.95


def test_texts_without_letters_have_no_language(documents):
    texts = [None, "", "123 !?", "der und die nicht " * 9, "the and of with " * 9, "the and of with " * 9, "the of and " * 40_000]
    labelled = documents([*enumerate(texts)]).withColumn("lang", F.when(F.col("doc_id") == 3, "de").otherwise("en"))
    got = {r["doc_id"]: r for r in language.identify(labelled, language.train(labelled)).collect()}
    assert [got[i]["lang_pred"] for i in range(7)] == ["und", "und", "und", "de", "en", "en", "en"]
    assert all(0 <= r["score"] <= 1 and r["length"] == "x" for r in got.values())
    assert language.train(labelled.where("false")) is None
    assert {r["lang_pred"] for r in language.identify(labelled, None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = queries.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = found.where("quality IS NOT NULL").select("quality", "score", "predicted").collect()
    assert len(rows) > 100 and sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.93


def test_quality_without_labels_or_text(documents):
    stats = quality.document_statistics(documents([(1, None), (2, ""), (None, "x")]))
    assert all(len(r["stats"]) == len(quality.STATISTICS) for r in stats.collect())
    empty = stats.selectExpr("stats", "CAST(NULL AS INT) AS label", "false AS calibrate")
    assert quality.train(empty) is None
    assert {r["score"] for r in quality.score(stats, None).collect()} == {0.5}


def test_calibration_never_falls():
    import numpy as np

    assert quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.ones(4)).tolist() == [0.1, 0.4, 0.4, 0.9]


def test_licence_notices(documents):
    got = license_scan.license_notices(documents([
        (1, "Some words here.\nReleased under the MIT License."),
        (2, "Licensed under the Apache License, Version 2.0. Then more text follows here."),
        (3, "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."),
        (4, "This work is licensed under the GNU General Public License, version 3!"),
        (5, "The driving licence was under the table. A license is not here."), (6, None), (7, ""), (8, "word " * 30_000),
        (9, "LICENSED UNDER CC BY-NC 4.0"), (9, "LICENSED UNDER CC BY-NC 4.0"),
    ])).collect()
    assert sorted((r["doc_id"], r["license"], r["dice"]) for r in got) == [
        (1, "MIT", 1.0), (2, "Apache-2.0", 1.0), (3, "GPL-3.0", 1.0), (4, "GPL-3.0", 1.0), (9, "CC-BY-NC-4.0", 1.0), (9, "CC-BY-NC-4.0", 1.0),
    ]


def test_close_relatives_of_a_licence_get_their_own_name(documents):
    header = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    notices = [
        ("AGPL-3.0", header.format("program", ":", "Affero General", ",", "3")), ("GPL-2.0", header.format("program", ";", "General", ";", "2")),
        ("GPL-3.0", header.format("program", ":", "General", ",", "3")), ("LGPL-2.1", header.format("library", ";", "Lesser General", ";", "2.1")),
        ("LGPL-3.0", header.format("library", ":", "Lesser General", ",", "3")),
        ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
        ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ]
    got = license_scan.license_notices(documents([(i, text) for i, (_, text) in enumerate(notices)])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_pruning_loses_no_match(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    import re

    templates = [(n, set(license_scan.template_bigrams(t))) for n, t in license_scan.TEMPLATES]
    want = 0
    for (text,) in docs.select("text").collect():
        for line in re.split(r"\n|(?<=[.!?:])[ \t]+(?=[A-ZÀ-Þ])", text or ""):
            words = re.sub(r"[\W_]+", " ", line.lower()).split()
            own = {f"{a} {b}" for a, b in zip(words, words[1:])}
            want += any(2 * len(own & t) >= 0.8 * (len(own) + len(t)) for _, t in templates)
    assert license_scan.license_notices(docs).count() == want > 0


def test_notices_inside_longer_sentences(documents):
    notices = [
        ("MIT", "This project is licensed under the MIT License."),
        ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details"),
        ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:'),
        ("Apache-2.0", "This software is released under the Apache License 2.0."),
        ("MIT", "// SPDX-License-Identifier: MIT"), ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-only"), ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1"),
        (None, "SPDX-License-Identifier: Zlib"), (None, "The school is under the license of the city."),
    ]
    got = {r["doc_id"]: r["license"] for r in license_scan.license_notices(documents([(i, t) for i, (_, t) in enumerate(notices)])).collect()}
    assert got == {i: name for i, (name, _) in enumerate(notices) if name}


def test_licence_matches_equal_brute_force(documents):
    import random
    import re

    def best(text):
        """Every template against every stretch of the sentence, without pruning."""
        pairs, found = license_scan.template_bigrams(text), []
        for name, template in license_scan.TEMPLATES:
            own = license_scan.template_bigrams(template)
            parts = [pairs, *[pairs[i : i + len(own)] for i in range(max(1, len(pairs) - len(own) + 1))]]
            found.append((max(2 * len(set(p) & set(own)) / (len(set(p)) + len(set(own))) for p in parts), len(own), name))
        return max(found)

    rng, sentences = random.Random(3), []
    for _ in range(250):  # made-up notices: templates with words added, dropped and exchanged
        words = re.findall(r"[\w.]+", rng.choice(license_scan.TEMPLATES)[1].lower())
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choice([[], ["software"], ["the", "mit"], ["work"]])
            words = words or ["the"]
        sentences.append(" ".join(["we"] * rng.randrange(3) + words + ["here"] * rng.randrange(9)))
    got = {r["doc_id"]: (round(r["dice"], 9), r["license"]) for r in license_scan.license_notices(documents([*enumerate(sentences)])).collect()}
    want = {i: (round(b[0], 9), b[2]) for i, b in enumerate(map(best, sentences)) if b[0] >= 0.8}
    assert got == want and 100 < len(want) < 250
