"""Licence notices in documents, found with built-in functions only.

Sentences are normalised to words and compared with licence templates by the
Dice coefficient of their word-bigram sets.  A notice may stand in a longer
sentence, so a template is compared with the whole sentence and with every
stretch of it that has the template's length.  The coefficient can reach the
threshold only if the sentence holds enough of the template's bigrams, and at
least one of its rarer ones; both bounds prune without loss.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: GNU licences: identifier, kind and version.  They differ in few words, so each needs its own templates.
GNU = (
    ("AGPL-3.0", "Affero General", "3"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
)
#: Creative Commons licences, short and in words.
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-SA", "Attribution-ShareAlike"),
)
#: Licences with names that stand alone, as works mention them.
NAMED = (("Apache-2.0", "Apache License 2.0"), ("BSD", "BSD License"), ("ISC", "ISC License"), ("MIT", "MIT License"), ("MPL-2.0", "Mozilla Public License 2.0"))
#: Identifiers of the SPDX list, as source files name them.
SPDX = (
    "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", *[f"CC-{short}-4.0" for short, _ in CREATIVE_COMMONS], "ECL-2.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense",
)
#: Licence identifiers and the sentences by which works declare them.
TEMPLATES = (
    *[(name, f"{start} under the {title}.") for name, title in NAMED for start in ("Licensed", "Released")],
    *[(name, f"SPDX-License-Identifier: {name}") for name in SPDX],
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {words} 4.0 International License.") for short, words in CREATIVE_COMMONS],
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in CREATIVE_COMMONS],
    ("ECL-2.0", 'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    *[(name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in GNU],
    *[
        (name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for name, kind, version in GNU for work in ("program", "library")
    ],
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def template_bigrams(text: str) -> list[str]:
    """Neighbouring word pairs of an ASCII template, in order, normalised as sentences are."""
    words = re.findall("[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def key_words(bigrams: set[str], spare: int) -> set[str]:
    """Long words of a template, one of which any text has that lacks at most ``spare`` of the bigrams."""
    chosen, touched = set(), set()
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (-len(w), w)):
        chosen.add(word)
        touched |= {b for b in bigrams if word in b.split()}
        if len(touched) > spare:
            break
    return chosen


def _sentences(text: Column) -> Column:
    """Lines cut after closing signs before a capital, but not within an SPDX tag; a line that goes on in lower case is joined to the next."""
    unwrapped = F.regexp_replace(text, r"(?<![.!?:;\n])\r?\n[ \t]*(?=[a-z(])", " ")
    return F.split(unwrapped, r"\n|(?<=[.!?:])(?<!-Identifier:)[ \t]+(?=\p{Lu})", -1)


def license_notices(docs: DataFrame, threshold: float = 0.8, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """(doc_id, sentence_no, license, dice, notice) for each sentence that matches a template.

    ``dice`` is the best coefficient of the whole sentence or a stretch of it.
    A sentence gets its best template; ties go to the longer one, then to the
    greater licence name.  Null and empty texts match nothing.  Repeated rows
    give repeated matches.
    """
    known = [(name, template_bigrams(text)) for name, text in templates]
    spread = Counter(b for _, bigrams in known for b in set(bigrams))
    share = threshold / (2 - threshold)  # of a template's bigrams that a match holds at least
    spare = lambda bigrams: int((1 - share) * len(set(bigrams)) + 1e-9)  # that a match may lack
    rare = {b for _, bigrams in known for b in sorted(set(bigrams), key=lambda b: (spread[b], b))[: spare(bigrams) + 1]}
    keys = set().union(*[key_words(set(bigrams), spare(bigrams)) for _, bigrams in known])
    table = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(len(b)).alias("length"), F.array(*map(F.lit, sorted(set(b)))).alias("bigrams")) for n, b in known])

    sentences = docs.select("doc_id", F.posexplode(_sentences(F.col("text"))).alias("sentence_no", "notice"))
    words = F.split(F.btrim(F.regexp_replace(F.lower("notice"), r"[^\p{L}\p{N}]+", " ")), " ")
    n_words = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", 1, n_words), F.slice("words", 2, n_words), lambda a, b: F.concat(a, F.lit(" "), b))
    near = sentences.withColumn("words", words).where(F.exists("words", lambda word: word.isin(sorted(keys)))).withColumn("pairs", pairs).where(
        F.exists("pairs", lambda pair: pair.isin(sorted(rare)))
    )
    possible = F.filter(table, lambda t: F.size(F.array_intersect("pairs", t["bigrams"])) >= share * F.size(t["bigrams"]) - 1e-9)

    def dice(pairs: Column, bigrams: Column) -> Column:
        return 2 * F.size(F.array_intersect(pairs, bigrams)) / (F.size(F.array_distinct(pairs)) + F.size(bigrams))

    def best(t: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("pairs") - t["length"] + 1, F.lit(1)))
        stretches = F.transform(starts, lambda at: dice(F.slice("pairs", at, t["length"]), t["bigrams"]))
        return F.greatest(F.array_max(stretches), dice(F.col("pairs"), t["bigrams"]))

    scored = F.transform(possible, lambda t: F.struct(best(t).alias("dice"), t["length"].alias("length"), t["name"].alias("license")))
    return near.withColumn("best", F.array_max(scored)).where(F.col("best.dice") >= threshold).select(
        "doc_id", "sentence_no", "best.license", "best.dice", "notice"
    )
