"""Result columns of the functions of (spark, folder), against plain Python on small made-up tables."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sectorscope.llm import queries
from tests.llm.test_dedup import ASCII_LOWER, plain_fingerprint, prose, reachable

BLANKS = " \t\n\x0b\x0c\r"
sha256 = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    common = [f"  {prose(rng, 12)} Éa\t", prose(rng, 15)]
    out = [None, "", " \n ", "é 日本語", "word " * 4000, "a\r\nb"]
    for i in range(40):
        lines = [prose(rng, 20) for _ in range(3)]
        if i % 4 == 0:
            lines.insert(1, common[i // 4 % 2].upper() if i % 8 == 0 else common[i // 4 % 2])
        out.append("\n".join(lines))
    return [*out, out[10], out[10] + " end", out[12].upper()]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(os.path.join(path, "documents.parquet"))
    return path


def tokens(name, text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids


def test_bpe_digests(spark, folder, texts):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.bpe_round_trip(spark, folder).collect()}
    ids = [np.array(tokens("byte_bpe_50k.json", t), "<u4") for t in texts]
    assert got == {i: (len(a), sha256(a.tobytes()), sha256((t or "").encode())) for i, (t, a) in enumerate(zip(texts, ids))}


def test_packed_places_and_checksums(spark, folder, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokens("word_bpe_49k.json", text), 0], "<u4")
        cut = [ids[a : a + 2048] for a in range(0, len(ids), 2048)]
        assert sorted(pieces[i]) == [(k, 2048 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cut)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_fingerprints_in_hexadecimal(spark, folder, texts):
    prints = {i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    groups = reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_digests_of_texts_without_shared_lines(spark, folder, texts):
    key = lambda line: line.strip(BLANKS).translate(ASCII_LOWER)
    lines = {i: (t or "").split("\n") for i, t in enumerate(texts)}
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    want = {}
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(own), len(own) - len(kept), sha256("\n".join(kept).encode()))
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in queries.shared_lines(spark, folder).collect()}
    assert got == want and any(w[1] for w in want.values())


def test_vector_queries_equal_brute_force(spark, folder):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = {i: (centres[i % 12] + 0.15 * rng.normal(size=16)).astype("f4") for i in range(300)}
    labels = {i: None if i % 29 == 0 else i % 3 for i in vectors}
    vectors |= {300: np.zeros(16, "f4"), 301: np.full(16, np.nan, "f4"), 302: vectors[7], 320: vectors[7]}
    labels |= {300: 1, 301: 1, 302: labels[7], 320: labels[7]}
    rows = [(i, v.tolist(), labels[i]) for i, v in vectors.items()] + [(340, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(os.path.join(folder, "embeddings.parquet"))
    usable = [i for i in vectors if i not in (300, 301)]
    wide = {i: vectors[i].astype("f8") for i in usable}

    found = defaultdict(dict)
    for r in queries.nearest_vectors(spark, folder).collect():
        found[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == [i for i in usable if i % 20 == 0]
    hits = 0
    for q, ranks in found.items():
        order = sorted((i for i in usable if i != q), key=lambda i: (-float(wide[q] @ wide[i]), i))[:20]
        assert sorted(ranks) == list(range(1, 21))
        assert all(abs(score - wide[q] @ wide[i]) < 1e-9 for i, score in ranks.values())
        hits += len({i for i, _ in ranks.values()} & set(order))
    assert hits >= 0.9 * 20 * len(found)

    unit = {i: v / np.linalg.norm(v) for i, v in wide.items()}
    near = lambda a, b: a != b and labels[a] is not None and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.93
    groups = reachable(usable, near)
    want = {i: (sum(bool(near(i, j)) for j in usable), groups[i], groups[i] == i) for i in usable}
    want |= {i: (0, i, True) for i in (300, 301, 340)}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in queries.near_duplicate_vectors(spark, folder).collect()}
    assert got == want
