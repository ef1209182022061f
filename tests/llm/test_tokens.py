"""Byte-level BPE and packing, against the tokenizers library and by exact round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sectorscope.llm import bpe, packing

ODD = [
    "", "a", "aaaaaaa aaa  aaaa", " \n\n x\t\ty  ", "<|endoftext|>hi<|endoftext|> there", "it's I'LL \x1c\x1f x\x85y z", "日本語 テキスト👩‍👩‍👧 é",
    "\0\x01 ​", "١٢٣ ²³ Ⅷ", "İSTANBUL ΣΑΣ Σ", "ab" * 3000, "a b  c", "a \n b", " a ", " a<|endoftext|> b \x1f\x1c q", "x　　 y\xa0\xa0z ",
    "\"'s''S've", "a\x0b\x0c b \x1d c\r\n", "ẞ ǅ à́ ̀b", "﻿ �", "Café crème. Ça va?\nOui",
]


@pytest.fixture(scope="module")
def rows(documents):
    texts = ODD + ["The same text twice."] * 2 + [None, "word " * 5000]
    return documents([*enumerate(texts), (None, "no id")])


def test_bpe_equals_the_library_and_decodes_to_the_text(rows, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(rows, path), path).collect()}
    for r in rows.collect():
        text = r["text"] or ""
        ids = np.frombuffer(got[r["doc_id"]]["ids"], "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:40]
        assert got[r["doc_id"]]["decoded"] == text


def test_remembered_words_are_bounded_by_their_size(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 100_000)
    monkeypatch.setattr(packing, "REMEMBERED", 100_000)
    byte_level = bpe.ByteBpe(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    word_level = packing.WordTokenizer(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    rng = np.random.default_rng(1)
    for _ in range(30):  # made-up text without blanks, and many different words
        texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FFF, 40))) for _ in range(50)] + [" ".join(map(str, rng.integers(0, 1 << 40, 200)))]
        for encoder in (byte_level, word_level):
            encoder.encode_batch(texts)
    entries = lambda memory: sum(bpe.ENTRY + len(k) + len(v) for k, v in memory.items())
    assert entries(byte_level.known) + entries(byte_level.chunks) < 400_000
    assert entries(word_level.words) + entries(word_level.chunks) < 400_000


def test_packed_pieces_are_whole_gapless_and_few(rows, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = packing.pack_documents(rows, path, capacity=256).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in rows.collect():
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[r["doc_id"]], key=lambda p: p["piece"])
        assert [(p["start"], p["length"], p["ids_crc32"]) for p in own] == [
            (a, len(ids[a : a + 256]), zlib.crc32(ids[a : a + 256].tobytes())) for a in range(0, len(ids), 256)
        ]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 256) + 1


def test_token_pieces_are_stored_small(rows, tokenizers_dir):
    packed = packing.pack_documents(rows, os.path.join(tokenizers_dir, "word_bpe_49k.json"), with_ids=True)
    files = packed.inputFiles()
    assert files and all(".zstd." in f for f in files)


def test_repeated_rows_get_places_of_their_own(spark):
    pieces = spark.createDataFrame([(1, 3)] * 5 + [(2, 7)], "doc_id long, length long")
    got = packing.pack(pieces, capacity=10).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in got}) == 6 and len({r["sequence_id"] for r in got}) == 3


def test_patterns_use_up_every_length():
    counts = {1: 5, 3: 1000, 4: 7, 9: 2, 10: 3}
    used = dict.fromkeys(counts, 0)
    for pattern, times in packing.fill_patterns(counts, 10):
        assert sum(length * n for length, n in pattern.items()) <= 10 and times > 0
        for length, n in pattern.items():
            used[length] += n * times
    assert used == counts


def test_empty_tables(documents, tokenizers_dir):
    none = documents([])
    assert bpe.encode(none, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(none, os.path.join(tokenizers_dir, "word_bpe_49k.json")).count() == 0
