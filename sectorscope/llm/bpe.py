"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

A vocabulary file in the tokenizers JSON format gives the tokens, the merge
order and the special tokens.  Texts are cut into words by the byte-level
split pattern; the words of a batch that are not known yet go into one flat
array of symbols, and each round merges, in every word at once, the adjacent
pair of lowest rank, found by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

#: White space as the split pattern means it (the Unicode property White_Space).
SPACE = r"\t-\r \x85\xa0  -     　"
#: Contractions, letters, digits, other signs with one leading blank, and runs of white space.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: A blank that the pattern always joins to the word after it, so texts can be cut there.
BEFORE_WORD = re.compile(rf" (?=[^{SPACE}])")
NO_RANK = np.iinfo(np.int32).max
#: Bytes that one Python worker spends on remembered words; a full memory is emptied, which costs time but changes no result.
REMEMBERED = 64 << 20
#: Bytes that an entry takes besides its word and ids: two objects and a place in the table.
ENTRY = 200


def _byte_of_char() -> dict[str, int]:
    """The printable stand-in characters that byte-level vocabularies use for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of, vocab = _byte_of_char(), spec["model"]["vocab"]
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if all(c in byte_of for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.first = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            self.first[byte] = vocab[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([self._key(vocab[a], vocab[b]) for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.held = 0

    @staticmethod
    def _key(left, right):
        return left * (1 << 24) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        size = np.array([len(r) for r in raw])
        sym = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw)), size)
        out: list[bytes] = [b""] * len(raw)
        last = np.append(word[1:] != word[:-1], True)
        rank = np.where(last, NO_RANK, self._rank(sym, np.append(sym[1:], 0)))
        while len(sym):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            ends = np.append(starts[1:], len(sym))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            if done.any():
                ids = sym.astype("<u4")
                for w, a, b in zip(word[starts[done]].tolist(), starts[done].tolist(), ends[done].tolist()):
                    out[w] = ids[a:b].tobytes()
                live = np.repeat(~done, ends - starts)
                sym, word, rank = sym[live], word[live], rank[live]
                lowest, ends, starts = lowest[~done], ends[~done], starts[~done]
                if not len(sym):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, ends - starts))
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))
            within = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[within % 2 == 0]  # of overlapping equal pairs, as in "aaa", every other one merges
            sym[at] = self.merged[rank[at]]
            stays = np.ones(len(sym), bool)
            stays[at + 1] = False
            changed = np.zeros(len(sym), bool)
            changed[at] = True
            sym, word, rank, changed = sym[stays], word[stays], rank[stays], changed[stays]
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            after = np.minimum(at + 1, len(sym) - 1)
            inside = (after > at) & (word[after] == word[at])
            rank[at] = np.where(inside, self._rank(sym[at], sym[after]), NO_RANK)
        return out

    def _stretches(self, text: str) -> Iterator[list[str] | int]:
        """Special tokens as ids; ordinary text cut at each blank before a word."""
        at = 0
        for m in self.specials.finditer(text) if self.specials else ():
            yield BEFORE_WORD.split(text[at : m.start()])
            yield self.special[m[0]]
            at = m.end()
        yield BEFORE_WORD.split(text[at:])

    def _remember(self, chunks: set[str]) -> None:
        """Learn the ids of each chunk, which begins with the blank that it was cut at."""
        words = {c: self.words.findall(" " + c) for c in chunks.difference(self.chunks)}
        self._encode_new(set().union(*words.values()))
        self._keep(self.chunks, {c: b"".join(map(self.known.__getitem__, ws)) for c, ws in words.items()})

    def _encode_new(self, words: set[str]) -> None:
        if new := list(words.difference(self.known)):
            self._keep(self.known, dict(zip(new, self.encode_words(new))))

    def _keep(self, memory: dict[str, bytes], new: dict[str, bytes]) -> None:
        memory.update(new)
        # A character takes up to four bytes in memory.
        self.held += ENTRY * len(new) + 4 * sum(map(len, new)) + sum(map(len, new.values()))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if self.held > REMEMBERED:
            self.chunks.clear()
            self.known.clear()
            self.held = 0
        cut = [list(self._stretches(t)) for t in texts]
        stretches = [s for parts in cut for s in parts if isinstance(s, list)]
        first = [self.words.findall(s.pop(0)) for s in stretches]  # no blank stands before it
        self._encode_new(set().union(*first))
        self._remember(set().union(*stretches))
        start, ids_of, word_ids = iter(first), self.chunks.__getitem__, self.known.__getitem__
        return [
            b"".join(
                s.to_bytes(4, "little") if isinstance(s, int) else b"".join(map(word_ids, next(start))) + b"".join(map(ids_of, s))
                for s in parts
            )
            for parts in cut
        ]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit token ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per Python worker."""
    return ByteBpe(path)


def _batches(texts: pd.Series, chars: int = 1_000_000) -> Iterator[slice]:
    """Slices of ``texts`` with about ``chars`` characters each, at least one text."""
    group = (texts.str.len().cumsum() // chars).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids): the token ids of each whole text as little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids.  Rows are independent, so
    repeated or null document ids stay as they are; other columns are left out.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(vocabulary)
        for frame in frames:
            texts = frame["text"].fillna("")
            for part in _batches(texts):
                yield pd.DataFrame({"id": frame["id"].iloc[part], "ids": bpe.encode_batch(texts.iloc[part].tolist())})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text").mapInPandas(run, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, vocabulary: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that its token ids stand for (null ids: null)."""
    from pyspark.sql import functions as F

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        bpe = load(vocabulary)
        return ids.map(lambda x: None if x is None else bpe.decode(x))

    return encoded.withColumn("decoded", text_of(F.col(ids_column)))
