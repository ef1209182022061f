"""Packing of token sequences into fixed-length training sequences by minimum bin slack.

Documents are tokenized and cut into pieces of at most one sequence.  Packing
needs only how many pieces there are of each length, at most ``capacity``
numbers however large the corpus.  Each step takes the longest remaining
length and finds, by a subset-sum over bit sets of the remaining lengths, the
combination that fills the sequence best; that pattern is used as often as the
counts allow.  Every use exhausts some length, so the number of patterns is
bounded by the capacity too, not by the data.  The pieces then take their
places by their number within their length, in parallel.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.staging import staged

#: Bytes that one Python worker spends on remembered chunks; a full memory is emptied, which changes no result.
REMEMBERED = 256 << 20
#: Bytes that an entry takes besides its chunk and ids: two objects and a place in the table.
ENTRY = 200
END_OF_DOCUMENT = 0
#: Characters below this one are Latin letters and signs, which normalisation only lower-cases.
LATIN_END = "\u0250"
#: The words that the tokenizer's split pattern finds in lower-case text.
LATIN_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


#: A comma or full stop that ends a word; the split pattern makes it a word of its own.
WORD_END = re.compile(r"(?<=[^\W_])([,.]) ")


def _plain(text: str) -> str:
    """Western European text with fewer distinct chunks and the same tokens; other text as it is."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else WORD_END.sub(r" \1 ", text.lower())


class WordTokenizer:
    """Token ids of texts by a tokenizers file whose words never cross white space.

    Each distinct space-separated chunk is cut once into the words that the
    file's split pattern finds, and each distinct word is encoded once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.held = 0

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_words(self, words: list[str]) -> None:
        """Encode many words in one text; each of them ends at the next token that marks a word end."""
        for at in range(0, len(words), 4096):
            some = words[at : at + 4096]
            ids = self._encode(" ".join(some))
            cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            raw = ids.tobytes()
            self.words.update((w, raw[a:b]) for w, a, b in zip(some, [0, *cuts], cuts, strict=False))

    def _remember(self, chunks: set[str]) -> None:
        cut, new = {}, chunks.difference(self.chunks)
        for chunk in new:
            if max(chunk, default="") < LATIN_END and "<|" not in chunk:
                cut[chunk] = LATIN_WORDS.findall(chunk.lower())
            else:  # the library composes characters of other scripts and finds special tokens
                self.chunks[chunk] = self._encode(chunk).tobytes()
        self._encode_words(list(set().union(*cut.values()).difference(self.words)))
        self.chunks.update((c, b"".join(map(self.words.__getitem__, ws))) for c, ws in cut.items())
        # New chunks and, at most as many again, new words; a character takes up to four bytes in memory.
        self.held += sum(2 * ENTRY + 4 * len(c) + len(self.chunks[c]) for c in new)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers."""
        if self.held > REMEMBERED:
            self.chunks.clear()
            self.words.clear()
            self.held = 0
        chunks = [_plain(t).replace("\n", " ").split(" ") for t in texts]
        self._remember(set().union(*chunks))
        return [b"".join(map(self.chunks.__getitem__, c)) for c in chunks]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and an end mark, cut to ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null text is
    empty and gives one piece with the end mark alone.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, width = _tokenizer(tokenizer).encode_batch, np.array([END_OF_DOCUMENT], "<u4").tobytes(), 4 * capacity
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for at in range(0, len(texts), 512):
                ids = [x + end for x in encode(texts[at : at + 512])]
                counts = [-(-len(x) // width) for x in ids]
                cut = [x[a : a + width] for x in ids for a in range(0, len(x), width)]
                piece = np.concatenate([np.arange(n) for n in counts])
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[at : at + 512].repeat(counts), "piece": piece, "start": piece * capacity,
                    "length": [len(x) // 4 for x in cut], "ids": cut,
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _fullest(counts: np.ndarray, lengths: list[int], room: int) -> list[int]:
    """Lengths (repeats included) from ``counts`` whose sum comes closest to ``room`` without passing it."""
    reach, steps, limit = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        for _ in range(min(int(counts[length]), room // length)):
            wider = (reach | reach << length) & limit
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
            if reach >> room & 1:
                break
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def fill_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """(pattern, times) pairs that use up ``histogram``: a pattern maps lengths to how many a sequence holds."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    patterns = []
    while len(left := np.flatnonzero(counts)):
        longest = int(left[-1])
        counts[longest] -= 1
        fits = left[(left <= capacity - longest) & (counts[left] > 0)][::-1].tolist()
        pattern = Counter([longest, *_fullest(counts, fits, capacity - longest)])
        counts[longest] += 1
        times = min(int(counts[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            counts[length] -= n * times
        patterns.append((dict(pattern), times))
    return patterns


def _slots(patterns: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """For each length and pattern: the first piece number and sequence, pieces a sequence, and their first offset."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for length, n in pattern.items():
            rows.append((length, taken[length], sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "n", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every row's place in a sequence of ``capacity`` tokens.

    ``pieces`` has a column ``length`` from 1 to ``capacity`` and is best a
    written table, as it is read twice.  Places are gapless from 0; repeated
    rows get places of their own.  An empty table gives an empty result.  A
    column ``ids`` is only carried along.
    """
    spark, names = pieces.sparkSession, [c for c in pieces.columns if c != "ids"]
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(*names), F.lit(shares)).cast("int"))
    counts = dealt.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(fill_patterns(histogram, capacity))
    keys = slots["length"].to_numpy() * (1 << 48) + slots["first"].to_numpy()
    table = spark.sparkContext.broadcast((keys, *(slots[c].to_numpy(np.int64) for c in ("first", "sequence", "n", "offset"))))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, first, sequence, n, offset = table.value
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1
        nth = number - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // n[at], "offset": offset[at] + nth % n[at] * length})

    within = Window.partitionBy("length", "_share").orderBy(*names)
    numbered = dealt.withColumn("_at", F.row_number().over(within) - 1).join(firsts, ["length", "_share"])
    placed = numbered.withColumn("_place", place(F.col("length").cast("long"), F.col("_at") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``with_ids`` adds the piece's token ids, as little-endian unsigned 32-bit
    integers: the pieces of a sequence, joined by offset, are its tokens.
    """
    ids = ["ids"] if with_ids else []
    pieces = token_pieces(docs, tokenizer, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *ids)
    # Token ids are small numbers in four bytes each, which zstd stores in far less room than snappy.
    return pack(staged(pieces, "token-pieces", "zstd"), capacity)
