"""SimHash near-duplicate documents, found through shared fingerprint blocks.

A fingerprint has the majority bits of the hashes of a text's word shingles.
With ``d`` differing bits allowed, the 64 bits are cut into ``d + 2`` blocks;
two close fingerprints differ in at most ``d`` blocks and so agree on two
whole blocks.  Fingerprints are compared only within such shared pairs of
blocks.  A bucket larger than a tile is compared tile by tile, in separate
tasks, and every tile returns at most one link for each of its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.graph import connected_components
from sectorscope.llm.staging import staged, tiled, wide_hash

SEED = 42
#: Most fingerprints of one bucket that are compared in one piece.
TILE = 2048
#: Groups up to this size are compared pair by pair.
SMALL = 32


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a whole text: bit i is 1 if it is set in over half the shingle hashes.

    A-Z are lower-cased and ASCII white space separates words.  A shorter
    text is one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - words_per_shingle + 1)
    hash_of = xxhash.xxh64_intdigest
    hashes = [hash_of(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        bits = np.unpackbits(np.array(hashes[i : i + 65536], "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int, *others: Column) -> DataFrame:
    """(doc_id, ``others``, fingerprint bigint) for every row; the bigint holds the 64 bits as they are."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", *others, simhash("text").alias("fingerprint"))


def _block_pairs(max_distance: int) -> list[int]:
    """Bit masks of every pair of the ``max_distance + 2`` blocks that tile the 64 bits."""
    cuts = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links(left: np.ndarray, right: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of the two sides which close pairs connect.

    Each right fingerprint links to its first close left one, and each left
    one to the first right one close to both it and an earlier left one, so
    the links connect what all close pairs connect, in linear number.
    """
    close = np.bitwise_count(left[:, None] ^ right[None, :]) <= max_distance
    parent = np.arange(len(left))
    a, b = [], []
    for j in np.flatnonzero(close.any(axis=0)).tolist():
        near = np.flatnonzero(close[:, j])
        roots = parent[near]
        new = np.unique(roots)
        a.append(left[near[np.unique(roots, return_index=True)[1]]])
        b.append(np.repeat(right[j], len(new)))
        if len(new) > 1:
            parent[np.isin(parent, new)] = new[0]
    return (np.concatenate(a), np.concatenate(b)) if a else (left[:0], right[:0])


def _compare(frames: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Compare fingerprints of equal (mask, key, i, j), which arrive together, in order.

    ``side`` is 0 for rows of the tile, 1 for columns, 2 for both.  Groups of
    up to ``SMALL`` fingerprints are compared together, neighbour by
    neighbour; larger ones each by themselves.
    """

    def emit(frame: pd.DataFrame) -> pd.DataFrame:
        where = frame[["mask", "key", "i", "j"]].to_numpy()
        starts = np.append(0, np.flatnonzero((where[1:] != where[:-1]).any(axis=1)) + 1)
        sizes = np.diff(np.append(starts, len(frame)))
        prints, side = frame["fingerprint"].to_numpy().view(np.uint64), frame["side"].to_numpy()
        small = np.where(sizes <= SMALL, starts + sizes, 0).repeat(sizes)  # where a small group ends
        found = []
        for step in range(1, min(SMALL, sizes.max())):
            at = np.flatnonzero(small > np.arange(len(frame)) + step)
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
            found.append((prints[at], prints[at + step]))
        for s, n in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
            own, which = prints[s : s + n], side[s : s + n]
            found.append(_links(own[which != 1], own[which != 0], max_distance))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (prints[:0], prints[:0])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})[a != b]

    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        last = (frame[["mask", "key", "i", "j"]] == frame[["mask", "key", "i", "j"]].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(last.sum())
        rest = frame.iloc[cut:]
        if cut:
            yield emit(frame.iloc[:cut])
    if rest is not None and len(rest):
        yield emit(rest)


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links between distinct fingerprints that connect all pairs within ``max_distance`` bits."""
    masks = F.array(*[F.lit(_signed(m)) for m in _block_pairs(max_distance)])
    rows = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "fingerprint"
    )
    sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    cells = tiled(rows, sizes, ["mask", "key"], TILE, F.col("fingerprint"))
    dealt = cells.repartition("mask", "key", "i", "j").sortWithinPartitions("mask", "key", "i", "j")
    return dealt.mapInPandas(lambda frames: _compare(frames, max_distance), "a long, b long")


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, component, component_id): the group of each fingerprint and the smallest document id in it."""
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    groups = connected_components(close_links(distinct.select("fingerprint"), max_distance), "simhash-components")
    known = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    return known.join(least, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, words_per_shingle: int, max_distance: int) -> DataFrame:
    """(doc_id, fingerprint bigint, component_id) for every row of ``docs``.

    Fingerprints link when at most ``max_distance`` bits differ; the
    component id is the smallest document id reachable over links.  Texts
    with equal fingerprints, null and empty ones included, are one group.
    Rows with a null id are returned with their group's smallest non-null
    id.  Repeated rows stay repeated.
    """
    prints = staged(fingerprints(docs, words_per_shingle), "simhash-fingerprints")
    return prints.join(_groups(prints, max_distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, words_per_shingle: int, max_distance: int) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that of the smallest id, null ids last.

    Of several texts with that id the one with the smallest hash stays, and of
    repeated rows one.
    """
    prints = staged(fingerprints(docs, words_per_shingle, *wide_hash("t", F.col("text"))), "simhash-fingerprints")
    rows = prints.join(_groups(prints, max_distance), "fingerprint").groupBy("component", "doc_id", "t1", "t2").agg(F.count("*").alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("_last"), F.col("doc_id").alias("_id"), F.col("t1").alias("_t1"), F.col("t2").alias("_t2"), F.col("n").alias("_n"))
    first = staged(rows.groupBy("component").agg(F.min(place).alias("first")).select("first.*"), "simhash-first")
    t1, t2 = wide_hash("t", F.col("text"))

    def of(places: DataFrame) -> DataFrame:
        return docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (t1 == F.col("_t1")) & (t2 == F.col("_t2")))

    repeated = first.where("_n > 1")
    if repeated.isEmpty():
        return of(first).select(*docs.columns)
    # Only rows that repeat are shuffled with their texts.
    return of(first.where("_n = 1")).unionByName(of(repeated).dropDuplicates(["_id", "_t1", "_t2"])).select(*docs.columns)
