"""Removal of passages that repeat across documents, found by banded MinHash.

A paragraph is a line of at least ``min_words`` words.  Equal paragraphs are
merged first.  MinHash signatures over word shingles are cut into bands, tuned
so that paragraphs of the wanted similarity almost surely share one; sharing a
band makes a candidate, and the exact Jaccard similarity decides.  Candidates
are compared with one leader of their band first, so a large group of copies
never becomes all its pairs.  Those that no such link joins to their leader
are compared with every paragraph of the band, in tiles of bounded size, which
return only links that join something.  Linked
paragraphs form components, of which only the first occurrence stays.

A passage may also stand in the middle of unlike lines.  Windows of
``WINDOW`` words, sampled so that equal passages of 50 words always have one
in common, find these by equality.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.graph import connected_components
from sectorscope.llm.staging import ASCII_SPACE, ascii_lower, likely_matches, sorted_groups, staged

#: Words of the windows by which passages are found inside and across lines.
WINDOW = 25
WORD = re.compile(r"[^ \t-\r]+")
#: Most paragraphs of one band that are compared in one piece.
TILE = 256


def tuned_bands(similarity: float, recall: float = 0.999, rows: int = 3) -> int:
    """How many bands of ``rows`` hashes pairs of ``similarity`` need to share one with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring word hashes."""
    mixed = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(mixed)]
    return mixed ^ mixed >> np.uint64(32)


def _signatures(grams: np.ndarray, starts: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes of paragraphs, one row each; a paragraph has the ``counts`` shingles from ``starts`` on."""
    first = np.cumsum(counts) - counts
    mixed = grams[np.arange(counts.sum()) + np.repeat(starts - first, counts)]
    rng = np.random.default_rng(3)
    out = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands):
        for _ in range(rows):
            odd, add = rng.integers(1, 1 << 63, 2, np.uint64)
            turned = (mixed ^ add) * (odd | np.uint64(1))
            turned ^= turned >> np.uint64(32)
            out[:, band] = out[:, band] * np.uint64(0xD6E8FEB86659FD93) + np.minimum.reduceat(turned * odd, first)
    return out


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest (``best``) of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[: len(values) - size + width], values[size - width :])


def _samples(grams: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Places of the least gram among every ``size`` neighbouring ones of each text.

    Texts that share ``2 * size - 1`` words in a row so share a sampled gram.
    """
    found = [starts[:0]]
    for a, b in zip(starts.tolist(), ends.tolist()):
        if (n := b - a - size + 1) > 0:
            near, own = min(size, n), grams[a : a + n]
            least = np.pad(_sliding(np.minimum, own, near), near - 1)
            found.append(a + np.flatnonzero(_sliding(np.maximum, least, near) == own))
    return np.concatenate(found)


def paragraphs(docs: DataFrame, min_words: int, shingle: int, bands: int, window: int = WINDOW, rows: int = 3) -> DataFrame:
    """(doc_id, text_hash, pos, node, n_words, bands, line): lines of ``min_words`` or more words, and sampled windows.

    ``pos`` is the number of the first word in the text, ``node`` hashes the
    words, with A-Z lower-cased.  Texts of one id differ in ``text_hash``.  Windows
    have ``window`` words, wherever lines end, and null ``bands`` and ``line``.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at : at + 256]
                words, ends, lines = [], [0], []
                for row, text in enumerate(part["text"]):
                    for line in (text or "").split("\n"):
                        if len(ws := line.encode().lower().split()) >= min_words:
                            lines.append((row, len(words), xxhash.xxh64_intdigest(b" ".join(ws)), len(ws), line))
                        words += ws
                    ends.append(len(words))
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                ends, own = np.array(ends), part[["doc_id", "text_hash"]]
                if lines:
                    row, first, node, n_words, line = zip(*lines)
                    row, first, n_words = np.array(row), np.array(first), np.array(n_words)
                    signatures = _signatures(_grams(hashes, shingle), first, n_words - shingle + 1, bands, rows)
                    yield own.iloc[row].assign(
                        pos=first - ends[row], node=np.array(node, np.uint64).view(np.int64), n_words=n_words,
                        bands=list(signatures.view(np.int64)), line=line,
                    )
                grams = _grams(hashes, window)
                if len(first := _samples(grams, ends[:-1], ends[1:], window)):
                    row = np.searchsorted(ends, first, side="right") - 1
                    yield own.iloc[row].assign(pos=first - ends[row], node=grams[first].view(np.int64), n_words=window, bands=None, line=None)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        run, f"doc_id {kind}, text_hash long, pos int, node long, n_words int, bands array<long>, line string"
    )


def _shingles(lines: DataFrame, size: int) -> DataFrame:
    """(node, shingles): distinct hashes of each line's word shingles."""
    words = F.filter(F.split(ascii_lower(F.col("line")), "[ \\t-\\r]+"), lambda w: w != "")
    one = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(size)])
    # A column of its own, so that the words are cut once for a line and not once for a shingle.
    cut = lines.select("node", words.alias("words"))
    return cut.select("node", F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("words") - size), one)).alias("shingles"))


def _links_in_cells(frames: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Compare the apart paragraphs of each cell with its members, but for pairs that are already joined."""
    for cell in sorted_groups(frames, ["key", "i", "j"]):
        nodes, group, found = cell["node"].to_numpy(), cell["component"].to_numpy().copy(), []
        sets, sizes = [set(x.tolist()) for x in cell["shingles"]], cell["shingles"].map(len).to_numpy()
        side = cell["side"].to_numpy()
        for b in np.flatnonzero(side == 2).tolist():
            fits = np.minimum(sizes, sizes[b]) >= similarity * np.maximum(sizes, sizes[b])
            fits &= (side == 0) | (side == 1) & (nodes < nodes[b])  # two apart ones meet twice
            for a in np.flatnonzero(fits & (group != group[b])).tolist():
                if group[a] == group[b]:
                    continue
                common = len(sets[a] & sets[b])
                if common >= similarity * (len(sets[a]) + len(sets[b]) - common):
                    found.append((nodes[a], nodes[b]))
                    group[group == group[b]] = group[a]
        if found:
            yield pd.DataFrame(found, columns=["node", "leader"])


def _cells(rows: DataFrame) -> DataFrame:
    """(key, i, j, side, node, component): each band's paragraphs that are apart from its leader, and all its members.

    Every apart paragraph meets every member of its band in one cell.  ``side``
    is 2 for the apart ones, and for members 1 if they are apart too, else 0.
    """
    far = F.col("component") != F.col("of_leader")
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.ceil(F.count_if(far) / TILE).cast("int").alias("far_tiles"))
    dealt = rows.join(staged(sizes.where("far_tiles > 0"), "passage-bands"), "key")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    apart = dealt.where(far).select("key", own("far_tiles").alias("i"), every("tiles").alias("j"), F.lit(2).alias("side"), "node", "component")
    members = dealt.select("key", every("far_tiles").alias("i"), own("tiles").alias("j"), far.cast("int").alias("side"), "node", "component")
    return apart.unionByName(members)


def _similar_links(classes: DataFrame, found: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """(node, leader) links that join what pairs of similar paragraphs with a common band join."""
    rows = classes.select("node", F.posexplode("bands").alias("band", "value")).select(F.xxhash64("band", "value").alias("key"), "node")
    leaders = rows.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1").select("key", "leader")
    # Most bands and lines meet no other.  Written first, the few that do sort
    # out nearly all others before the joins, which so shuffle little.
    leaders = staged(leaders, "passage-leaders")
    rows = staged(likely_matches(rows, leaders, "key").join(leaders, "key"), "passage-candidates")
    nodes = staged(rows.select("node").distinct(), "passage-nodes")
    lines = likely_matches(found.select("node", "line"), nodes, "node").join(nodes, "node").groupBy("node").agg(F.first("line").alias("line"))
    texts = staged(_shingles(lines, shingle), "passage-shingles")
    pairs = rows.where("node <> leader").select("node", "leader").distinct()
    both = pairs.join(texts, "node").join(texts.select(F.col("node").alias("leader"), F.col("shingles").alias("others")), "leader")
    common = F.size(F.array_intersect("shingles", "others"))
    judged = staged(both.select("node", "leader", (common >= similarity * (F.size("shingles") + F.size("others") - common)).alias("alike")), "passage-pairs")
    alike = judged.where("alike").select("node", "leader")
    groups = connected_components(alike, "passage-groups")
    of = lambda c, name: groups.select(F.col("node").alias(c), F.col("component").alias(f"_{name}"))
    known = rows.join(of("node", "own"), "node", "left").join(of("leader", "other"), "leader", "left").select(
        "key", "node", F.coalesce("_own", "node").alias("component"), F.coalesce("_other", "leader").alias("of_leader")
    )
    dealt = _cells(staged(known, "passage-members")).join(texts, "node").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    others = dealt.select("key", "i", "j", "side", "node", "component", "shingles").mapInPandas(
        lambda frames: _links_in_cells(frames, similarity), "node long, leader long"
    )
    return alike.unionByName(others)


def _spans(rows: DataFrame) -> DataFrame:
    """(_id, _hash, _spans): the passages of each text, as (pos, n_words)."""
    return rows.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("pos", "n_words")).alias("_spans")
    )


def _repeated_windows(windows: DataFrame, lines: DataFrame) -> DataFrame:
    """Occurrences of windows that stand in several documents; the smallest id keeps it.

    Windows that overlap one of ``lines``, which are removed, do not count:
    what is kept there would be lost.
    """

    def shared(places: DataFrame) -> DataFrame:
        ends = places.groupBy("node").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last")).where("kept_doc_id < last")
        # Written first: the join then knows its size, and a very common window can be split over tasks.
        ends = staged(ends.select("node", "kept_doc_id"), "passage-windows")
        return likely_matches(places, ends, "node").join(ends, "node")

    gone = staged(_spans(lines), "passage-lines")
    overlap = F.exists("_spans", lambda x: (x["pos"] < F.col("pos") + WINDOW) & (F.col("pos") < x["pos"] + x["n_words"]))
    places = shared(windows).drop("kept_doc_id").join(
        gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left"
    )
    left = staged(places.where(~F.coalesce(overlap, F.lit(False))).select(*windows.columns), "passage-places")
    return shared(left).select(
        "doc_id", "text_hash", "pos", F.lit(WINDOW).alias("n_words"), "kept_doc_id", F.lit(None).cast("int").alias("kept_pos"),
        (~F.col("doc_id").eqNullSafe(F.col("kept_doc_id"))).alias("removed"),
    )


def repeated_passages(docs: DataFrame, min_words: int = 20, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Every occurrence of a passage that repeats: doc_id, text_hash, pos, n_words, kept_doc_id, kept_pos, removed.

    ``pos`` is the number of the passage's first word in its text, from 0.
    The occurrence in the smallest document id, and there the first, is the
    kept one.  Windows inside or across lines have a null ``kept_pos``; those
    that overlap a removed line are not listed.  Null
    and empty texts have no passage.  Null ids sort first for whole lines; a
    window counts only documents with an id.
    """
    units = staged(paragraphs(docs, max(min_words, shingle), shingle, tuned_bands(similarity)), "passages", "zstd")
    found = units.where("line IS NOT NULL")
    classes = found.groupBy("node").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"), F.first("bands").alias("bands"))
    classes = staged(classes, "passage-classes")
    groups = connected_components(_similar_links(classes, found, shingle, similarity), "passage-components")
    known = classes.select("node", "first", "n").join(groups, "node", "left").where("n > 1 OR component IS NOT NULL")
    known = known.withColumn("component", F.coalesce("component", "node"))
    kept = known.groupBy("component").agg(F.min("first").alias("kept"))
    place = F.struct("doc_id", "pos")
    lines = found.select("doc_id", "text_hash", "pos", "n_words", "node").join(known.join(kept, "component").select("node", "kept"), "node").select(
        "doc_id", "text_hash", "pos", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.pos").alias("kept_pos"),
        (~place.eqNullSafe(F.col("kept"))).alias("removed"),
    )
    lines = staged(lines, "passage-repeats")
    windows = units.where("line IS NULL").select("doc_id", "text_hash", "pos", "node")
    return lines.unionByName(_repeated_windows(windows, lines.where("removed")))


def without_words(text: str, first: list[int], counts: list[int]) -> str:
    """``text`` without the words of some spans and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)]
    gone = np.zeros(len(starts), bool)
    for a, n in zip(first, counts):
        gone[a : a + n] = True
    kept = text[: starts[0]] + "".join(text[a:b] for a, b, drop in zip(starts, [*starts[1:], len(text)], gone.tolist()) if not drop)
    return kept.rstrip(ASCII_SPACE) if gone[-1] else kept


def drop_repeated_passages(docs: DataFrame, min_words: int = 20, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without repeated passages; all other columns, rows and words stay."""

    @F.pandas_udf("string")
    def cut(text: pd.Series, first: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_words(t, a, n) for t, a, n in zip(text, first, counts)], dtype=object)

    spans = _spans(repeated_passages(docs, min_words, shingle, similarity).where("removed"))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    touched = F.when(F.col("_spans").isNotNull(), F.col("text"))  # only these texts go to Python
    left = joined.withColumn("_left", cut(touched, F.col("_spans.pos"), F.col("_spans.n_words")))
    return left.select(*[F.coalesce("_left", "text").alias("text") if c == "text" else F.col(c) for c in docs.columns])
