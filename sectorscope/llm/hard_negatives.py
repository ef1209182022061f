"""Hard negatives for contrastive training, scored by table look-ups.

Vectors are quantised to whole numbers.  A candidate is stored as bit planes:
one byte holds one bit of eight neighbouring dimensions.  For each anchor and
each eight dimensions a table holds the sums of all 256 subsets of the
anchor's values.  A candidate's bytes pick sums from these tables, and
shifting and adding them plane by plane gives the exact inner product.

Blocks of anchors meet blocks of candidates in tasks of bounded size, which
return only the best candidates of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.staging import finite_vector, staged

#: Candidates and anchors that meet in one task, and anchors that share one set of tables there.
CANDIDATES, ANCHORS, TABLES = 8192, 4096, 128


def bit_planes(values: np.ndarray, low: int, planes: int) -> np.ndarray:
    """Bytes (row, plane, group) of ``values - low``, the highest plane first; a byte's lowest bit is its first dimension."""
    shifts = np.arange(planes - 1, -1, -1)
    bits = ((values - low)[:, None, :] >> shifts[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, byte, anchor): for each eight dimensions, the sum of the anchor's values where the byte has a bit."""
    n, width = anchors.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.int64)
    padded[:, :width] = anchors
    dims = padded.T.reshape(-1, 8, n)
    sums = np.zeros((len(dims), 256, n), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + dims[:, bit, None]
    return sums


def inner_products(anchors: np.ndarray, planes: np.ndarray, low: int) -> np.ndarray:
    """Exact inner products (candidate, anchor) of whole-number anchors with candidates given as bit planes."""
    sums = subset_sums(anchors)
    bound = (1 << planes.shape[1]) * np.abs(anchors).sum(axis=1).max(initial=0)
    sums = sums.astype(np.int32) if bound < 1 << 31 else sums
    scores = np.zeros((len(planes), len(anchors)), sums.dtype)
    for plane in range(planes.shape[1]):
        scores <<= 1
        for group in range(len(sums)):
            scores += sums[group][planes[:, plane, group]]
    return scores.astype(np.int64) + low * anchors.sum(axis=1)


def first_rows(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest fitting scores of each row; ties go to the smaller id of the column."""
    least = np.iinfo(scores.dtype).min
    held = np.where(fits, scores, least)
    bar = np.partition(held, -k, axis=1)[:, [-k]] if held.shape[1] > k else least
    row, col = np.nonzero(fits & (held >= bar))
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    keep = np.arange(len(row)) - np.searchsorted(row, np.arange(len(scores)))[row] < k
    return row[keep], col[keep]


def quantised(rows: DataFrame, scale: int) -> tuple[DataFrame, int, int, int]:
    """Usable rows as (vec_id, label, is_anchor, values array<long>), with the lowest and highest value and the length."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector(F.col("embedding")))
    found = usable.select("vec_id", F.col("label").cast("long").alias("label"), "is_anchor", whole.alias("values"))
    found = staged(found.distinct(), "quantised-vectors")
    low, high, width = found.agg(F.min(F.array_min("values")), F.max(F.array_max("values")), F.max(F.size("values"))).first()
    return found, min(low or 0, 0), max(high or 0, 0), width or 0


def _in_blocks(anchors: DataFrame, base: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], kind: str) -> DataFrame:
    """Apply ``compare`` to every block of ``anchors`` with every block of ``base`` of the same ``part``."""
    parts = base.groupBy("part").agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("b_blocks")).join(
        anchors.groupBy("part").agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("a_blocks")), "part"
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    keys = ["part", "a", "b"]
    left = anchors.join(parts, "part").select(*anchors.columns, own("a_blocks").alias("a"), every("b_blocks").alias("b"))
    right = base.join(parts, "part").select(*base.columns, every("a_blocks").alias("a"), own("b_blocks").alias("b"))
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(compare, kind)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has vec_id, embedding and label; ``is_anchor`` picks the anchors.
    Scores are inner products of the components times ``scale``, rounded down.
    An anchor's positives are the ``positives`` best other rows of its label.
    The negatives of a positive are the ``negatives`` best rows of other labels
    whose score is between ``share`` percent of the positive's score.  Ties go
    to the smaller id, and fewer fitting rows give fewer results.

    Rows without an id or a label take no part, nor do null vectors and those
    with null or non-finite components.  Equal rows count once, shorter
    vectors as if filled up with zeros.  Scores must fit in 64 bits.
    """
    found, low, high, width = quantised(rows.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), scale)
    planes, groups = max(1, (high - low).bit_length()), -(-width // 8)

    def matrix(values: pd.Series) -> np.ndarray:
        x = np.zeros((len(values), width), np.int64)
        for at, v in enumerate(values):
            x[at, : len(v)] = v
        return x

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = bit_planes(matrix(frame["values"]), low, planes)
            yield frame[["vec_id", "label"]].assign(planes=[x.tobytes() for x in raw])

    packed = staged(found.select("vec_id", "label", "values").mapInPandas(pack, "vec_id long, label long, planes binary"), "bit-planes")

    def scored(anchors: pd.DataFrame, base: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        """Some anchors at a time, with their scores (anchor, candidate)."""
        raw = np.frombuffer(b"".join(base["planes"]), np.uint8).reshape(len(base), planes, groups)
        for at in range(0, len(anchors) if len(base) else 0, TABLES):
            some = anchors.iloc[at : at + TABLES]
            yield some, np.ascontiguousarray(inner_products(matrix(some["values"]), raw, low).T)

    def same_label(anchors: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        out, ids = [pd.DataFrame({"anchor_id": [], "id": [], "score": []})], base["vec_id"].to_numpy()
        for some, scores in scored(anchors, base):
            own = some["vec_id"].to_numpy()
            row, col = first_rows(scores, own[:, None] != ids[None, :], ids, positives)
            out.append(pd.DataFrame({"anchor_id": own[row], "id": ids[col], "score": scores[row, col]}))
        return pd.concat(out[1:] or out)

    anchors = found.where("is_anchor").select("vec_id", "label", "values", F.col("label").alias("part"))
    near = _in_blocks(anchors, packed.withColumn("part", F.col("label")), same_label, "anchor_id long, id long, score long")
    best = lambda *of: Window.partitionBy(*of).orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(best("anchor_id"))).where(F.col("rank") <= positives)
    bars = near.groupBy("anchor_id").agg(F.collect_list("id").alias("ids"), F.collect_list("score").alias("bars"))
    asked = staged(anchors.drop("part").join(bars, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")

    def other_label(anchors: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        out, ids, labels = [], base["vec_id"].to_numpy(), base["label"].to_numpy()
        for some, scores in scored(anchors, base):
            own, other = some["vec_id"].to_numpy(), some["label"].to_numpy()[:, None] != labels[None, :]
            for nth in range(positives):
                has = np.flatnonzero(some["bars"].map(len).to_numpy() > nth)
                if not len(has):
                    break
                positive, bar = (np.array([x[nth] for x in some[c].iloc[has]]) for c in ("ids", "bars"))
                fits = other[has] & (100 * scores[has] >= share[0] * bar[:, None]) & (100 * scores[has] <= share[1] * bar[:, None])
                row, col = first_rows(scores[has], fits, ids, negatives)
                out.append(pd.DataFrame(dict(zip(columns, (own[has[row]], positive[row], bar[row], ids[col], scores[has[row], col])))))
        return pd.concat(out) if out else pd.DataFrame(columns=columns)

    kind = "anchor_id long, positive_id long, positive_score long, id long, score long"
    everything = F.lit(0).alias("part")
    far = _in_blocks(asked.select("*", everything), packed.select("*", everything), other_label, kind)
    ranked = far.withColumn("rank", F.row_number().over(best("anchor_id", "positive_id"))).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
