"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns a unit vector, whose largest coordinate and its sign are the
hash: the nearest corner of a cross-polytope.  Each table rotates anew.  A
query probes the corners nearest to it in every table, and all vectors found
there are ranked by their exact inner product.  Vectors need not have unit
length: one more coordinate lifts them onto a sphere on which the nearest
direction has the largest inner product.  That coordinate would drown vectors
much shorter than the sphere's radius, so vectors of similar norm share a
sphere and every query searches all of them.  A query that finds too few
vectors is compared with all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.staging import staged

#: Most vectors and most queries of one corner that are compared in one task.
BLOCK, QUERY_BLOCK = 20_000, 5_000
#: Ratio of the greatest to the least norm on one sphere.
NORM_STEP = 1.2


class Rotations:
    """``tables`` pseudo-random rotations of vectors with ``width`` coordinates."""

    def __init__(self, width: int, tables: int, seed: int = 5):
        self.size = 1 << max(0, width - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.size))

    def turned(self, vectors: np.ndarray, table: int) -> np.ndarray:
        x = np.zeros((len(vectors), self.size))
        x[:, : vectors.shape[1]] = vectors
        for signs in self.signs[table]:
            x *= signs
            half = 1
            while half < self.size:
                y = x.reshape(len(x), -1, 2, half)
                x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), self.size)
                half *= 2
            x /= np.sqrt(self.size)
        return x

    def corners(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """The ``probes`` nearest corners of each vector: coordinate i is corner i, its negative corner size + i."""
        x = self.turned(vectors, table)
        both = np.concatenate([x, -x], axis=1)
        if probes == 1:
            return both.argmax(axis=1)[:, None]
        return np.argpartition(-both, probes - 1, axis=1)[:, :probes]


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` largest inner products of each query with other ids: query id, id and score, best first."""
    out = []
    step = max(1, 4_000_000 // max(1, len(ids)))
    for at in range(0, len(queries), step):
        q, own = queries[at : at + step], query_ids[at : at + step]
        products = q @ vectors.T
        products[own[:, None] == ids[None, :]] = -np.inf
        bar = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
        row, col = np.nonzero((products >= bar[:, None] - 1e-9) & (products > -np.inf))
        score = np.concatenate([(q[row[i : i + 100_000]] * vectors[col[i : i + 100_000]]).sum(axis=1) for i in range(0, len(row), 100_000)] or [np.zeros(0)])
        order = np.lexsort((ids[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        first = np.searchsorted(row, np.arange(len(q)))
        keep = np.arange(len(row)) - first[row] < k
        out.append((own[row[keep]], ids[col[keep]], score[keep]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 6, probes: int = 32) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``.  Every usable row is indexed
    and every usable row for which ``is_query`` holds is searched, against all
    ids but its own; ties go to the smaller id, repeated ids count once, and
    rows with a null id take no part.  Vectors of another length than the
    longest take no part either.  ``tables`` and ``probes`` set the recall.
    A query has fewer than ``k`` rows only if there are fewer other ids.
    """
    rows = staged(
        vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")),
        "search-vectors",
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = rows.withColumn("band", F.round(F.log(norm) / float(np.log(NORM_STEP))).cast("int"))
    norms_of = rows.groupBy(F.size("vector"), "band").agg(F.max(norm)).collect()
    if not norms_of:
        return rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score")
    width = max(size for size, _, _ in norms_of)
    longest = {band: norm for size, band, norm in norms_of if size == width}
    rows = rows.where(F.size("vector") == width)
    rotations = Rotations(width + 1, tables)
    probes = min(probes, 2 * rotations.size)  # short vectors have fewer corners

    def hashed(probes: int, query: bool):
        def run(frames):
            for frame in frames:
                for at in range(0, len(frame), 2048):
                    part = frame.iloc[at : at + 2048]
                    x = np.stack(part["vector"])
                    norms = np.linalg.norm(x, axis=1, keepdims=True)
                    radius = norms if query else part["band"].map(longest).to_numpy()[:, None]
                    lift = np.sqrt(np.maximum(0, 1 - (norms / radius) ** 2))
                    unit = np.hstack([x / radius, lift])
                    for table in range(tables):
                        corner = rotations.corners(unit, table, probes)
                        yield pd.DataFrame({
                            "bucket": corner.ravel() + table * 2 * rotations.size, "band": part["band"].repeat(probes).to_numpy(),
                            "id": part["vec_id"].repeat(probes).to_numpy(), "vector": part["vector"].repeat(probes).to_numpy(),
                        })

        return run

    kind = "bucket int, band int, id long, vector array<double>"
    base = rows.select("vec_id", "vector", "band").mapInPandas(hashed(1, False), kind)
    asked = rows.where("is_query").select("vec_id", "vector", "band").mapInPandas(hashed(probes, True), kind).drop("band")
    found = staged(_ranked(base, asked, k), "search-found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = staged(rows.where("is_query").join(full, "vec_id", "left_anti").select("vec_id", "vector"), "search-short")
    if short.isEmpty():
        return found
    one = [F.lit(0).alias("bucket"), F.col("vec_id").alias("id"), "vector"]
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(
        _ranked(rows.select(*one, F.lit(0).alias("band")), short.select(*one), k)
    )


def _ranked(base: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the best of ``base`` (bucket, band, id, vector) in the buckets of ``asked`` (bucket, id, vector)."""
    # One row for each corner of each table and band of norms.
    blocks = F.broadcast(
        base.groupBy("bucket", "band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        .join(asked.groupBy("bucket").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), "bucket")
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    keys = ["bucket", "band", "b", "q"]
    base = base.join(blocks, ["bucket", "band"]).select("bucket", "band", "id", "vector", one("blocks").alias("b"), every("query_blocks").alias("q"))
    band = F.col("band").alias("band")  # a column of its own, as that of ``blocks`` comes from ``base``
    asked = asked.join(blocks, "bucket").select("bucket", band, "id", "vector", every("blocks").alias("b"), one("query_blocks").alias("q"))

    def lists(query: np.ndarray, ids: list, scores: list) -> pd.DataFrame:
        return pd.DataFrame({"query_id": query, "ids": pd.Series(ids, dtype=object), "scores": pd.Series(scores, dtype=object)})

    def rank(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if found.empty or queries.empty:
            return lists(np.zeros(0, np.int64), [], [])
        query, near, score = _best(queries["id"].to_numpy(), np.stack(queries["vector"]), found["id"].to_numpy(), np.stack(found["vector"]), k)
        own, first = np.unique(query, return_index=True)
        cut = np.sort(first)
        return lists(query[cut], np.split(near, cut[1:])[: len(own)], np.split(score, cut[1:])[: len(own)])

    found = base.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(rank, "query_id long, ids array<long>, scores array<double>")
    lists_of_query = found.groupBy("query_id").agg(F.collect_list(F.struct("ids", "scores")).alias("lists"))
    merged = lists_of_query.select("query_id", F.flatten("lists.ids").alias("ids"), F.flatten("lists.scores").alias("scores"))

    def merge(frames):
        for frame in frames:
            for query, ids, scores in zip(frame["query_id"], frame["ids"], frame["scores"]):
                own, first = np.unique(ids, return_index=True)
                order = np.lexsort((own, -scores[first]))[:k]
                yield pd.DataFrame({"query_id": query, "rank": np.arange(1, len(order) + 1), "vec_id": own[order], "score": scores[first][order]})

    return merged.mapInPandas(merge, "query_id long, rank int, vec_id long, score double")
