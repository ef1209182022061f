"""Vector search and vector near-duplicates against brute force on random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope.llm import ann_search, embedding_dedup

KIND = "vec_id long, embedding array<float>, label int"
ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] + [1.0] * 15, 1), (9004, [None] + [1.0] * 15, 1), (9005, [float("inf")] + [1.0] * 15, 2)]


@pytest.fixture(scope="module")
def clustered():
    """Random vectors with groups of near copies and exact copies."""
    rng = np.random.default_rng(1)
    x = rng.standard_normal((900, 16)).astype(np.float32)
    for start, size in ((0, 60), (100, 3), (200, 2), (300, 150)):
        x[start : start + size] = x[start] + 0.15 * rng.standard_normal((size, 16)) * (np.arange(size) > 0)[:, None]
    x[400:420] = x[400]
    return x, np.arange(900) % 1 + (np.arange(900) > 700)


def test_search_finds_the_nearest(spark, clustered):
    x, _ = clustered
    x = x * np.linspace(0.5, 2, len(x))[:, None].astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] + ODD, KIND)
    got = ann_search.nearest(rows, F.col("vec_id") % 20 == 0, k=10).collect()
    scores, hits = x.astype(float) @ x.T.astype(float), 0
    for q in range(0, 900, 20):
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        assert np.allclose([scores[q, r["vec_id"]] for r in own], [r["score"] for r in own], rtol=0, atol=1e-9)
        best = sorted((-scores[q, i], i) for i in range(900) if i != q)[:10]
        hits += sum(r["score"] >= -best[-1][0] - 1e-9 for r in own)
    assert hits >= 0.95 * 450 and len({r["query_id"] for r in got}) == 45


def test_search_where_a_query_meets_only_itself(spark):
    one = spark.createDataFrame([(0, [1.0] * 16, 1)], KIND)
    assert ann_search.nearest(one, F.lit(True)).count() == 0
    few = spark.createDataFrame([(i, [float(i == j) for j in range(16)], 1) for i in range(8)], KIND)
    assert {r["query_id"] for r in ann_search.nearest(few, F.lit(True), probes=256).collect()} == set(range(8))


def test_search_with_one_long_vector_and_with_few_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 100
    x = x.astype(np.float32)
    table = lambda n: spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x[:n])], KIND)
    got = ann_search.nearest(table(3000), F.col("vec_id") % 20 == 0).collect()
    scores = x.astype(float) @ x.T.astype(float)
    np.fill_diagonal(scores, -np.inf)
    bar = np.sort(scores, axis=1)[:, -20]
    assert len(got) == 150 * 20
    assert sum(r["score"] >= bar[r["query_id"]] - 1e-9 for r in got) >= 0.9 * len(got)
    few = ann_search.nearest(table(21), F.lit(True)).collect()
    assert {(r["query_id"], r["vec_id"]) for r in few} == {(a, b) for a in range(21) for b in range(21) if a != b} and len(few) == 420


def test_links_and_groups_equal_brute_force(spark, clustered):
    x, label = clustered
    rows = spark.createDataFrame([(i, v.tolist(), int(label[i])) for i, v in enumerate(x)] + [(9000, x[0].tolist(), None)] + ODD, KIND)
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(rows, 0.93).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    least = np.arange(900)
    while True:
        wider = np.where(close, least[None, :], 900).min(axis=1)
        if (wider == least).all():
            break
        least = wider
    assert [got[i]["n_links"] for i in range(900)] == (close.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(900)] == least.tolist()
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(9000, 9006))


def test_small_groups_that_few_links_join_beside_a_large_one(spark):
    rng = np.random.default_rng(4)
    centre = np.zeros((3, 32))
    centre[0, 0], centre[1, :2], centre[2, 2] = 1, (0.925, np.sqrt(1 - 0.925**2)), 1
    x = np.repeat(centre, (20, 20, 600), axis=0) + 0.005 * rng.standard_normal((640, 32))
    x[5, 1] += 0.06  # the only one of the first group that is close enough to the second
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x.astype(np.float32))], KIND)
    got = {r["vec_id"]: r["component_id"] for r in embedding_dedup.near_duplicates(rows, 0.93).collect()}
    assert got == {i: 0 if i < 40 else 40 for i in range(640)}


def test_tables_without_a_usable_vector(spark):
    none, odd = spark.createDataFrame([], KIND), spark.createDataFrame(ODD, KIND)
    for rows in (none, odd):
        assert ann_search.nearest(rows, F.lit(True)).count() == 0
        assert embedding_dedup.near_duplicates(rows).where("n_links > 0").count() == 0
