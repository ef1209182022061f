"""Hard negatives and whitening against brute force on small random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope.llm import hard_negatives, queries, whitening

KIND = "vec_id long, embedding array<float>, label int, n string, planes string"
BROKEN = [(9001, None, 1), (9002, [float("nan")] + [1.0] * 11, 1), (9003, [None] + [1.0] * 11, 2), (9004, [float("-inf")] + [1.0] * 11, 2)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], KIND)


def wanted_negatives(rows, anchors, positives=5, negatives=10):
    x = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v, _ in rows}
    label, out = {i: y for i, _, y in rows}, []
    for a in anchors:
        scored = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for bar, positive in [s for s in scored if label[s[1]] == label[a]][:positives]:
            fits = [s for s in scored if label[s[1]] != label[a] and 30 * -bar <= 100 * -s[0] <= 90 * -bar][:negatives]
            out += [(a, positive, rank, i, -bar, -score) for rank, (score, i) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 12)) * 0.4 + 0.3
    x[50:150] = x[50]  # many ties
    label = np.where(np.arange(400) < 250, 1, np.arange(400) % 4)
    rows = [(i, v.tolist(), int(y)) for i, (v, y) in enumerate(zip(x.astype(np.float32), label))] + [(500, [0.0] * 12, 7)]
    odd = [*BROKEN, (9005, [1.0] * 12, None), (None, [1.0] * 12, 1), rows[3], rows[20]]  # the last two repeat
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    got = hard_negatives.hard_negatives(table(spark, rows + odd), F.col("vec_id") % 20 == 0)
    want = wanted_negatives(rows, [i for i, _, _ in rows if i % 20 == 0])
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 200


def test_scores_from_bit_planes_are_exact():
    rng = np.random.default_rng(3)
    for size in (3, 300, 1 << 28):
        a, b = rng.integers(-size, size, (5, 11)), rng.integers(-size, size, (40, 11))
        planes = hard_negatives.bit_planes(b, int(b.min()), int(b.max() - b.min()).bit_length())
        padded = np.pad(b, ((0, 0), (0, 5)))
        assert (hard_negatives.inner_products(a, planes, int(b.min())) == b @ a.T).all() and padded.shape[1] == 8 * planes.shape[2]


def test_whitened_components_equal_a_direct_computation(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) + 5).astype(np.float32)
    x[:, 11] = x[:, 10]  # two equal dimensions: one component does not vary
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)] + [(7, x[7].tolist(), None)]
    got = whitening.whitened(table(spark, rows + BROKEN + [(9005, [1.0], 1)]), components=32).collect()
    whole = np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64) + 1_000_000
    n, centred = len(rows), whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == n * 11 and {r["n"] for r in got} == {n} and {r["vec_id"] for r in got} == set(range(300))
    deviation = ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(1, 12):
        own = [r for r in got if r["component"] == k and r["vec_id"] != 7]
        want = (centred @ vectors[:, -k] / np.sqrt(values[-k]))[[r["vec_id"] for r in own]]
        z = np.array([r["whitened"] for r in own])
        assert min(np.abs(z - want).max(), np.abs(z + want).max()) < 1e-8
        assert own[0]["explained"] == pytest.approx(values[-k] / values.sum())
    assert all(int(r["deviation"]) == int(deviation[r["vec_id"]]) for r in got) and 0 <= got[0]["identity_error"] < 1e-9


def test_tables_that_give_no_vectors(spark):
    same = [(i, [1.0, 2.0], 1) for i in range(5)]
    for rows in ([], BROKEN, same):
        assert whitening.whitened(table(spark, rows)).count() == 0
    for rows in ([], BROKEN, same[:1], same):
        assert hard_negatives.hard_negatives(table(spark, rows), F.lit(True)).count() == 0


def test_query_of_whitened_vectors(spark, small):
    got = queries.whitened_vectors(spark, small)
    assert dict(got.dtypes)["deviation"] == "bigint" and got.agg(F.max("component"), F.max("identity_error")).first()[0] == 32
