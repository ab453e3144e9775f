import math

import numpy as np
import pytest

from tallyfs.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("values", [[5, 3, 2, 1], [4, 4, 4, 1, 1], [7], [2, 1], [1e9, 1, 1e-9, 0], [3, 3 - 1e-9, 3 - 2e-9, 1], [0, 0, 0],
                                    list(range(60, 0, -1))])
def test_leading_components(values):
    q, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values),) * 2))
    matrix = q * values @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 5)
    k, size = min(5, len(values)), max(values) or 1
    assert np.abs(found - values[:k]).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size


def test_diagonal_matrix_with_equal_entries():
    found, vectors = leading_components(np.diag([2.0, 5, 5, 1]), 3)
    assert np.allclose(found, [5, 5, 2]) and np.allclose(vectors.T @ vectors, np.eye(3))
    assert np.allclose(np.diag([2.0, 5, 5, 1]) @ vectors, vectors * found)


def test_same_as_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(300, 6)) @ np.diag([90, 50, 30, 9, 4, 0]) @ rng.normal(size=(6, 6)) + 1_000_000)
    # made-up rows, one of them repeated, and some that can't take part
    rows = [(i, [float(v) for v in r], 1) for i, r in enumerate(x)] + [(7, [float(v) for v in x[7]], 1)]
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 6, 1), (903, [math.nan] * 6, 1), (904, [math.inf] + [1.0] * 5, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(5)
    got = whiten(df, count=3, scale=1).collect()
    x = np.vstack([x, x[7]])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 3 * 301
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(np.abs(values[::-1]))
    signs = {}
    for r in got:
        want = expected[r.vec_id, r.component - 1]
        if abs(want) > 1e-3:
            assert signs.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(abs(r.whitened) - abs(want)) < 1e-8
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-12
        assert r.n == 301 and r.identity_error < 1e-9
    exact = {r.vec_id: int(r.deviation) for r in got}
    sums = [sum(int(v) for v in column) for column in x.T]
    assert all(exact[i] == sum((301 * int(v) - s) ** 2 for v, s in zip(x[i], sums)) for i in range(300))


def test_deviations_beyond_64_bits(spark):
    df = spark.createDataFrame([(1, [1 << 40, 0]), (2, [-(1 << 40), 3]), (3, [5, 1])], "vec_id long, embedding array<long>")
    got = {r.vec_id: int(r.deviation) for r in whiten(df, scale=1).where("component = 1").collect()}
    assert got == {i: (3 * a - 5) ** 2 + (3 * b - 4) ** 2 for i, a, b in [(1, 1 << 40, 0), (2, -(1 << 40), 3), (3, 5, 1)]}


def test_nothing_to_whiten(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    same = spark.createDataFrame([(1, [2.0, 1.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    assert whiten(none).count() == 0 and whiten(same).count() == 0
    one = whiten(same.union(same.selectExpr("9L", "array(3f, 1f)"))).collect()
    assert {r.component for r in one} == {1} and abs(one[0].explained - 1) < 1e-12
