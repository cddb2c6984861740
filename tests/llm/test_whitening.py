"""Eigenpairs and whitened vectors against numpy's own solver. All vectors are made up for these tests."""

import numpy as np
import pytest

from jobfold.llm import eigen, whitening


def matrix(values, seed=0):
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return basis * values @ basis.T


@pytest.mark.parametrize("values", [
    [5.0], [3.0, 3.0], np.zeros(6), np.ones(9), 0.7 ** np.arange(40), [9, 9, 9, 9 - 1e-9, 4, 4, 1, 0, 0, 0, 0, -3], 1e9 / np.arange(1, 65),
])
def test_leading_eigenpairs(values):
    a = matrix(np.array(values, float))
    found, vectors = eigen.leading_eigenpairs(a, 8)
    want = np.linalg.eigvalsh(a)[::-1][:8]
    scale = np.abs(values).max() or 1
    assert np.allclose(found, want, rtol=0, atol=1e-13 * scale * len(a))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-11)
    assert np.allclose(a @ vectors.T, vectors.T * found, atol=1e-11 * scale)


def test_matrix_that_is_diagonal_already():
    found, vectors = eigen.leading_eigenpairs(np.diag([1.0, 7.0, 7.0, 3.0]), 3)
    assert np.allclose(found, [7, 7, 3]) and np.allclose(np.abs(vectors[2]), [0, 0, 0, 1])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 12)) * 0.8 ** np.arange(12)).astype(np.float32).tolist()
    good += [good[0]] * 3 + [good[5][:7], []]
    odd = [None, [float("nan")] * 12, [1.0, float("inf")], [0.5, None]]
    rows = [(i, v, "clash", i) for i, v in enumerate(good + odd)] + [(None, good[1], "clash", 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string, n int").repartition(4)
    x = np.array([np.r_[v, np.zeros(12 - len(v))] for v in [*good, good[1]]])
    x = np.floor(np.float64(x) * 1024).astype(int) + 100_000
    n, keys = len(x), [*range(len(good)), None]
    apart = x - x.mean(0)
    values, basis = np.linalg.eigh(apart.T @ apart / n)
    want = apart @ basis[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = whitening.whitened_components(vectors).collect()
    assert len(found) == 8 * n and {r.vec_id for r in found} == set(keys)
    table = {(r.vec_id, r.component): r for r in found}
    signs = np.sign([table[0, k + 1].whitened * want[0, k] for k in range(8)])
    for i, key in enumerate(keys):
        for k in range(8):
            r = table[key, k + 1]
            assert abs(r.whitened * signs[k] - want[i, k]) < 1e-8 and abs(r.explained - values[::-1][k] / values.sum()) < 1e-12
            assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))
    assert 0 <= found[0].identity_error < 1e-9
    model = whitening.fit(vectors)
    kept = whitening.whiten(vectors, model)
    assert kept.columns == ["vec_id", "embedding", "n", "whitened", "deviation"] and kept.where("whitened IS NULL").count() == len(odd)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
