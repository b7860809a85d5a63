"""Whitening against the eigenvectors of the whole covariance, on vectors made up for the test."""

import numpy as np
import pytest

from recordprep.llm.whitening import fit, whiten

VECTORS = "key string, vector array<bigint>"


@pytest.mark.parametrize("size", [5, 60])
def test_components_are_those_of_the_covariance(spark, size):
    rng = np.random.default_rng(size)
    spread = 40 * 0.9 ** np.arange(size)
    x = (rng.normal(size=(300, size)) * spread @ np.linalg.qr(rng.normal(size=(size, size)))[0]).astype(int) + 1_000_000
    rows = [(str(i), v.tolist()) for i, v in enumerate(x)]
    odd = [("copy", x[0].tolist())] * 40 + [(None, x[1].tolist()), ("null", None), ("gap", [None] * size), ("short", [1]), ("empty", [])]
    vectors = spark.createDataFrame(rows + odd, VECTORS)
    model = fit(vectors, components=4)
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(0)
    centred = (n * np.unique(x, axis=0) - sums) / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    assert model.n == n and (model.sums == sums).all() and model.identity_error < 1e-9
    assert np.allclose(model.variances, variances[::-1][:4], rtol=1e-10) and np.isclose(model.total, variances.sum())

    found = whiten(vectors, model).collect()
    assert len(found) == len(rows) + 41
    values = np.array([r.whitened for r in found])
    own = np.array([r.vector for r in found])
    want = (n * own - sums) / n @ components[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(values * np.sign((values * want).sum(0)), want, atol=1e-8)
    assert [r.deviation for r in found] == [sum((n * a - b) ** 2 for a, b in zip(v, sums.tolist())) for v in own.tolist()]


def test_directions_without_variance_are_left_out(spark):
    line = spark.createDataFrame([("a", [i, 2 * i, 7]) for i in range(9)], VECTORS)
    assert {len(r.whitened) for r in whiten(line, fit(line)).collect()} == {1}
    point = line.limit(1)
    assert [r.whitened for r in whiten(point, fit(point)).collect()] == [[]]


def test_no_vectors(spark):
    none = spark.createDataFrame([("a", None)], VECTORS)
    assert fit(none) is None
    assert whiten(none, None).columns == ["key", "vector", "deviation", "whitened"] and whiten(none, None).count() == 0
