"""Components equal those of a dense eigensolver; whitened vectors have unit covariance."""

import numpy as np
import pytest

from ledgerflow.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("size, wanted", [(3, 16), (40, 16), (300, 16)])
def test_components_equal_a_dense_solver(size, wanted):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.sort(rng.uniform(0, 1, size))[::-1] * 1e6
    matrix = (basis * values) @ basis.T
    products = []

    def product(x):
        products.append(x.shape)
        return matrix @ x

    found, vectors = leading_components(product, size, wanted)
    wanted = min(size, wanted)
    assert np.allclose(found, values[:wanted], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size * values[0]
    assert np.allclose(np.abs((vectors * basis[:, :wanted]).sum(axis=0)), 1, atol=1e-12)
    assert len(products) < 120


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    points = 1_000_000 + (rng.normal(size=(300, 6)) * [90, 50, 30, 20, 9, 0]).astype(int)
    rows = [(i, p.tolist(), "x", 1) for i, p in enumerate(points)]
    rows += [(1_000 + i, points[0].tolist(), None, 2) for i in range(200)]  # a frequent vector
    rows += [(5_000, None, "x", 1), (5_001, [], "x", 1), (5_002, [1, 2], "x", 1)]
    frame = spark.createDataFrame(rows, "vec_id INT, x ARRAY<BIGINT>, component STRING, n INT")
    found = whiten(frame, components=16).collect()
    distinct = np.unique(points, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    assert len(found) == 500 * 5  # the sixth dimension doesn't vary
    assert {r.n for r in found} == {n}
    table = np.zeros((300, 5))
    for r in found:
        if r.vec_id < 300:
            table[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == ((n * points[r.vec_id] - total) ** 2).sum()
    _, once = np.unique(points, axis=0, return_index=True)
    assert np.allclose(np.cov(table[once].T, bias=True), np.eye(5), atol=1e-10)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    shares = dict((r.component, r.explained) for r in found)
    assert np.allclose([shares[i + 1] for i in range(5)], (values / values.sum())[:5])
    assert max(r.identity_error for r in found) < 1e-10


def test_nothing_to_whiten(spark):
    schema = "vec_id BIGINT, x ARRAY<BIGINT>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], schema)).count() == 0
