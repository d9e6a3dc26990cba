"""Whitened vectors against numpy's eigenvectors of the covariance matrix."""

import numpy as np
import pytest

from eventflow.llm import whitening


def test_squared_singular_values_and_directions():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    for matrix in [rng.normal(size=(40, 40)), np.eye(5), np.diag([5.0, 5, 5, 1, 0]), np.diag([4.0] * 5 + [1.0] * 25) @ turn, np.zeros((3, 3)),
                   np.array([[1 / (i + j + 1) for i in range(12)] for j in range(12)]), np.array([[2.0]])]:
        diagonal, above, right = whitening.bidiagonal(matrix)
        values = whitening.squared_singular_values(diagonal**2, above**2)
        want = np.linalg.svd(matrix, compute_uv=False) ** 2
        assert np.allclose(values, want, atol=1e-13 * (want[0] or 1))
        found = right @ whitening.directions(diagonal, above, values[:4])
        assert np.allclose(found.T @ found, np.eye(found.shape[1]), atol=1e-12)
        assert np.allclose(found.T @ matrix.T @ matrix @ found, np.diag(values[:4]), atol=1e-12 * (want[0] or 1))


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0.5) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, whitened double")


@pytest.mark.parametrize("partitions", [3, 150])
def test_whitened_rows_match_eigenvectors(spark, partitions):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        # many partitions have their triangles reduced in groups
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rows = whitening.whiten(table(spark, data + data[:50] + odd)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    x = np.floor(256 * np.array(data + data[:50])).astype(np.int64)
    fitted = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    n, centred = len(fitted), x - fitted.mean(axis=0)
    assert len(rows) == 4 * len(x)
    got = {(r.vec_id, r.component): r for r in rows}
    for c in range(1, 5):
        white = np.array([got[i, c].whitened for i in range(len(x))])
        want = centred @ vectors[:, -c] / values[-c] ** 0.5
        assert np.allclose(white, want if white @ want > 0 else -want, atol=1e-8)
        assert abs(got[0, c].explained - values[-c] / values.sum()) < 1e-10
    assert [int(got[i, 1].deviation) for i in range(len(x))] == ((n * x - fitted.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9


def test_few_or_equal_vectors(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    rows = whitening.whiten(table(spark, [[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]])).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9)), r.explained) for r in rows) == [(i, 1, 1.0, 1.0) for i in range(3)]
    large = whitening.whiten(table(spark, [[1e14, 0.0], [-1e14, 0.0]])).collect()
    assert {int(r.deviation) for r in large} == {(2 * 256 * 10**14) ** 2}
