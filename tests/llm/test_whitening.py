"""Whitening against numpy's eigenvectors and exact integers, on small rows made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from helixframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string, whitened int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Correlated vectors with repeats, and odd ones that take no part."""
    rng = np.random.default_rng(3)
    usual = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).astype(np.float32)
    usual[:, 5] = usual[:, 0]  # one direction without variance
    usual[50:150] = usual[50]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [math.nan] + [1.0] * 5, [math.inf] + [0.0] * 5, [1e30] * 6]
    return [*usual.tolist(), *odd]


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_whitened_vectors_match_numpy(spark, vectors, offset):
    fitted = whitening.fit_whitening(table(spark, vectors), scale=64, offset=offset)
    whole = np.floor(np.array(vectors[:300], float) * 64).astype(int)
    covariance = np.cov(whole.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert fitted.count == 300 and len(fitted.variances) == 5
    assert np.allclose(fitted.variances, values[::-1][:5], rtol=1e-10) and math.isclose(fitted.total_variance, np.trace(covariance), rel_tol=1e-12)
    assert np.allclose(np.abs(fitted.components.T @ axes[:, ::-1][:, :5]), np.eye(5), atol=1e-8)
    rows = {r.vec_id: r for r in whitening.whiten(table(spark, vectors), fitted).collect()}
    assert sorted(rows) == list(range(300))
    sums = whole.sum(axis=0).tolist()
    for i in (0, 60, 299):
        assert int(rows[i].deviation) == sum((300 * x - s) ** 2 for x, s in zip(whole[i].tolist(), sums))
        assert np.allclose(rows[i].whitened, (whole[i] - whole.mean(axis=0)) @ fitted.components / np.sqrt(fitted.variances), atol=1e-9)
    assert whitening.identity_error(table(spark, vectors), fitted) < 1e-9


@pytest.mark.parametrize("few", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, few):
    """Without variance there are no components, without vectors no rows."""
    fitted = whitening.fit_whitening(table(spark, few))
    rows = whitening.whiten(table(spark, few), fitted).collect()
    assert [(int(r.deviation), r.whitened) for r in rows] == [(0, []) for v in few if v]
    assert whitening.identity_error(table(spark, few), fitted) == 0


def test_products_stay_exact_beyond_floating_point():
    large = np.array([[2**40 + 1, -3], [7, 2**41 - 1]])
    exact = [[sum(int(row[i]) * int(row[j]) for row in large) for j in range(2)] for i in range(2)]
    assert whitening.whole_products(large).tolist() == exact
    assert whitening.whole_products(large % 100).tolist() == ((large % 100).T @ (large % 100)).tolist()


def test_small_variances_keep_their_digits():
    """A graded matrix, on which plain diagonalisation loses the small eigenvalues."""
    scales = np.array([1e5, 1.0, 1e-1], np.longdouble)
    matrix = np.array([[1, 0.5, 0.1], [0.5, 1, 0.3], [0.1, 0.3, 1]], np.longdouble) * np.outer(scales, scales)
    _, variances = whitening.principal_components(matrix)
    assert math.isclose(math.prod(variances), float(np.linalg.det(np.array([[1, 0.5, 0.1], [0.5, 1, 0.3], [0.1, 0.3, 1]])) * np.prod(scales) ** 2), rel_tol=1e-9)
