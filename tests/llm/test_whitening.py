"""Whitening against NumPy's eigenvectors of the full covariance matrix."""

import numpy as np
import pytest

from msgledger.llm import whitening
from msgledger.llm.jacobi_davidson import leading_eigenvectors


@pytest.mark.parametrize("size, wanted", [(12, 12), (64, 32), (300, 6), (500, 20)])
def test_leading_eigenvectors_are_exact(size, wanted):
    rng = np.random.default_rng(size)
    rows = rng.standard_normal((2 * size, size)) * np.linspace(1, 2, size)
    matrix = rows.T @ rows / len(rows)
    values, vectors = leading_eigenvectors(lambda block: matrix @ block, size, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-12)


def test_equal_eigenvalues():
    values, vectors = leading_eigenvectors(lambda block: np.vstack([2 * block[:5], block[5:]]), 40, 8)
    assert np.allclose(values, [2] * 5 + [1] * 3)
    assert np.allclose(vectors.T @ vectors, np.eye(8))


def test_whitened_vectors_match_full_covariance(spark):
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((400, 10)) * np.arange(1, 11) + 1_000_000
    # Odd rows that take no part: nothing, no entries, a null, infinity, another length.
    odd = [None, [], [None] * 10, [float("inf")] + [0.0] * 9, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate([*rows.tolist(), *odd])],
                                  "vec_id long, vector array<double>, whitened string").repartition(7)
    vectors = whitening.usable_vectors(table)
    model = whitening.fit(vectors, 4)
    got = {r.vec_id: r.whitened for r in whitening.whiten(vectors, model).collect()}
    assert sorted(got) == list(range(400)) and model.n == 400
    centred = rows - rows.mean(axis=0)
    values, components = np.linalg.eigh(np.cov(centred.T, bias=True))
    expected = centred @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([got[i] for i in range(400)])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    assert np.allclose(model.variances / model.total_variance, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert whitening.identity_error(vectors, model) < 1e-10


def test_flat_and_empty_input(spark):
    schema = "vec_id long, vector array<double>"
    assert whitening.fit(whitening.usable_vectors(spark.createDataFrame([], schema))) is None
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], schema)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[], [], []]
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(5)], schema)
    assert len(whitening.fit(line).variances) == 1
