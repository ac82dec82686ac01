"""Whitening against the eigenvectors of a plain covariance matrix in higher precision."""

import math

import numpy as np
import pytest

from ordermart.llm.whitening import whitened_components


def frame(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in r], "clash") for i, r in enumerate(rows)],
                                 "vec_id long, embedding array<double>, whitened string")


def check(spark, x, components):
    """Compare with eigenvectors, up to sign; ``x`` holds whole numbers."""
    got = sorted(whitened_components(frame(spark, x)).collect())
    n = len(x)
    exact = [[n * int(v) - int(s) for v, s in zip(row, x.sum(axis=0))] for row in x]
    centred = np.array(exact, float) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:components], basis[:, ::-1][:, :components]
    want = centred @ basis / np.sqrt(values)
    assert [(r.vec_id, r.component) for r in got] == [(i, c + 1) for i in range(n) for c in range(components)]
    made = np.array([r.whitened for r in got]).reshape(n, components)
    assert np.allclose(made * np.sign((made * want).sum(axis=0)), want, atol=1e-6)
    assert [r.deviation for r in got[::components]] == [sum(v * v for v in row) for row in exact]
    assert [r.explained for r in got[:components]] == pytest.approx(values / np.trace(centred.T @ centred / n), rel=1e-6)
    assert got[0].identity_error < 1e-9 and got[0].n == n
    return got


def test_far_from_zero_with_uneven_variances(spark):
    made = np.random.default_rng(1)
    check(spark, np.floor(made.normal(size=(500, 12)) * 10.0 ** np.linspace(4, 1, 12)) + 10_000_000, 8)


def test_dependent_and_constant_dimensions(spark):
    x = np.floor(np.random.default_rng(2).normal(size=(200, 4)) * [1000, 300, 100, 30]) + 100_000
    check(spark, np.column_stack((x, x[:, 0], x[:, 1] + x[:, 2], np.full(200, 7))), 4)


def test_unusable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (None, [0.0, 5.0]), (4, None), (5, []), (6, [1.0, None]),
            (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [1.0, 2.0, 3.0])]
    got = whitened_components(spark.createDataFrame(rows, "vec_id int, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert {r.n for r in got} == {4}


@pytest.mark.parametrize("rows", [[], [[1, 2]], [[5, 5]] * 3])
def test_nothing_varies(spark, rows):
    assert whitened_components(frame(spark, rows)).collect() == []
