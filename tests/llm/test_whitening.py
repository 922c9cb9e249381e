"""Whitening against a full eigendecomposition, over vectors invented for the test."""

import numpy as np
import pytest

from campuslens.llm.whitening import leading_directions, minres, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_minres_solves_an_indefinite_system():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    matrix = turn @ np.diag([-3, -1, *range(1, 11)]) @ turn.T
    right = rng.normal(size=(12, 2))
    assert np.allclose(matrix @ minres(lambda v: matrix @ v, right, 12), right)


@pytest.mark.parametrize("values", [np.linspace(1, 1.2, 90), np.r_[np.ones(85), 5, 5, 5, 7, 1e6], np.r_[np.zeros(88), 1, 2]])
def test_directions_of_close_equal_and_missing_variances(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(90, 90)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, axes = leading_directions(lambda v: matrix @ v, 90, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-13 * values.max())
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-13 * values.max()
    assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-13)


def test_whitened_positions_match_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 12)) * np.r_[3, 2, 1.5, 1.2, np.ones(8)] + 5).astype(np.float32)
    vectors = np.vstack((vectors, vectors[:40], vectors[:1].repeat(100, 0)))
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] * 12, [1.0, 2.0]]
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)] + [(1000 + i, v, "old") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = whiten(table).orderBy("vec_id", "component").toPandas()
    assert list(found.component[:4]) == [1, 2, 3, 4]

    x = np.floor(256 * vectors.astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert len(found) == 4 * len(vectors) and (found.n == n).all()
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert (found.deviation.to_numpy().reshape(-1, 4) == ((n * x - sums) ** 2).sum(axis=1)[:, None]).all()
    assert np.allclose(found.explained[:4], values / np.trace(np.cov(distinct.T, bias=True))) and found.identity_error.max() < 1e-10


def test_vectors_without_spread_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, None)], "vec_id long, embedding array<float>")
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 0.0]) for i in range(5)], "vec_id long, embedding array<float>")).collect()
    assert len(line) == 5 and {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
