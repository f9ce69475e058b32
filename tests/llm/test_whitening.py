"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from textrate.llm.whitening import count_below, leading_eigenvectors, tridiagonal, whiten_vectors


@pytest.mark.parametrize("values", [[3.0], [2, 1], [5, 5, 5, 5, 1, 1], np.geomspace(1, 1e-9, 40), [1] * 30, [7, 0, 0, 0]])
def test_eigenvectors(values):
    values = np.array(values, float)
    q, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))
    matrix, k = q * values @ q.T, min(16, len(values))
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, k)
    assert np.allclose(found, np.sort(values)[::-1][:k], atol=1e-14 * values.max() * len(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    diagonal, side, turn = tridiagonal(matrix)
    assert np.allclose(turn @ (np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)) @ turn.T, matrix, atol=1e-13)
    assert count_below(diagonal, side, np.array([-1.0, values.max() + 1])).tolist() == [0, len(values)]


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 20)) * np.geomspace(3, 0.2, 20) + 5
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(300 + i, x[7].tolist(), "y") for i in range(40)]  # copies count once
    bad = [(900, None, ""), (901, []), (902, [None] * 20), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (905, [1.0])]
    docs = spark.createDataFrame([*rows, *((*r, "")[:3] for r in bad)], "vec_id long, embedding array<double>, component string")
    found = whiten_vectors(docs.repartition(3), 16).orderBy("vec_id", "component").toPandas()
    assert found.vec_id.tolist() == [i for i in range(340) for _ in range(16)] and set(found.n) == {300}

    steps = np.floor(64 * np.stack([r[1] for r in rows])).astype(int) + 1_000_000
    points = np.unique(steps, axis=0)
    sums = points.sum(axis=0)
    centred = points - sums / len(points)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(points))
    want = (steps - sums / len(points)) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(-1, 16)), np.abs(want), atol=1e-8)
    assert np.allclose(found.explained[:16], values[::-1][:16] / values.sum())
    assert [int(d) for d in found.deviation[::16]] == [int(((300 * s - sums) ** 2).sum()) for s in steps]
    assert found.identity_error.max() < 1e-9


def test_vectors_without_spread_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whiten_vectors(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], schema)).collect()
    assert {r.component for r in line} == {1} and len(line) == 9
    far = whiten_vectors(spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [0.0, 1.0])], schema)).collect()
    assert len(far) == 3 and max(r.deviation for r in far) > 1 << 62
