"""Whitening against a dense eigenvalue solver, and its solver on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from orderstar.llm import whitening


def matrices():
    chance = np.random.default_rng(3)
    turn = np.linalg.qr(chance.normal(size=(40, 40)))[0].T
    deficient = chance.normal(size=(90, 6))
    deficient[:, 2], deficient[:, 4] = 0, deficient[:, 5]
    yield chance.normal(size=(500, 32))
    yield np.eye(8)
    yield np.diag(np.array([5, 5, 5, 5] + [1] * 36, float)) @ turn
    yield np.diag(np.array([5, 5 - 1e-13, 5 - 2e-13, 3] + [1] * 36, float)) @ turn
    yield np.diag(10.0 ** -np.arange(40)) @ turn
    yield np.diag(np.ones(3), 1)
    yield deficient
    yield np.zeros((10, 5))
    yield chance.normal(size=(3, 6))


@pytest.mark.parametrize("rows", list(matrices()))
def test_directions_are_singular_vectors(rows):
    squares, found = whitening.principal_directions(np.linalg.qr(rows, mode="r"), 6)
    exact = np.linalg.svd(rows, compute_uv=False) ** 2
    scale = exact.max() or 1.0
    assert np.abs(squares[: len(exact)] - exact).max() <= 1e-14 * scale
    assert np.abs(found.T @ found - np.eye(found.shape[1])).max() <= 1e-12
    assert np.abs(rows.T @ (rows @ found) - found * squares[: found.shape[1]]).max() <= 1e-13 * scale


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def test_whitened_rows_equal_a_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 50)
    monkeypatch.setattr(whitening, "TRIANGLES", 2)
    chance = np.random.default_rng(4)
    vectors = (chance.normal(size=(400, 7)) * [9, 6, 4, 2, 1, 1, 1]).astype("float32").tolist()
    bad = [None, [], [None] * 7, [1.0] * 6 + [float("nan")], [1.0] * 6 + [float("inf")], [1.0] * 3]
    given = table(spark, vectors + vectors[:90] * 2 + bad).repartition(6)
    found = {(r.vec_id, r.component): r for r in whitening.whiten(given).collect()}
    x = np.floor(np.array(vectors, "float64") * 256).astype("int64")
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(axis=0)
    centred = np.unique(x, axis=0) - sums / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    values, turned = values[::-1], turned[:, ::-1]
    assert len(found) == 4 * (400 + 180)
    for k in range(4):
        wanted = (x - sums / n) @ turned[:, k] / np.sqrt(values[k])
        got = np.array([found[i, k + 1].whitened for i in range(400)])
        assert min(np.abs(got - wanted).max(), np.abs(got + wanted).max()) < 1e-10
        assert found[400, k + 1].whitened == found[0, k + 1].whitened
        assert found[0, k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-12)
    assert [found[i, 1].deviation for i in range(400)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert found[0, 1].n == n and found[0, 1].identity_error < 1e-10


def test_tables_without_variance(spark):
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    rows = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(rows) == 6
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {(1, 0, None, None, None)}
