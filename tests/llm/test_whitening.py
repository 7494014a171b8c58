"""Whitening against exact sums and a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from memberflow.llm.bidiagonal import bidiagonal, right_vectors, singular_squares
from memberflow.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, x string"


def matrices() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    plain = rng.normal(size=(200, 24))
    turned = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    holes = plain.copy()
    holes[:, [0, 7]] = 0
    return {
        "plain": plain, "graded": plain * 10.0 ** -np.arange(24), "holes": holes, "few rows": plain[:5], "equal": np.eye(9) * 3,
        "low rank": plain[:, :3] @ rng.normal(size=(3, 24)), "clusters": turned * np.repeat([5.0, 5 + 1e-12, 1.0], 8) @ turned.T,
        "one": plain[:, :1], "two": plain[:, :2],
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    m = matrices()[name]
    r = np.linalg.qr(np.vstack([m, np.zeros((m.shape[1],) * 2)]), mode="r")
    diagonal, upper, right = bidiagonal(r)
    squares, exact = singular_squares(diagonal, upper), np.linalg.svd(m, compute_uv=False)
    assert np.allclose(np.sqrt(squares)[: len(exact)], exact, rtol=1e-13, atol=1e-14 * exact[0])
    top = squares[: min(8, int((exact > 1e-12 * exact[0]).sum()))]
    vectors = right @ right_vectors(diagonal, upper, top)
    assert np.abs(vectors.T @ vectors - np.eye(len(top))).max() < 1e-13
    assert np.abs(r.T @ (r @ vectors) - vectors * top).max() < 1e-13 * top[0]


def test_whitened_components(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 12)) * np.linspace(0.2, 1, 12)).astype(np.float32)
    rows = [(n, v.tolist(), "clash") for n, v in enumerate(vectors)]
    # Made-up unusable vectors: null, null entry, not finite, empty, of another length.
    odd = [None, [None] * 12, [math.nan] * 12, [1.0] * 11 + [math.inf], [], [1.0]]
    rows += [(1000 + n, v, None) for n, v in enumerate(odd)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    exact = {i: sum(int(a) ** 2 for a in n * x[i] - sums) for i in range(n)}
    assert all(exact[i] == d for i, d in zip(found["vec_id"], found["deviation"]))
    for component, rows in found.groupby("component"):
        mine = rows.sort_values("vec_id")["whitened"].to_numpy()
        expected = centred @ directions[:, -component] / np.sqrt(values[-component])
        assert np.abs(mine - expected * np.sign(mine @ expected)).max() < 1e-9
        assert np.allclose(rows["explained"], values[-component] / values.sum(), rtol=1e-12)


def test_vectors_that_hardly_vary(spark):
    same = spark.createDataFrame([(n, [1.0, 2.0], "") for n in range(3)], SCHEMA)
    assert whitened_components(same).count() == 0 and whitened_components(same.limit(0)).count() == 0
    line = spark.createDataFrame([(n, [float(n), 2.0], "") for n in range(3)], SCHEMA)
    assert [r.whitened ** 2 for r in whitened_components(line).orderBy("vec_id").collect()] == pytest.approx([1.5, 0, 1.5])
