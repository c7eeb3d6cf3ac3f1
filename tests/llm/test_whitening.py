"""Whitening against numpy's own eigenvectors, on small vectors with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from rosterflow.llm import whitening


@pytest.mark.parametrize(
    "matrix",
    [np.diag([3.0, 3, 3, 1, 0]), np.zeros((3, 3)), np.ones((4, 4)), np.diag([1, 1 + 1e-13, 1 - 1e-9, 0.5]), np.diag([5.0]), "many"],
    ids=str,
)
def test_eigenpairs(matrix):
    if isinstance(matrix, str):
        draw = np.random.default_rng(0).normal(size=(50, 90))
        matrix = draw @ draw.T
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    known = np.sort(np.linalg.eigvalsh(matrix))[::-1][:4]
    assert len(values) == (known > 1e-12 * max(1, known[0])).sum()
    assert np.allclose(values, known[: len(values)], rtol=1e-13, atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(1, known[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    for shift in (-1.0, 0.25, 2.0, 1e6):
        assert whitening.above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(300, 6)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.1])
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    rows += [(900, None, 1.0), (901, [], 1.0), (902, [float("inf")] * 6, 1.0), (903, [None] + [0.0] * 5, 1.0), (904, [-0.0] * 6, 1.0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, x double")
    model = whitening.fit(table, components=4, steps=256)
    x = np.floor(np.vstack([vectors, np.zeros(6)]) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    assert (model.n, model.sums) == (n, tuple(sums.tolist())) and model.identity_error < 1e-10
    found = {r[0]: r[1] for r in table.select("vec_id", whitening.whiten(model, table["embedding"])).collect()}
    assert all(found[i] is None for i in range(900, 904))
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = [found[i] for i in (*range(300), 904)]
    assert [r["deviation"] for r in got] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(np.abs([r["whitened"] for r in got]), np.abs(white), atol=1e-9)


def test_vectors_that_do_not_vary_and_huge_ones(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 5, "embedding array<double>")
    model = whitening.fit(same)
    assert model.n == 1 and len(model.values) == 0
    assert same.select(whitening.whiten(model, same["embedding"])["deviation"]).distinct().first()[0] == 0
    assert whitening.fit(same.where("false")) is None
    huge = spark.createDataFrame([([1e300, 0.0],), ([0.0, 1.0],)], "embedding array<double>")
    assert whitening.fit(huge).identity_error < 1e-6
