"""Whitening of made-up vectors, against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from dockline.llm.jacobi_davidson import leading_eigenpairs, minres
from dockline.llm.jobs import whitened_embeddings
from dockline.llm.whitening import whiten, whole_numbers


@pytest.mark.parametrize("size, wanted, rank", [(1, 1, 1), (2, 5, 2), (17, 16, 17), (64, 16, 64), (64, 16, 5), (200, 8, 200)])
def test_eigenpairs_are_those_of_a_dense_solver(size, wanted, rank):
    rows = np.random.default_rng(size).standard_normal((size, rank))
    matrix = rows @ rows.T
    values, vectors = leading_eigenpairs(matrix.__matmul__, size, wanted)
    expected = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.allclose(values, expected, rtol=0, atol=1e-12 * expected[0])
    assert abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_inner_solver():
    rng = np.random.default_rng(3)
    half, right = rng.standard_normal((12, 12)), rng.standard_normal((12, 3))
    matrix = half + half.T  # neither positive nor negative definite
    assert np.allclose(matrix @ minres(matrix.__matmul__, right, 12), right, atol=1e-6)


def test_whitening_against_plain_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.standard_normal((3000, 20)) @ rng.standard_normal((20, 20))).astype(np.float32)
    vectors[1000:] = vectors[0]  # two thirds are copies of one row
    odd = [None, [], [1.0] * 19, [None] + [1.0] * 19, [float("nan")] + [1.0] * 19, [float("inf")] + [1.0] * 19]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    found, fit = whiten(table.select("vec_id", whole_numbers("embedding", 64, 1_000_000).alias("x")), "x", 4)
    found = {r.vec_id: r.whitened for r in found.collect()}
    assert set(found) == set(range(3000))

    whole = np.floor(64 * vectors.astype(float)) + 1_000_000
    distinct = np.unique(whole, axis=0)
    assert (fit.rows, fit.sums) == (len(distinct), distinct.sum(0).astype(int).tolist())
    centred = distinct - distinct.mean(0)
    covariance = centred.T @ centred / len(distinct)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (whole - distinct.mean(0)) @ axes / np.sqrt(values)
    got = np.array([found[i] for i in range(3000)])
    assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-8)
    assert np.isclose(fit.total_variance, np.trace(covariance)) and fit.identity_error < 1e-10


def test_few_or_no_vectors(spark, tmp_path):
    for name, rows, expected in (("none", [], 0), ("null", [(1, None, 3)], 0), ("alike", [(1, [1.0, 2.0], 0)] * 3, 0),
                                 ("line", [(1, [1.0, 2.0], 0), (1, [2.0, 4.0], 0), (None, [3.0, 6.0], None)], 3)):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        found = whitened_embeddings(spark, str(tmp_path / name)).collect()
        assert len(found) == expected, name
    assert sorted(r.deviation for r in found) == [0, 3 * 3 * 5 * 64 * 64, 3 * 3 * 5 * 64 * 64]
    assert all(r.component == 1 and r.n == 3 and np.isclose(r.explained, 1) for r in found)
