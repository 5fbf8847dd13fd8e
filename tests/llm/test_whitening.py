"""Whitening against a dense eigendecomposition. All vectors are made up for the test."""

import numpy as np
import pytest

from hirelake.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int, x string").repartition(3)


def test_whitened_rows_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 24)) * np.linspace(1, 3, 24)
    vectors[:130] = vectors[0]                                              # a third are copies
    rows = [(i, v.tolist(), 1, None) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [None] * 24), (502, [float("nan")] * 24), (503, [float("-inf")] * 24)]
    short = (None, vectors[9][:20].tolist(), None, "")
    got = whitening.whiten(table(spark, [*rows, *((i, v, 0, "") for i, v in odd), short, rows[3]])).collect()

    last = np.append(vectors[9][:20], np.zeros(4))
    x = np.floor(64 * np.vstack([vectors, last])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = (n * fit - sums).T @ (n * fit - sums) / n ** 3
    values, basis = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    want = (n * x - sums) / n @ basis[:, :16] / np.sqrt(values[:16])
    assert len(got) == 16 * (400 + 2)
    signs = {}
    for r in got:
        i, c = 400 if r["vec_id"] is None else r["vec_id"], r["component"] - 1
        sign = signs.setdefault(c, np.sign(want[5, c]) * next(np.sign(o["whitened"]) for o in got if (o["vec_id"], o["component"]) == (5, c + 1)))
        assert r["whitened"] == pytest.approx(sign * want[i, c], abs=1e-11)
        assert (r["n"], r["deviation"]) == (n, sum(int(d) ** 2 for d in n * x[i] - sums))
        assert r["explained"] == pytest.approx(values[c] / np.trace(covariance), rel=1e-12) and r["identity_error"] < 1e-12


def test_tables_without_variance(spark):
    same = [(i, [1.0, 2.0], 0, "") for i in range(5)]
    for rows in ([], same, [(1, None, 0, "")], [(1, [], 0, "")]):
        assert whitening.whiten(table(spark, rows)).count() == 0
    flat = whitening.whiten(table(spark, [*same, (9, [3.0, 2.0], 0, "")])).collect()
    assert {(r["component"], round(abs(r["whitened"]), 12)) for r in flat} == {(1, 1.0)}


@pytest.mark.parametrize("size, k", [(60, 16), (300, 8), (5, 5)])
def test_eigenpairs_from_products_alone(size, k):
    rows = np.random.default_rng(size).normal(size=(2 * size, size)) * np.linspace(1, 2, size)
    matrix = rows.T @ rows / len(rows)
    values, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, size, k)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=1e-13, atol=0)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-13 * values[0]
