"""Whitening against NumPy's eigenvectors, and rows that cannot be whitened."""

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import whitening


def table(spark, vectors, kind="long"):
    rows = [(i, None if v is None else [None if x is None else (int(x) if kind == "long" else float(x)) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"id long, vector array<{kind}>")


def test_components_match_dense_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 4000)
    rng = np.random.default_rng(3)
    x = np.round(rng.standard_normal((400, 12)) @ np.diag(np.arange(40, 52)) @ rng.standard_normal((12, 12))) + 1_000_000
    df = table(spark, [*x, *x[:50], *[x[0]] * 30])
    fit = whitening.fit_whitening(df, "vector", components=5)
    assert fit.n == 400 and fit.sums == [int(s) for s in x.sum(0)]
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert np.allclose(fit.deviations**2, values[:5], rtol=1e-10)
    assert np.allclose(fit.explained, values[:5] / values.sum(), rtol=1e-10)
    assert np.allclose(np.abs(fit.components @ vectors[:, :5]), np.eye(5), atol=1e-8)
    assert fit.identity_error < 1e-9
    got = np.array([r.w for r in df.orderBy("id").select(whitening.whitened(F.col("vector"), fit).alias("w")).collect()])
    assert np.allclose(np.abs(got[:400]), np.abs(centred @ vectors[:, :5] / np.sqrt(values[:5])), atol=1e-6)


def test_equal_variances_are_all_found(spark):
    corners = [[s if i == d else 0 for i in range(6)] for d in range(6) for s in (-3, 3)]
    fit = whitening.fit_whitening(table(spark, corners), "vector")
    assert np.allclose(fit.deviations**2, 18 / 12) and len(fit.deviations) == 6
    assert np.allclose(fit.components @ fit.components.T, np.eye(6)) and fit.identity_error < 1e-9


def test_flat_directions_and_wide_ranges(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((60, 2)) * [1e4, 1.0]
    fit = whitening.fit_whitening(table(spark, np.column_stack([x, x.sum(1), np.full(60, 7.0)]), "double"), "vector")
    assert len(fit.deviations) == 2 and fit.identity_error < 1e-4


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0, 2.0, 3.0], [1.0, 5.0], [1.0, 5.0], [4.0, 2.0]]
    df = table(spark, odd, "double")
    assert [r.u for r in df.orderBy("id").select(whitening.usable(F.col("vector")).alias("u")).collect()] == [False] * 5 + [True] * 4
    fit = whitening.fit_whitening(df, "vector")
    assert fit.n == 2 and len(fit.deviations) == 1
    assert whitening.fit_whitening(df.where("id < 5"), "vector") is None
    one = whitening.fit_whitening(df.where("id in (6, 7)"), "vector")
    assert one.n == 1 and len(one.deviations) == 0
