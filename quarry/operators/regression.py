"""Least-squares fits of trip measures: closed form and gradient descent.

Every fit reads its rows once. A single aggregate gathers the count, means and
centred second moments (Spark's ``var_pop``/``covar_pop`` merge partial results
stably), and each gradient step then follows from those moments exactly: the sum of
squared residuals, the residual sum and the residual-weighted feature sums are all
quadratic forms of them. Fifty steps therefore cost one pass over the data instead of
fifty, and only a few numbers per feature reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def regression_sums(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, Σx, Σy, Σx², Σxy over the rows of ``df`` (sums are 0 when n = 0)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("sx"),
        F.coalesce(F.sum(y), F.lit(0.0)).alias("sy"),
        F.coalesce(F.sum(F.col(x) * F.col(x)), F.lit(0.0)).alias("sxx"),
        F.coalesce(F.sum(F.col(x) * F.col(y)), F.lit(0.0)).alias("sxy"),
    )


def fit_ols(df: DataFrame, x: str, y: str) -> DataFrame:
    """Closed-form least-squares line of ``y`` on ``x``: one row n, slope, intercept.

    slope = cov(x, y) / var(x) and intercept = mean(y) - slope * mean(x); both are null
    without rows or when ``x`` is constant. Centred moments are exactly 0 for a constant,
    which differences of sums of squares are not.
    """
    moments = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.covar_pop(x, y).alias("cov"),
    )
    slope = F.when(F.col("var_x") > 0, F.col("cov") / F.col("var_x"))
    return moments.select("n", slope.alias("slope"), (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"))


def centred_moments(df: DataFrame, features: Sequence[str], y: str) -> dict:
    """Count, means and centred sums of squares and products of features and target.

    Returns ``n``, ``mean_x`` (p,), ``mean_y``, ``sxx`` (p, p), ``sxy`` (p,) and
    ``syy`` as sums over rows (population covariance times n).
    """
    cols = list(features) + [y]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    k = len(cols)
    if n == 0:
        return {"n": 0, "mean_x": np.zeros(len(features))}
    means = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] * n
    p = len(features)
    return {
        "n": n,
        "mean_x": means[:p],
        "mean_y": float(means[p]),
        "sxx": cov[:p, :p],
        "sxy": cov[:p, p],
        "syy": float(cov[p, p]),
    }


def _residual_terms(m: dict, theta: np.ndarray, b: float) -> tuple[float, float, np.ndarray]:
    """Σr², Σr and Σx·r for residuals r = y - (θ·x + b), from centred moments."""
    n = m["n"]
    e = m["mean_y"] - float(theta @ m["mean_x"]) - b
    ssr = m["syy"] - 2.0 * float(theta @ m["sxy"]) + float(theta @ m["sxx"] @ theta) + n * e * e
    sum_r = n * e
    sum_xr = (m["sxy"] - m["sxx"] @ theta) + m["mean_x"] * sum_r
    return max(ssr, 0.0), sum_r, sum_xr


def linear_gd_history(moments: dict, lr: float = 1e-8, iters: int = 50) -> list[tuple]:
    """Gradient descent of y = m·x + b from zero; rows (iteration, slope, intercept, cost).

    cost_i = Σr² at the parameters in force at iteration i; for i < iters both
    parameters then move by lr·(2/n) times Σx·r and Σr of the same residuals.
    """
    rows = []
    theta = np.zeros(1)
    b = 0.0
    n = moments["n"]
    for i in range(iters + 1):
        if n == 0:
            rows.append((i, 0.0, 0.0, 0.0))
            continue
        ssr, sum_r, sum_xr = _residual_terms(moments, theta, b)
        rows.append((i, float(theta[0]), b, ssr))
        if i < iters:
            theta = theta + lr * (2.0 / n) * sum_xr
            b = b + lr * (2.0 / n) * sum_r
    return rows


def multi_gd_history(
    moments: dict,
    lr: float = 1e-8,
    iters: int = 50,
    on_rise: float = 1.05,
    on_fall: float = 0.95,
) -> list[tuple]:
    """Multi-feature gradient descent with an adaptive step, from zero.

    cost_i = Σr²/(2n). For i < iters: θ += lr·(1/n)·Σx·r and b += lr·(2/n)·Σr from the
    same residuals; then lr is multiplied by ``on_rise`` when cost_i exceeds the previous
    cost (which starts at 0), by ``on_fall`` when it is lower, and kept when equal.
    Rows: (iteration, *θ, intercept, step, cost) with the values in force at iteration i.
    """
    n = moments["n"]
    p = len(moments["mean_x"])
    theta = np.zeros(p)
    b = 0.0
    prev = 0.0
    rows = []
    for i in range(iters + 1):
        if n == 0:
            rows.append((i, *([0.0] * p), 0.0, lr, 0.0))
            continue
        ssr, sum_r, sum_xr = _residual_terms(moments, theta, b)
        cost = ssr / (2.0 * n)
        rows.append((i, *[float(t) for t in theta], b, lr, cost))
        if i < iters:
            theta = theta + lr * (1.0 / n) * sum_xr
            b = b + lr * (2.0 / n) * sum_r
            if cost > prev:
                lr *= on_rise
            elif cost < prev:
                lr *= on_fall
            prev = cost
    return rows


def fit_linear_gd(df: DataFrame, x: str, y: str, lr: float = 1e-8, iters: int = 50) -> DataFrame:
    """Cost history of the one-feature gradient descent as a DataFrame (iterations 0..iters)."""
    moments = centred_moments(df, [x], y)
    schema = StructType(
        [
            StructField("iteration", IntegerType()),
            StructField("slope", DoubleType()),
            StructField("intercept", DoubleType()),
            StructField("cost", DoubleType()),
        ]
    )
    return df.sparkSession.createDataFrame(linear_gd_history(moments, lr, iters), schema)


def fit_multi_gd(
    df: DataFrame,
    features: Sequence[str],
    y: str,
    lr: float = 1e-8,
    iters: int = 50,
    on_rise: float = 1.05,
    on_fall: float = 0.95,
) -> DataFrame:
    """History of the adaptive-step multi-feature gradient descent as a DataFrame."""
    moments = centred_moments(df, features, y)
    fields = [StructField("iteration", IntegerType())]
    fields += [StructField(f"theta_{f}", DoubleType()) for f in features]
    fields += [
        StructField("intercept", DoubleType()),
        StructField("step", DoubleType()),
        StructField("cost", DoubleType()),
    ]
    rows = multi_gd_history(moments, lr, iters, on_rise, on_fall)
    return df.sparkSession.createDataFrame(rows, StructType(fields))


def solve_least_squares(moments: dict, use: Sequence[int]) -> tuple[float, np.ndarray] | None:
    """Intercept and coefficients of the features ``use`` from centred moments, or None where the fit is not unique.

    Features are scaled to unit variance first, so the test for a redundant one does not
    depend on their units. Without features the intercept is the mean.
    """
    if not moments["n"]:
        return None
    use = list(use)
    if not use:
        return float(moments["mean_y"]), np.zeros(0)
    squares = moments["sxx"][np.ix_(use, use)]
    scale = np.sqrt(np.diag(squares))
    if not (scale > 0).all():
        return None
    correlation = squares / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] <= 1e-12:
        return None
    found = np.linalg.solve(correlation, moments["sxy"][use] / scale) / scale
    return float(moments["mean_y"] - found @ moments["mean_x"][use]), found


def prediction_errors(df: DataFrame, y: str, predictions: dict[str, Column]) -> dict[str, tuple[float | None, float | None]]:
    """Root mean square error and mean absolute error of each prediction over ``df``, in one pass; None without rows."""
    errors = {name: F.col(y) - predicted for name, predicted in predictions.items()}
    sums = [f(e).alias(f"{kind}_{i}") for i, e in enumerate(errors.values()) for kind, f in (("rmse", lambda e: F.sqrt(F.avg(e * e))), ("mae", lambda e: F.avg(F.abs(e))))]
    row = df.agg(F.count("*"), *sums).first()
    return {name: (row[f"rmse_{i}"], row[f"mae_{i}"]) for i, name in enumerate(errors)}
