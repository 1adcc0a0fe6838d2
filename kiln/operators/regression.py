"""Least squares from one pass of Gram sums, and regression metrics.

The normal equations need only ``X'X`` and ``X'y`` (p+1 features with the
intercept), which one aggregate computes with partial sums on every
partition. The driver solves a (p+1)x(p+1) system: it never sees rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import ship_package

METRIC_COLUMNS = ["n", "mse", "r2", "adj_r2", "baseline_mse"]


def gram_matrices(df: DataFrame, features: Sequence[str], target: str,
                  by: str | None = None) -> dict:
    """``A'A`` for ``A = [1, x_1..x_p, y]``, per value of the ``by`` column.

    Each partition multiplies its Arrow batches with NumPy and emits one
    partial matrix per group as (group, cell, value) rows; a grouped sum
    combines the partials, so the driver receives (p+2)^2 numbers per group.
    The result holds X'X (with the intercept), X'y and y'y.
    """
    ship_package(df.sparkSession)
    cols = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    key = F.col(by).cast("long") if by else F.lit(0).cast("long")
    prepared = df.select(key.alias("_g"), *cols, F.col(target).cast("double").alias("_y"))
    k = len(features) + 2

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for g, part in pdf.groupby("_g", sort=False):
                a = np.empty((len(part), k))
                a[:, 0] = 1.0
                a[:, 1:] = part.drop(columns="_g").to_numpy(dtype=np.float64)
                m = a.T @ a
                acc[g] = acc[g] + m if g in acc else m
        for g, m in acc.items():
            yield pd.DataFrame({"_g": np.full(k * k, g, dtype=np.int64),
                                "cell": np.arange(k * k, dtype=np.int64), "v": m.reshape(-1)})

    cells = prepared.mapInPandas(partial, "_g long, cell long, v double")
    total = cells.groupBy("_g", "cell").agg(F.sum("v").alias("v")).collect()
    out: dict = {}
    for r in total:
        out.setdefault(r["_g"], np.zeros(k * k))[r["cell"]] = r["v"]
    return {g: m.reshape(k, k) for g, m in out.items()}


def solve_normal_equations(m: np.ndarray) -> np.ndarray:
    """Least-squares coefficients (intercept first) from an ``A'A`` matrix."""
    g, b = m[:-1, :-1], m[:-1, -1]
    beta, *_ = np.linalg.lstsq(g, b, rcond=None)
    return beta


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> tuple[float, list[float]]:
    """Ordinary least squares with intercept: (intercept, coefficients)."""
    mats = gram_matrices(df, features, target)
    if not mats:
        raise ValueError("no rows to fit")
    beta = solve_normal_equations(next(iter(mats.values())))
    return float(beta[0]), [float(v) for v in beta[1:]]


def linear_expr(intercept: float, coefs: Sequence[float], inputs: Sequence[Column]) -> Column:
    expr = F.lit(float(intercept))
    for c, x in zip(coefs, inputs):
        expr = expr + F.lit(float(c)) * x
    return expr


def regression_metrics(df: DataFrame, target: str, prediction: str, n_features: int,
                       by: Sequence[str] = ()) -> DataFrame:
    """n, MSE, R^2, adjusted R^2 and the mean-predictor MSE, per ``by`` group.

    R^2 is NULL for a constant target; adjusted R^2 is NULL when n - p - 1 <= 0.
    """
    y = F.col(target).cast("double")
    err = (y - F.col(prediction).cast("double")) ** 2
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"), F.var_pop(y).alias("baseline_mse")]
    base = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    r2 = F.when(F.col("baseline_mse") > 0, 1.0 - F.col("mse") / F.col("baseline_mse"))
    dof = F.col("n") - F.lit(n_features) - 1
    adj = F.when(dof > 0, 1.0 - (1.0 - F.col("r2")) * (F.col("n") - 1) / dof)
    return (base.withColumn("r2", r2).withColumn("adj_r2", adj)
            .select(*by, F.col("n").cast("long").alias("n"), "mse", "r2", "adj_r2", "baseline_mse"))
