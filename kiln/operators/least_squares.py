"""Least squares without squaring: each task reduces its rows to a small triangle.

Normal equations lose half of all digits when columns nearly repeat each other. Here every task
replaces its rows ``[1, X, y]`` by the triangle R of their QR factorisation, which has the same
least-squares problem and one row for each column. Triangles stacked on each other reduce to one again, in
groups on the cluster and the last few on the driver, so neither size nor number of rows matters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.stats import regularized_incomplete_beta
from kiln.session import ship_package

STACK_ROWS = 8192
FAN_IN = 64
SMALLEST_P = 1e-300


def triangle(rows: np.ndarray) -> np.ndarray:
    """R of the QR factorisation, with as many rows as columns."""
    k = rows.shape[1]
    if len(rows) < k:
        rows = np.vstack([rows, np.zeros((k - len(rows), k))])
    return np.linalg.qr(rows, mode="r")


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The triangle of all rows of a task, as rows."""
    held = None
    for batch in batches:
        for start in range(0, batch.num_rows, STACK_ROWS):
            part = batch.slice(start, STACK_ROWS).column("row").flatten()
            part = np.asarray(part).reshape(min(STACK_ROWS, batch.num_rows - start), -1)
            held = triangle(part if held is None else np.vstack([held, part]))
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.list_(pa.float64()))], ["row"])


def reduce_rows(df: DataFrame, columns: Sequence[str]) -> np.ndarray | None:
    """The triangle of ``[1, *columns]`` over all rows of ``df``; None without rows."""
    ship_package(df.sparkSession)
    row = F.array(F.lit(1.0), *(F.col(c).cast("double") for c in columns))
    small = df.select(row.alias("row")).mapInArrow(_reduce, "row array<double>")
    # A triangle a task is left; as many tasks again share them out until the driver can take the rest.
    small = small.repartition(FAN_IN).mapInArrow(_reduce, "row array<double>")
    found = [r["row"] for r in small.collect()]
    return triangle(np.array(found)) if found else None


@dataclass(frozen=True)
class Coefficients:
    """A fit with what says how far each coefficient can be trusted."""

    n: int
    intercept: float
    coef: np.ndarray
    std_error: np.ndarray
    t: np.ndarray
    p_value: np.ndarray
    vif: np.ndarray


def t_probability(t: float, dof: int) -> float:
    """Two-sided probability of a Student-t value; 0 where it is too small to tell."""
    p = regularized_incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))
    return p if p >= SMALLEST_P else 0.0


def fit_coefficients(df: DataFrame, features: Sequence[str], target: str) -> Coefficients:
    """Ordinary least squares with intercept, precise even where features nearly repeat each other.

    ``vif`` is 1 / (1 - R^2) of a feature regressed on the others. Fails where there are too few rows, or
    where a feature is an exact combination of others, as then nothing determines the coefficients.
    """
    r = reduce_rows(df, [*features, target])
    k = len(features) + 1
    n = 0 if r is None else int(round(float(r[0, 0] ** 2)))
    if n <= k:
        raise ValueError(f"{n} rows can't determine {k} coefficients and their errors")
    design, against = r[:k, :k], r[:k, k]
    if np.abs(np.diag(design)).min() <= np.finfo(float).eps * k * np.abs(design).max():
        raise ValueError("a feature is a combination of the others")
    beta = np.linalg.solve(design, against)
    inverse = np.linalg.inv(design[1:, 1:])  # without the intercept's row the columns are centred
    own = np.einsum("ij,ij->j", design[1:, 1:], design[1:, 1:])
    vif = own * np.einsum("ij,ij->i", inverse, inverse)
    error = np.sqrt(r[k, k] ** 2 / (n - k) * vif / own)
    with np.errstate(divide="ignore"):
        t = beta[1:] / error
    return Coefficients(n, float(beta[0]), beta[1:], error, t, np.array([t_probability(v, n - k) for v in t]), vif)
