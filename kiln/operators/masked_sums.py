"""One pass of sums from which whole linear jobs follow, for any union of row groups.

For each group of rows Spark computes ``A'A``, where a row of ``A`` holds 1, every measure (0 where it is
missing), a mark for every measure that is present, and the target. Such matrices add up, so the
sums of "all years before 2023" or "all folds but one" cost no further pass over the rows.

Everything a linear job does to a row is a linear map of that row of ``A``: filling by a mean,
centring, scaling, rotating to principal components, leaving columns out, predicting. So means, correlations,
fits and test errors are products of small matrices, and no row is read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.stats import correlation_p_value
from kiln.operators.prepare import cleaned, fit_column_stats
from kiln.operators.regression import gram_matrices
from kiln.operators.screening import CORR_MIN, MISSING_MAX, P_MAX


@dataclass(frozen=True)
class MaskedSums:
    """``A'A`` of some rows. Measures and target are held in units near their own mean and spread."""

    names: tuple[str, ...]
    centres: np.ndarray  # of the measures, then the target
    units: np.ndarray
    cells: np.ndarray

    def __add__(self, other: MaskedSums) -> MaskedSums:
        return MaskedSums(self.names, self.centres, self.units, self.cells + other.cells)

    @property
    def n(self) -> int:
        return int(self.cells[0, 0])

    def target(self) -> np.ndarray:
        """The target as a map of ``A``, less its centre."""
        out = np.zeros(len(self.cells))
        out[-1] = self.units[-1]
        return out

    def filled(self) -> np.ndarray:
        """Maps (one column for each measure) to its value less its mean, which stands for missing cells."""
        p = len(self.names)
        present = self.cells[0, 1 + p:1 + 2 * p]
        means = self.cells[0, 1:1 + p] / np.where(present > 0, present, 1.0)
        out = np.zeros((len(self.cells), p))
        at = np.arange(p)
        out[1 + at, at] = self.units[:-1]
        out[1 + p + at, at] = -means * self.units[:-1]  # the mean goes only where there is a value
        return out

    def means(self) -> np.ndarray:
        """Mean of each measure's present cells."""
        p = len(self.names)
        present = self.cells[0, 1 + p:1 + 2 * p]
        return self.centres[:-1] + self.units[:-1] * self.cells[0, 1:1 + p] / np.where(present > 0, present, 1.0)

    def covariance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Population covariance of two (sets of) maps over the rows."""
        mean = self.cells[0] / self.n
        return a.T @ (self.cells / self.n - np.outer(mean, mean)) @ b

    def mean_square(self, a: np.ndarray) -> float:
        return float(a @ self.cells @ a / self.n)

    def mean(self, a: np.ndarray) -> np.ndarray:
        return self.cells[0] @ a / self.n

    def screen(self, missing_max: float = MISSING_MAX, p_max: float = P_MAX) -> list[tuple[int, float]]:
        """(measure, correlation with the target) of measures with few missing cells and a sure correlation.

        From the highest correlation to the lowest, ties by name.
        """
        p, filled, target = len(self.names), self.filled(), self.target()
        missing = 1 - self.cells[0, 1 + p:1 + 2 * p] / self.n
        spread = np.einsum("ij,ij->j", filled, (self.cells / self.n) @ filled)
        against, own = self.covariance(filled, target), float(self.covariance(target, target))
        found = []
        for i, name in enumerate(self.names):
            if missing[i] < missing_max and spread[i] > 1e-12 * self.units[i] ** 2 and own > 0:
                r = float(np.clip(against[i] / np.sqrt(spread[i] * own), -1, 1))
                chance = correlation_p_value(r, self.n)
                if chance is not None and chance < p_max:
                    found.append((-r, name, i))
        return [(i, -r) for r, _, i in sorted(found)]

    def select(self, corr_min: float = CORR_MIN) -> list[int]:
        """Measures that pass the screen and go with the target well enough."""
        return [i for i, r in self.screen() if abs(r) >= corr_min]


@dataclass(frozen=True)
class LinearFit:
    """Least squares on standardised columns; ``columns`` are maps whose mean over the fitted scale is zero."""

    intercept: float
    coefs: np.ndarray
    residual: np.ndarray  # target less prediction, as a map

    def errors(self, rows: MaskedSums, constant: bool) -> tuple[float, float | None, float | None, float]:
        """mse, R^2, adjusted R^2 and the error of the mean over ``rows``; R^2 is null for a ``constant`` target."""
        mse, target = rows.mean_square(self.residual), rows.target()
        baseline = 0.0 if constant else float(rows.covariance(target, target))
        r2 = 1 - mse / baseline if baseline > 0 else None
        left = rows.n - len(self.coefs) - 1
        return mse, r2, None if r2 is None or left <= 0 else 1 - (1 - r2) * (rows.n - 1) / left, baseline


def fit_linear(rows: MaskedSums, columns: np.ndarray) -> LinearFit:
    """Ordinary least squares with intercept on ``columns`` (maps); without columns, the mean."""
    target, one = rows.target(), np.eye(len(rows.cells))[0]
    coefs = np.zeros(0)
    if columns.shape[1]:
        coefs = np.linalg.lstsq(rows.covariance(columns, columns), rows.covariance(columns, target), rcond=None)[0]
    intercept = float(rows.mean(target) - rows.mean(columns) @ coefs)
    return LinearFit(intercept + float(rows.centres[-1]), coefs, target - columns @ coefs - intercept * one)


def standardised(rows: MaskedSums, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``columns`` with mean 0 and deviation 1 over ``rows`` (a constant one is only centred), and both figures."""
    means = rows.mean(columns)
    scales = np.sqrt(np.maximum(np.diag(rows.covariance(columns, columns)), 0.0)) if columns.shape[1] else np.zeros(0)
    scales = np.where(scales > 0, scales, 1.0)
    out = columns.copy()
    out[0] -= means
    return out / scales, means, scales


def masked_sums(df: DataFrame, names: Sequence[str], target: str, by: str) -> dict[int, MaskedSums]:
    """Sums for each value of the integer column ``by``, in two passes: one for centres and units, one for sums.

    Rows need a target. NaN and text that is no number count as missing.
    """
    stats = fit_column_stats(df, [*names, target])
    centres = np.array([stats[c].mean or 0.0 for c in [*names, target]])
    units = np.array([(stats[c].var_present or 0.0) ** 0.5 or 1.0 for c in [*names, target]])
    values = [F.coalesce((cleaned(c) - float(m)) / float(u), F.lit(0.0)) for c, m, u in zip([*names, target], centres, units)]
    columns = [*(v.alias(f"v{i}") for i, v in enumerate(values[:-1])),
               *(cleaned(c).isNotNull().cast("double").alias(f"m{i}") for i, c in enumerate(names))]
    marks = [f"v{i}" for i in range(len(names))] + [f"m{i}" for i in range(len(names))]
    grams = gram_matrices(df.select(F.col(by).alias("_by"), *columns, values[-1].alias("_target")), marks, "_target", by="_by")
    return {group: MaskedSums(tuple(names), centres, units, cells) for group, cells in grams.items()}
