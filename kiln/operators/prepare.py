"""Table preparation: missing cells, mean and mode filling, standardisation.

Statistics are fitted by one aggregate pass and applied as literal column
expressions, so applying them is a narrow projection inside whole-stage
codegen. NaN is treated as missing everywhere (Spark's ``avg`` would
otherwise propagate it).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cleaned(col: str | Column) -> Column:
    """The value as double; NaN and text that is not a number turn into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.try_cast("double"), F.lit(None).cast("double"))


def is_missing(col: str | Column) -> Column:
    return cleaned(col).isNull()


def one_hot(value: Column, width: int, first: int = 0) -> Column:
    """``width`` numbers, 1 at the place of ``value`` counted from ``first`` and 0 elsewhere; a value out of range has no 1."""
    return F.transform(F.sequence(F.lit(first), F.lit(first + width - 1)), lambda k: F.when(k == value, 1.0).otherwise(0.0))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns of ``df`` in schema order, minus ``exclude``."""
    skip = {c.lower() for c in exclude}
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name.lower() not in skip]


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Text that does not parse as a number becomes NULL."""
    return df.select(*[F.col(c).try_cast("double").alias(c) if c in cols else F.col(c)
                       for c in df.columns])


@dataclass(frozen=True)
class ColumnStats:
    """Fitted statistics of one column over the rows they were fitted on."""
    name: str
    rows: int
    present: int
    mean: float | None
    var_present: float | None

    @property
    def filled_std(self) -> float | None:
        """Population std of the column after filling missing cells with the mean."""
        if self.present == 0 or self.var_present is None:
            return None
        return (self.present / self.rows * self.var_present) ** 0.5

    @property
    def scale(self) -> float | None:
        s = self.filled_std
        if s is None:
            return None
        return s if s > 0 else 1.0


def fit_column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, ColumnStats]:
    """Count, mean and population variance of the present cells, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = cleaned(c)
        aggs += [F.count(v).alias(f"a{i}"), F.avg(v).alias(f"m{i}"), F.var_pop(v).alias(f"v{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: ColumnStats(c, row["_rows"], row[f"a{i}"], row[f"m{i}"], row[f"v{i}"])
            for i, c in enumerate(cols)}


def fill_mean_expr(col: str, stats: ColumnStats) -> Column:
    """The cell, or the fitted mean where it is missing (NULL if all were missing)."""
    mean = F.lit(stats.mean).cast("double")
    return F.coalesce(cleaned(col), mean)


def standardized_expr(col: str, mean: float | None, scale: float | None,
                      missing_as_zero: bool = False) -> Column:
    """``(x - mean)/scale``; a missing cell gives 0 when ``missing_as_zero``."""
    if mean is None or scale is None:
        return F.lit(None).cast("double")
    z = (cleaned(col) - F.lit(float(mean))) / F.lit(float(scale))
    return F.coalesce(z, F.lit(0.0)) if missing_as_zero else z


def fill_and_standardize(df: DataFrame, cols: Sequence[str],
                         stats: dict[str, ColumnStats], keep: Sequence[str] = ()) -> DataFrame:
    """Fill by mean, then ``(x - mean)/std_pop`` (scale 1 for a constant column)."""
    out = [F.col(k) for k in keep]
    for c in cols:
        s = stats[c]
        if s.mean is None:
            out.append(F.lit(None).cast("double").alias(c))
        else:
            out.append(((fill_mean_expr(c, s) - F.lit(s.mean)) / F.lit(s.scale)).alias(c))
    return df.select(*out)


def mode_value(df: DataFrame, col: str):
    """Most frequent non-null value; the smallest (by code point) wins a tie.

    Counting is a partial aggregate over distinct values; the pick is a top-1
    ordered take, which keeps one candidate per partition. None if all null.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(col)).limit(1).collect()
    return top[0][col] if top else None
