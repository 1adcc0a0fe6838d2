"""Least squares on nearly collinear columns, against NumPy on the rows."""

import numpy as np
import pytest
from kiln.operators.least_squares import fit_coefficients, reduce_rows
from kiln.plans import county_linear


def table(spark, x, y, parts=5):
    rows = [(*map(float, r), float(v)) for r, v in zip(x, y)]
    names = [f"x{i}" for i in range(x.shape[1])]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*names, "y"])).repartition(parts), names


def test_any_number_of_tasks_gives_one_triangle(spark):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(50, 3)), rng.normal(size=50)
    whole = np.column_stack([np.ones(50), x, y])
    for parts in (1, 7, 80):
        df, names = table(spark, x, y, parts)
        r = reduce_rows(df, [*names, "y"])
        assert np.allclose(r.T @ r, whole.T @ whole)
    assert reduce_rows(df.where("false"), names) is None


def test_rows_that_determine_nothing_are_an_error(spark):
    x = np.arange(20.0).reshape(10, 2) % 7
    df, names = table(spark, np.column_stack([x, x.sum(axis=1)]), np.arange(10.0))
    with pytest.raises(ValueError, match="combination"):
        fit_coefficients(df, names, "y")
    with pytest.raises(ValueError, match="3 rows"):
        fit_coefficients(df.limit(3), names, "y")


def test_county_report_has_every_feature(spark, data_root):
    found = county_linear.county_coefficient_report(spark, f"{data_root}/sf0.001").collect()
    job = county_linear.training_inputs(spark, f"{data_root}/sf0.001")[1]
    assert [r.feature for r in found] == job and all(r.vif >= 1 and 0 <= r.p_value <= 1 for r in found)
