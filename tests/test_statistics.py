"""Screening statistics, fitting and scaling on small tables with known answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kiln.operators import prepare
from kiln.operators.lasso import lasso_cv_from_gram
from kiln.operators.regression import fit_least_squares, gram_matrices, regression_metrics


def small_xy(spark):
    return spark.createDataFrame([(i, float(i), y) for i, y in zip(range(1, 6), [2.0, 4.0, 5.0, 4.0, 5.0])],
                                 "id long, x double, y double")


def test_least_squares_and_metrics_known_answer(spark):
    df = small_xy(spark)
    intercept, coefs = fit_least_squares(df, ["x"], "y")
    assert intercept == pytest.approx(2.2) and coefs[0] == pytest.approx(0.6)
    scored = df.withColumn("pred", F.lit(intercept) + F.lit(coefs[0]) * F.col("x"))
    m = regression_metrics(scored, "y", "pred", 1).collect()[0]
    assert m["mse"] == pytest.approx(0.48)
    assert m["r2"] == pytest.approx(0.6)
    assert m["adj_r2"] == pytest.approx(0.466667, abs=1e-6)
    assert m["baseline_mse"] == pytest.approx(1.2)


def test_constant_target_leaves_r2_undefined(spark):
    df = spark.createDataFrame([(1.0, 3.0, 2.9), (2.0, 3.0, 3.1)], "x double, y double, pred double")
    m = regression_metrics(df, "y", "pred", 1).collect()[0]
    assert m["r2"] is None and m["adj_r2"] is None and m["baseline_mse"] == 0.0


def test_gram_matches_numpy_across_partitions(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    y = x @ [1.0, -2.0, 0.5] + 3.0 + rng.normal(scale=0.1, size=300)
    rows = [(int(i % 4), *map(float, x[i]), float(y[i])) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, y double").repartition(7)
    mats = gram_matrices(df, ["a", "b", "c"], "y", by="g")
    for g in range(4):
        sel = np.arange(300) % 4 == g
        a = np.column_stack([np.ones(sel.sum()), x[sel], y[sel]])
        assert np.allclose(mats[g], a.T @ a)


def test_lasso_small_penalty_approaches_least_squares(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    y = x @ [1.5, 0.0, -0.7] + rng.normal(scale=0.05, size=400)
    rows = [(int(i % 5), *map(float, x[i]), float(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "fold int, a double, b double, c double, y double")
    mats = gram_matrices(df, ["a", "b", "c"], "y", by="fold")
    res = lasso_cv_from_gram([mats[f] for f in range(5)], 3, n_alphas=50, eps=1e-4)
    ols = np.linalg.lstsq(np.column_stack([np.ones(400), x]), y, rcond=None)[0][1:]
    assert np.allclose(res.coef, ols, atol=0.05)
    assert abs(res.coef[1]) < 0.05


def test_coerce_and_fill_mean(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,), ("3",)], "v string")
    num = prepare.coerce_numeric(df, ["v"])
    stats = prepare.fit_column_stats(num, ["v"])
    vals = [r[0] for r in num.select(prepare.fill_mean_expr("v", stats["v"])).collect()]
    assert vals == [1.0, 2.0, 2.0, 3.0]


def test_standardize_population_std_and_constant(spark):
    df = spark.createDataFrame([(float(i), 7.0) for i in range(1, 6)], "a double, c double")
    stats = prepare.fit_column_stats(df, ["a", "c"])
    out = prepare.fill_and_standardize(df, ["a", "c"], stats).collect()
    assert [round(r["a"], 6) for r in out] == [-1.414214, -0.707107, 0.0, 0.707107, 1.414214]
    assert [r["c"] for r in out] == [0.0] * 5


def test_mode_smallest_wins_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert prepare.mode_value(df, "v") == "a"
    assert prepare.mode_value(df.where("v is null"), "v") is None


def test_text_that_is_no_number_counts_as_missing(spark):
    df = spark.createDataFrame([("1.5",), ("n/a",), (None,), ("NaN",)], "x string")
    assert [r["v"] for r in df.select(prepare.cleaned("x").alias("v")).collect()] == [1.5, None, None, None]
    assert prepare.fit_column_stats(df, ["x"])["x"].present == 1


def test_upsert_into_another_folder_writes_the_whole_table(spark, data_root, out_dir):
    from kiln.plans import county

    current = county.county_current_rows(spark, f"{data_root}/sf0.001", out=f"{out_dir}/a")
    county.upsert_into(spark, f"{out_dir}/a", current.limit(3), f"{out_dir}/b")
    assert spark.read.parquet(f"{out_dir}/b").count() == current.count()
