"""Linear regression jobs that read the county table once and work on its sums.

See :mod:`kiln.operators.masked_sums` for how means, fits and test errors follow from them.
"""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.hashing import hash32
from kiln.operators.lasso import lasso_cv_from_gram
from kiln.operators.least_squares import fit_coefficients
from kiln.operators.masked_sums import LinearFit, MaskedSums, fit_linear, masked_sums, standardised
from kiln.operators.prepare import cleaned, fill_and_standardize, fit_column_stats
from kiln.operators.ranking import rank_by_hash
from kiln.operators.regression import linear_expr
from kiln.operators.screening import screen_features, selected_features
from kiln.plans.county import (KEY, LINEAR_MODEL, PREDICTED, SPLIT_SEED, TARGET, candidate_features, current_rows, current_rows_of,
                               labelled, linear_prediction, model_inputs, split_column, unlabelled, write_predictions)
from kiln.plans.county_models import SCALER, saved_regressors, squared_errors
from kiln.session import cut_lineage, new_run_dir, read_table, work_area
from kiln.sources import model_store

SPLITS = ("train", "val", "test")


def _constant_groups(rows: DataFrame, by: str) -> set:
    """Values of ``by`` whose rows all have the same target."""
    same = rows.groupBy(by).agg((F.min(TARGET) == F.max(TARGET)).alias("same"))
    return {r[by] for r in same.where("same").collect()}


def county_yearly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For each report year, the linear job trained on all earlier years and tested on that year.

    Screening, means for missing cells, scales and coefficients come from the earlier years alone.
    One row for each year that has labelled rows and earlier ones: ``report_year, n_train, n_test, features,
    mse, r2, baseline_mse``. Without a feature that passes the screen the mean is predicted.
    """
    rows = labelled(current_rows(spark, root))
    names = candidate_features(rows)
    rows = cut_lineage(rows.select("report_year", TARGET, *names))
    years = sorted(masked_sums(rows, names, TARGET, "report_year").items())
    constant = _constant_groups(rows, "report_year")
    out = []
    for before, (year, test) in zip(accumulate(sums for _, sums in years), years[1:]):
        chosen = before.select()
        columns, _, _ = standardised(before, before.filled()[:, chosen])
        mse, r2, _, baseline = fit_linear(before, columns).errors(test, year in constant)
        out.append((year, before.n, test.n, [names[i] for i in chosen], mse, r2, baseline))
    return spark.createDataFrame(out, "report_year int, n_train long, n_test long, features array<string>, mse double, "
                                      "r2 double, baseline_mse double")


def principal_axes(covariance: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` unit eigenvectors with the largest eigenvalues, as columns; the largest entry of each is positive."""
    axes = np.linalg.eigh(covariance)[1][:, ::-1][:, :k]
    return axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1.0, 1.0)


def _kept_by_l1(folds: list[MaskedSums], columns: np.ndarray) -> np.ndarray:
    """Which columns keep a weight under the L1 penalty that predicts the held-out folds best."""
    one = np.eye(len(columns))[:, :1]
    design = np.column_stack([one, columns, folds[0].target()])
    return lasso_cv_from_gram([design.T @ fold.cells @ design for fold in folds], columns.shape[1]).coef != 0


def county_linear_train_reduced(spark: SparkSession, root: str, k: int = 2, folds: int = 5, out: str | None = None) -> DataFrame:
    """The linear job on reduced features, a row for each way to reduce them: ``method, features, mse, r2, adj_r2``.

    ``pca`` takes the first ``k`` principal components of the screened features, ``l1`` those that
    cross-validated L1-penalised regression keeps, and ``pca_l1`` the components that it keeps. Each model is saved below
    ``out`` as ``linear_county_<method>`` with what :func:`reduced_prediction` needs for new rows.
    """
    rows = labelled(current_rows(spark, root))
    names = candidate_features(rows)
    rows = cut_lineage(rows.select(KEY, TARGET, split_column().alias("split"), hash32(SPLIT_SEED, F.col(KEY)).alias("hash"), *names))
    n = rows.count()
    split = sum((F.when(F.col("split") == s, i).otherwise(0) for i, s in enumerate(SPLITS)), F.lit(0))
    fold = F.floor((F.col("rank") - 1) * folds / max(n, 1))
    ranked = rank_by_hash(rows, "hash", KEY, n).select(TARGET, (split * folds + fold).alias("part"), "split", *names)
    sums = masked_sums(ranked, names, TARGET, "part")
    by_split = {s: _total(v for part, v in sums.items() if part // folds == i) for i, s in enumerate(SPLITS)}
    by_fold = [_total(v for part, v in sums.items() if part % folds == f) for f in range(folds)]
    every = _total(sums.values())
    chosen = every.select() if every else []
    if not chosen:
        raise ValueError("no feature passed the screen; nothing to fit")
    train, test = _total(s for s in (by_split["train"], by_split["val"]) if s), by_split["test"]
    if train is None or test is None:
        raise ValueError("too few labelled rows for a training and a test part")
    constant = "test" in _constant_groups(rows, "split")

    inputs = every.filled()[:, chosen]
    features = [names[i] for i in chosen]
    by_fold = [f for f in by_fold if f]
    axes = principal_axes(every.covariance(inputs, inputs), k)
    components = np.array([f"pca_{i}" for i in range(axes.shape[1])])
    kept, kept_axes = _kept_by_l1(by_fold, inputs), _kept_by_l1(by_fold, inputs @ axes)
    ways = {"pca": (axes, components), "l1": (np.eye(len(chosen))[:, kept], np.array(features)[kept]),
            "pca_l1": (axes[:, kept_axes], components[kept_axes])}
    out = out or new_run_dir(spark, "county_linear_train_reduced")
    result = []
    for method, (reduction, labels) in ways.items():
        columns, means, scales = standardised(every, inputs @ reduction)
        fit = fit_linear(train, columns)
        mse, r2, adj_r2, _ = fit.errors(test, constant)
        result.append((method, labels.tolist(), mse, r2, adj_r2))
        model_store.save_version(
            spark, os.path.join(out, "models"), f"linear_county_{method}",
            {"features": None, "fill_mean": every.means()[chosen], "reduction": reduction, "scaler_mean": means,
             "scaler_scale": scales, "coef": fit.coefs, "intercept": [fit.intercept]},
            names={"features": features, "fill_mean": features, "coef": labels.tolist()})
    return spark.createDataFrame(result, "method string, features array<string>, mse double, r2 double, adj_r2 double")


def _sums_by_split(rows: DataFrame) -> tuple[dict[str, MaskedSums | None], MaskedSums | None]:
    """Sums of the candidate measures over each part of the split of labelled rows, and over all of them."""
    names = candidate_features(rows)
    part = sum((F.when(split_column() == s, i).otherwise(0) for i, s in enumerate(SPLITS)), F.lit(0))
    sums = masked_sums(cut_lineage(rows.select(TARGET, part.alias("part"), *names)), names, TARGET, "part")
    return {s: sums.get(i) for i, s in enumerate(SPLITS)}, _total(sums.values())


def _linear_tensors(every: MaskedSums, chosen: list[int], fit: LinearFit, scales: np.ndarray) -> tuple[dict, dict]:
    """Tensors of a linear model and the names that go with them."""
    names = [every.names[i] for i in chosen]
    values = {"features": None, "scaler_mean": every.means()[chosen], "scaler_scale": scales, "coef": fit.coefs,
              "intercept": [fit.intercept]}
    return values, {t: names for t in ("features", "scaler_mean", "scaler_scale", "coef")}


def county_threshold_tune(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The linear model at every correlation threshold that changes its features, fitted on the training rows.

    Gives ``n_features, corr_threshold, features, val_mse, test_mse, chosen``; the lowest validation error is
    chosen, of equal ones that of the greater threshold. The chosen model is saved below ``out`` with its threshold.
    """
    by_split, every = _sums_by_split(labelled(current_rows(spark, root)))
    candidates = every.screen() if every else []
    if not candidates:
        raise ValueError("no measure passes the rules for missing cells and significance; nothing to tune")
    train, val, test = (by_split[s] for s in SPLITS)
    if not (train and val and test):
        raise ValueError("too few labelled rows for all parts of the split")
    trials = []
    for threshold in sorted({abs(r) for _, r in candidates}, reverse=True):
        chosen = [i for i, r in candidates if abs(r) >= threshold]
        columns, _, scales = standardised(every, every.filled()[:, chosen])
        fit = fit_linear(train, columns)
        trials.append((val.mean_square(fit.residual), -threshold, test.mean_square(fit.residual), chosen, fit, scales))
    best = min(trials, key=lambda t: t[:2])
    values, names = _linear_tensors(every, *best[3:])
    model_store.save_version(spark, os.path.join(out or new_run_dir(spark, "county_threshold_tune"), "models"), LINEAR_MODEL,
                             values | {"corr_threshold": [-best[1]]}, names)
    found = [(len(chosen), -minus, [every.names[i] for i in chosen], val_mse, test_mse, trial is best)
             for trial in trials for val_mse, minus, test_mse, chosen, *_ in [trial]]
    return spark.createDataFrame(found, "n_features int, corr_threshold double, features array<string>, val_mse double, "
                                        "test_mse double, chosen boolean")


def county_model_refresh(spark: SparkSession, root: str, store: str | None = None, out: str | None = None) -> DataFrame:
    """Retrain the linear model, keep the better of it and the newest saved one, and score all new rows with that.

    Both are judged on the test rows of the split. A retrained model that wins is added to the tensor table ``store``,
    whose models count as saved ones next time; those already saved are never changed. Both errors and the decision are
    appended to a run log. Gives ``record_id, retrained`` and the prediction; with ``out`` predictions are written there
    in front of the original columns.
    """
    records, tensors = read_table(spark, root, "county_records"), read_table(spark, root, "model_tensors")
    home = store or os.path.join(new_run_dir(spark, "county_model_refresh"), "models")
    try:
        tensors = tensors.unionByName(spark.read.schema(model_store.TENSOR_SCHEMA).parquet(home).select(*tensors.columns))
    except AnalysisException:  # nothing was stored there yet
        pass
    current = current_rows_of(records)
    old, new = labelled(current), unlabelled(current)
    by_split, every = _sums_by_split(old)
    saved = saved_regressors(model_store.distinct_tensors(tensors), (LINEAR_MODEL,))[0][-1:]
    test, chosen = by_split["test"], every.select() if every else []
    errors = {"saved_mse": None, "retrained_mse": None}
    if saved and test:
        row = squared_errors(old.where(split_column() == "test"), TARGET, saved).first()
        errors["saved_mse"] = row["sse"] / row["n"]
    train = _total(s for s in (by_split["train"], by_split["val"]) if s)
    if chosen and train and test:
        columns, _, scales = standardised(every, every.filled()[:, chosen])
        fit = fit_linear(train, columns)
        errors["retrained_mse"] = test.mean_square(fit.residual)
    wins = errors["retrained_mse"] is not None and (errors["saved_mse"] is None or errors["retrained_mse"] < errors["saved_mse"])
    if not wins and not saved:
        raise ValueError("no model was saved, and none could be trained")
    if wins:
        values, names = _linear_tensors(every, chosen, fit, scales)
        version = model_store.save_version(spark, home, LINEAR_MODEL, values, names)
        tensors = spark.read.schema(model_store.TENSOR_SCHEMA).parquet(home)
    else:
        version = saved[0].version
    log = [(LINEAR_MODEL, version, errors["saved_mse"], errors["retrained_mse"], wins)]
    spark.createDataFrame(log, "model string, version string, saved_mse double, retrained_mse double, retrained boolean").coalesce(
        1).write.mode("append").parquet(work_area(spark, "run_log", "county_model_refresh") if store is None else f"{home}-log")
    scored = new.withColumn(PREDICTED, linear_prediction(new, tensors, version))
    if out:
        write_predictions(scored, records.columns, out)
    return scored.select(KEY, F.lit(wins).alias("retrained"), PREDICTED)


def county_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far new rows have moved from what the newest saved linear model was trained on, by year and feature.

    ``n, missing_ratio``, the shift of the mean and the spread, both in training deviations (null without a value), and
    ``effect``: what the feature adds to the year's mean prediction, a missing cell adding nothing.
    """
    model = model_store.load_latest(read_table(spark, root, "model_tensors"), LINEAR_MODEL, [*SCALER, "coef"])
    rows = unlabelled(current_rows(spark, root))
    parts = list(zip(model["features"].names, model_inputs(rows, model["features"].names), model["scaler_mean"].vals.tolist(),
                     model["scaler_scale"].vals.tolist(), model["coef"].vals.tolist()))
    sums = rows.groupBy("report_year").agg(F.count(F.lit(1)).alias("n"), *(
        F.struct(F.count(cleaned(c)).alias("present"), F.avg(cleaned(c)).alias("mean"), F.stddev_pop(cleaned(c)).alias("spread")).alias(f"s{i}")
        for i, (_, c, *_) in enumerate(parts)))
    features = [F.struct(F.lit(name).alias("feature"), (1 - F.col(f"s{i}.present") / F.col("n")).alias("missing_ratio"),
                         ((F.col(f"s{i}.mean") - mean) / scale).alias("shift"), (F.col(f"s{i}.spread") / scale).alias("spread"),
                         F.coalesce(coef * (F.col(f"s{i}.mean") - mean) / scale * F.col(f"s{i}.present") / F.col("n"), F.lit(0.0)).alias("effect"))
                for i, (name, _, mean, scale, coef) in enumerate(parts)]
    return sums.select("report_year", "n", F.explode(F.array(*features)).alias("f")).select("report_year", "f.feature", "n", *(
        f"f.{c}" for c in ("missing_ratio", "shift", "spread", "effect")))


def _total(parts) -> MaskedSums | None:
    total = None
    for part in parts:
        total = part if total is None else total + part
    return total


def reduced_prediction(df: DataFrame, model: model_store.LoadedModel) -> Column:
    """The prediction of a model saved by :func:`county_linear_train_reduced`; a missing cell counts as the mean."""
    centred = [F.coalesce(cleaned(c) - float(m), F.lit(0.0))
               for c, m in zip(model_inputs(df, model["features"].names), model["fill_mean"].vals)]
    reduced = [linear_expr(0.0, column, centred) for column in model["reduction"].array().T]
    scaled = [(x - float(m)) / float(s) for x, m, s in zip(reduced, model["scaler_mean"].vals, model["scaler_scale"].vals)]
    return linear_expr(model["intercept"].vals[0], model["coef"].vals, scaled)


def training_inputs(spark: SparkSession, root: str, with_columns: dict[str, Column] | None = None) -> tuple[DataFrame, list[str]]:
    """The linear job's training and validation rows, filled and standardised, with their features.

    ``with_columns`` adds measures after screening; they are filled and scaled like the others.
    """
    rows = labelled(current_rows(spark, root))
    rows = cut_lineage(rows.select(KEY, TARGET, *candidate_features(rows)))
    features = [r["feature"] for r in selected_features(screen_features(rows, TARGET, candidate_features(rows)))]
    if not features:
        raise ValueError("no feature passed the screen; nothing to fit")
    rows, features = rows.withColumns(with_columns or {}), [*features, *(with_columns or {})]
    scaled = fill_and_standardize(rows, features, fit_column_stats(rows, features), keep=[KEY, TARGET])
    return scaled.where(split_column() != "test"), features


def coefficient_report(rows: DataFrame, features: list[str], target: str = TARGET) -> DataFrame:
    """``feature, coef, std_error, t, p_value, vif`` of a linear fit on ``rows``; see :func:`fit_coefficients`."""
    fit = fit_coefficients(rows, features, target)
    columns = (fit.coef, fit.std_error, fit.t, fit.p_value, fit.vif)
    found = [(name, *map(float, values)) for name, *values in zip(features, *columns)]
    return rows.sparkSession.createDataFrame(
        found, "feature string, coef double, std_error double, t double, p_value double, vif double")


def county_coefficient_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each coefficient of the linear county model can be trusted."""
    return coefficient_report(*training_inputs(spark, root))
