"""County statistics jobs: current rows, screening, scaling, splits, linear and
feed-forward regression of the death-rate target.

Every job starts from the *current* rows of ``county_records``: one row per
``record_id``, the latest delivery winning (see :func:`current_rows`).
Functions named like the jobs take ``(spark, root)`` where ``root`` is the
folder holding the Parquet tables, and return a DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.hashing import hash32
from kiln.operators.latest import latest_per_key, merge_latest, nulls_lowest
from kiln.operators.nn_columns import batch_norm_exprs, dense_exprs, relu_exprs
from kiln.operators.prepare import (cleaned, fill_and_standardize, fit_column_stats,
                                    is_missing, mode_value, standardized_expr)
from kiln.operators.splits import nested_split, threshold_split
from kiln.operators.regression import fit_least_squares, linear_expr, regression_metrics
from kiln.operators.screening import CORR_MIN, MISSING_MAX, P_MAX, SCREEN_COLUMNS, screen_features, selected_features
from kiln.session import cut_lineage, new_run_dir, read_table, work_area
from kiln.sources import model_store

TARGET = "target_death_rate"
KEY = "record_id"
PREDICTED = "predicted_target_death_rate"
# Columns that are identifiers, times or text: never regression candidates.
NON_FEATURES = ["record_id", "report_year", "received_at", "target_death_rate",
                "geography", "binned_inc"]
# The six measures the saved county models use, in their stored order.
MODEL_FEATURES = ["pct_bach_deg25_over", "incidence_rate", "poverty_percent",
                  "pct_public_coverage_alone", "pct_hs25_over", "pct_employed16_over"]
SPLIT_SEED = 100
LINEAR_MODEL = "linear_county"
MLP_MODEL = "mlp_16_county"


# --------------------------------------------------------------------------- rows

def current_order() -> list[Column]:
    """Latest received_at wins; then larger target, then larger incidence (NULL lowest)."""
    return [F.col("received_at"), *nulls_lowest(TARGET), *nulls_lowest("incidence_rate")]


def current_rows_of(records: DataFrame) -> DataFrame:
    return latest_per_key(records, [KEY], current_order())


def upsert_current(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Fold later deliveries into an existing current table."""
    return merge_latest(current, arriving, [KEY], current_order())


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """One current row per record: re-deliveries and corrections merged."""
    return current_rows_of(read_table(spark, root, "county_records"))


def county_current_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current county table; with ``out`` it is also written there,
    bucketed by key so later deliveries can be upserted (see :func:`upsert_into`)."""
    cur = current_rows(spark, root)
    if out:
        write_current(cur, out)
    return cur


def write_current(current: DataFrame, path: str, buckets: int = 64) -> None:
    """Write a current table partitioned by a hash bucket of the key, so an upsert
    can rewrite only the buckets its arriving rows touch."""
    (current.withColumn("key_bucket", F.pmod(F.xxhash64(KEY), F.lit(buckets)))
     .repartition("key_bucket").write.mode("overwrite").partitionBy("key_bucket").parquet(path))


def upsert_into(spark: SparkSession, path: str, arriving: DataFrame, out_path: str,
                buckets: int = 64) -> None:
    """Merge ``arriving`` rows into the current table at ``path`` and write it to ``out_path``.

    Where both are the same folder, only the touched buckets are rewritten (dynamic partition
    overwrite). ``buckets`` must be the number the table was written with."""
    arriving = arriving.withColumn("key_bucket", F.pmod(F.xxhash64(KEY), F.lit(buckets)))
    touched = arriving.select("key_bucket").distinct()
    existing = spark.read.parquet(path).join(touched, "key_bucket", "left_semi")
    merged = latest_per_key(existing.unionByName(arriving), [KEY],
                            current_order()).withColumn(
        "key_bucket", F.pmod(F.xxhash64(KEY), F.lit(buckets)))
    if out_path != path:
        merged = merged.unionByName(spark.read.parquet(path).join(touched, "key_bucket", "left_anti"))
    (merged.repartition("key_bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("key_bucket").parquet(out_path))


def labelled(current: DataFrame) -> DataFrame:
    return current.where(F.col(TARGET).isNotNull() & ~F.isnan(TARGET))


def unlabelled(current: DataFrame) -> DataFrame:
    return current.where(F.col(TARGET).isNull())


def candidate_features(df: DataFrame) -> list[str]:
    """The numeric measure columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in NON_FEATURES]


def split_column(key: str = KEY, seed: int = SPLIT_SEED) -> Column:
    """train below u = 0.6, val below 0.8, test above: the fitting jobs' split."""
    return threshold_split(key, seed, [0.6, 0.8], ["train", "val", "test"])


# ------------------------------------------------------------------- screening

def county_feature_screen(spark: SparkSession, root: str) -> DataFrame:
    """Missingness, correlation with the target, its significance and the selection."""
    rows = labelled(current_rows(spark, root))
    return screen_features(rows, TARGET, candidate_features(rows)).select(*SCREEN_COLUMNS)


def county_fill_mode(spark: SparkSession, root: str) -> DataFrame:
    """binned_inc with missing values replaced by the most frequent value."""
    cur = cut_lineage(current_rows(spark, root).select(KEY, "binned_inc"))
    mode = mode_value(cur, "binned_inc")
    out = cur.select(KEY, F.coalesce(F.col("binned_inc"), F.lit(mode).cast("string"))
                     .alias("binned_inc"))
    return out


def county_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact 60/20/20 train/val/test sizes by hash rank of the record id."""
    return nested_split(labelled(current_rows(spark, root)), KEY, seed=SPLIT_SEED)


def county_standardize(spark: SparkSession, root: str, stats_path: str | None = None) -> DataFrame:
    """Mean-fill and standardise the six model features over all current rows.

    With ``stats_path`` the fitted means and scales are saved as a scaler model.
    """
    cur = cut_lineage(current_rows(spark, root).select(KEY, *MODEL_FEATURES))
    stats = fit_column_stats(cur, MODEL_FEATURES)
    if stats_path:
        model_store.save_version(
            spark, stats_path, "county_scaler",
            {"features": None,
             "scaler_mean": [stats[c].mean for c in MODEL_FEATURES],
             "scaler_scale": [stats[c].scale for c in MODEL_FEATURES]},
            names={t: MODEL_FEATURES for t in ("features", "scaler_mean", "scaler_scale")})
    return fill_and_standardize(cur, MODEL_FEATURES, stats, keep=[KEY])


def county_pca(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Projection on the top principal components of the mean-filled features."""
    rows = cut_lineage(labelled(current_rows(spark, root)).select(KEY, *MODEL_FEATURES))
    stats = fit_column_stats(rows, MODEL_FEATURES)
    filled = rows.select(KEY, *[F.coalesce(cleaned(c), F.lit(stats[c].mean)).alias(c)
                                for c in MODEL_FEATURES])
    p = len(MODEL_FEATURES)
    aggs = [F.covar_pop(MODEL_FEATURES[i], MODEL_FEATURES[j]).alias(f"c{i}_{j}")
            for i in range(p) for j in range(i, p)]
    cov_row = filled.agg(*aggs).collect()[0]
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = cov_row[f"c{i}_{j}"]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    centred = [F.col(c) - F.lit(stats[c].mean) for c in MODEL_FEATURES]
    projections = [sum((F.lit(float(comp[i])) * centred[i] for i in range(p)), F.lit(0.0))
                   .alias(f"pca_{j}") for j, comp in enumerate(comps)]
    return filled.select(KEY, *projections)


# ---------------------------------------------------------------- lasso (CV)

def county_lasso_select(spark: SparkSession, root: str, folds: int = 5, n_alphas: int = 100,
                        eps: float = 1e-3, seed: int = 7) -> DataFrame:
    """Cross-validated L1-penalised least squares over the standardised candidates.

    One Spark pass computes Gram sums per fold; the whole regularisation path
    and every fold's validation error follow from those small matrices.
    Returns one row per candidate: its coefficient at the chosen penalty
    (in standardised units), whether it is kept, and the chosen penalty.
    """
    from kiln.operators.lasso import lasso_cv_from_gram
    from kiln.operators.regression import gram_matrices
    rows = labelled(current_rows(spark, root))
    cands = candidate_features(rows)
    rows = cut_lineage(rows.select(KEY, TARGET, *cands))
    stats = fit_column_stats(rows, cands)
    usable = [c for c in cands if stats[c].mean is not None]
    z = fill_and_standardize(rows, usable, stats, keep=[KEY, TARGET])
    z = z.withColumn("fold", F.pmod(hash32(seed, F.col(KEY)), F.lit(folds)).cast("int"))
    per_fold = gram_matrices(z, usable, TARGET, by="fold")
    result = lasso_cv_from_gram([per_fold[f] for f in sorted(per_fold)], len(usable),
                                n_alphas=n_alphas, eps=eps)
    out = [(c, float(result.coef[i]), bool(result.coef[i] != 0.0), float(result.alpha),
            float(result.cv_mse)) for i, c in enumerate(usable)]
    schema = "feature string, coef double, selected boolean, alpha double, cv_mse double"
    return spark.createDataFrame(out, schema)


# -------------------------------------------------------------- linear models

def _fit_linear_job(spark: SparkSession, root: str, holdout_stats: bool,
                    out: str | None) -> DataFrame:
    records = read_table(spark, root, "county_records")
    rows = labelled(current_rows_of(records))
    rows = cut_lineage(rows.select(KEY, TARGET, split_column().alias("split"), *candidate_features(rows)))
    fit_rows = rows.where(F.col("split") != "test") if holdout_stats else rows
    screen = screen_features(fit_rows, TARGET, candidate_features(rows))
    chosen = selected_features(screen)
    if not chosen:
        raise ValueError("no feature passed the screen; nothing to fit")
    features = [r["feature"] for r in chosen]
    means = {r["feature"]: r["mean"] for r in chosen}
    scales = {r["feature"]: r["scale"] for r in chosen}
    z_cols = [F.coalesce(standardized_expr(f, means[f], scales[f]), F.lit(0.0)).alias(f)
              for f in features]
    prepared = rows.select(KEY, "split", F.col(TARGET).cast("double").alias(TARGET), *z_cols)
    intercept, coefs = fit_least_squares(prepared.where(F.col("split") != "test"), features, TARGET)
    test = prepared.where(F.col("split") == "test").withColumn(
        PREDICTED, linear_expr(intercept, coefs, [F.col(f) for f in features]))
    metrics = regression_metrics(test, TARGET, PREDICTED, len(features))
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    result = metrics.select(
        *[F.lit(counts.get(s, 0)).cast("long").alias(f"n_{s}") for s in ("train", "val", "test")],
        F.array(*[F.lit(f) for f in features]).alias("features"),
        "mse", "r2", "adj_r2", "baseline_mse")
    # Runs without a folder of their own are logged together.
    run_log = os.path.join(out, "run_log") if out else work_area(spark, "run_log", "county_linear")
    out = out or new_run_dir(spark, "county_linear_train")
    version = model_store.save_version(
        spark, os.path.join(out, "models"), LINEAR_MODEL,
        {"features": None, "scaler_mean": [means[f] for f in features],
         "scaler_scale": [scales[f] for f in features], "coef": coefs, "intercept": [intercept]},
        names={t: features for t in ("features", "scaler_mean", "scaler_scale", "coef")})
    test.select(KEY, TARGET, PREDICTED).write.mode("overwrite").parquet(
        os.path.join(out, "test_predictions"))
    result = cut_lineage(result)
    settings = {"model": LINEAR_MODEL, "version": version, "models": os.path.join(out, "models"), "holdout_stats": holdout_stats,
                "missing_max": MISSING_MAX, "corr_min": CORR_MIN, "p_max": P_MAX, "split_seed": SPLIT_SEED}
    result.withColumns({k: F.lit(v) for k, v in settings.items()}).coalesce(1).write.mode("append").parquet(run_log)
    return result


def county_linear_train(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Screen, fill, scale, hash-split, fit OLS on train+val, evaluate on test, save.

    Statistics are fitted on every labelled row, as the original job did.
    """
    return _fit_linear_job(spark, root, holdout_stats=False, out=out)


def county_linear_train_holdout_stats(spark: SparkSession, root: str,
                                      out: str | None = None) -> DataFrame:
    """The linear job with screening, fill and scaling fitted on train+val only."""
    return _fit_linear_job(spark, root, holdout_stats=True, out=out)


def model_inputs(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Input columns matching model feature names (case-insensitive); fail naming all absent."""
    by_lower = {c.lower(): c for c in df.columns}
    absent = [n for n in names if n.lower() not in by_lower]
    if absent:
        raise ValueError("input lacks model features: " + ", ".join(absent))
    return [by_lower[n.lower()] for n in names]


def standardized_inputs(df: DataFrame, model: model_store.LoadedModel) -> list[Column]:
    names = model["features"].names
    cols = model_inputs(df, names)
    mean, scale = model["scaler_mean"].vals, model["scaler_scale"].vals
    return [standardized_expr(c, mean[i], scale[i], missing_as_zero=True)
            for i, c in enumerate(cols)]


def linear_prediction(df: DataFrame, tensors: DataFrame, version: str | None = None) -> Column:
    model = model_store.load_latest(tensors, LINEAR_MODEL,
                                    ["features", "scaler_mean", "scaler_scale", "coef", "intercept"], version)
    z = standardized_inputs(df, model)
    return linear_expr(model["intercept"].vals[0], model["coef"].vals, z)


def mlp_prediction(df: DataFrame, tensors: DataFrame, batch_inputs: list[Column] | None = None,
                   version: str | None = None) -> Column:
    """One hidden layer (Linear, BatchNorm, ReLU) and a linear output, as columns."""
    model = model_store.load_latest(
        tensors, MLP_MODEL,
        ["features", "scaler_mean", "scaler_scale", "fc1.weight", "fc1.bias", "bn1.running_mean",
         "bn1.running_var", "bn1.weight", "bn1.bias", "fc2.weight", "fc2.bias"], version)
    z = batch_inputs if batch_inputs is not None else standardized_inputs(df, model)
    h = dense_exprs(model["fc1.weight"].array(), model["fc1.bias"].vals, z)
    b = batch_norm_exprs(h, model["bn1.running_mean"].vals, model["bn1.running_var"].vals,
                         model["bn1.weight"].vals, model["bn1.bias"].vals)
    return dense_exprs(model["fc2.weight"].array(), model["fc2.bias"].vals, relu_exprs(b))[0]


def write_predictions(scored: DataFrame, originals: Sequence[str], path: str) -> None:
    """Predicted column first, then every original column unchanged."""
    scored.select(PREDICTED, *originals).write.mode("overwrite").parquet(path)


def _score(spark: SparkSession, root: str, which: str, out: str | None, version: str | None) -> DataFrame:
    records = read_table(spark, root, "county_records")
    tensors = read_table(spark, root, "model_tensors")
    rows = unlabelled(current_rows_of(records))
    pred = (linear_prediction(rows, tensors, version) if which == "linear"
            else mlp_prediction(rows, tensors, version=version))
    scored = rows.withColumn(PREDICTED, pred)
    if out:
        write_predictions(scored, records.columns, out)
    return scored.select(KEY, PREDICTED)


def county_linear_score(spark: SparkSession, root: str, out: str | None = None,
                        version: str | None = None) -> DataFrame:
    """Predict unlabelled current rows with the newest saved linear model, or a chosen ``version``."""
    return _score(spark, root, "linear", out, version)


def county_mlp_score(spark: SparkSession, root: str, out: str | None = None,
                     version: str | None = None) -> DataFrame:
    """Predict unlabelled current rows with the newest saved feed-forward model, or a chosen ``version``."""
    return _score(spark, root, "mlp", out, version)


def county_mlp_score_batch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Score with fill and scaling statistics taken from the scored batch itself.

    Rejects the batch when a feature is missing in every row.
    """
    records = read_table(spark, root, "county_records")
    tensors = read_table(spark, root, "model_tensors")
    model = model_store.load_latest(tensors, MLP_MODEL, ["features"])
    rows = unlabelled(current_rows_of(records))
    cols = model_inputs(rows, model["features"].names)
    rows = cut_lineage(rows.select(KEY, *cols))
    stats = fit_column_stats(rows, cols)
    empty = [c for c in cols if stats[c].rows > 0 and stats[c].present == 0]
    if empty:
        raise ValueError("cells still missing after filling in: " + ", ".join(empty))
    z = []
    for c in cols:
        s = stats[c]
        filled = F.coalesce(cleaned(c), F.lit(s.mean))
        z.append((filled - F.lit(s.mean)) / F.lit((s.filled_std or 0.0) + 1e-8))
    return rows.select(KEY, mlp_prediction(rows, tensors, z).alias(PREDICTED))


def _evaluate(spark: SparkSession, root: str, which: str, out: str | None) -> DataFrame:
    records = read_table(spark, root, "county_records")
    tensors = read_table(spark, root, "model_tensors")
    rows = labelled(current_rows_of(records))
    name = LINEAR_MODEL if which == "linear" else MLP_MODEL
    p = len(model_store.load_latest(tensors, name, ["features"])["features"].names)
    pred = linear_prediction(rows, tensors) if which == "linear" else mlp_prediction(rows, tensors)
    scored = rows.withColumn(PREDICTED, pred)
    if out:
        if which == "linear":
            scored.select(KEY, TARGET, PREDICTED).write.mode("overwrite").parquet(out)
        else:
            write_predictions(scored, records.columns, out)
    return regression_metrics(scored, TARGET, PREDICTED, p)


def county_linear_evaluate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Error, R^2, adjusted R^2 and baseline of the newest linear model on labelled rows."""
    return _evaluate(spark, root, "linear", out)


def county_mlp_evaluate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Error, R^2, adjusted R^2 and baseline of the newest feed-forward model."""
    return _evaluate(spark, root, "mlp", out)
