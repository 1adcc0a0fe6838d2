"""Jobs over several saved regressors of the county table at once: deep networks, and the choice of a version."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import networks
from kiln.operators.networks import Layer, Network
from kiln.operators.prepare import cleaned
from kiln.plans.county import (KEY, LINEAR_MODEL, MLP_MODEL, PREDICTED, TARGET, current_rows_of, labelled, model_inputs,
                               standardized_inputs, unlabelled)
from kiln.session import read_table, ship_package
from kiln.sources import model_store

# Hidden layers of the four county networks.
NETWORK_WIDTHS = {"mlp_16": [16], "mlp_30_8": [30, 8], "mlp_30_16_8": [30, 16, 8], "mlp_30_16_8_4": [30, 16, 8, 4]}
SCALER = ["features", "scaler_mean", "scaler_scale"]


def saved_networks(tensors: DataFrame, models: Mapping[str, str]) -> dict[str, Network]:
    """The newest saved network for each name in ``models`` (name to show, model in the table)."""
    out = {}
    for shown, name in models.items():
        model = model_store.load_latest(tensors, name)
        missing = [t for t in networks.tensor_names(networks.hidden_layers(list(model.tensors))) if t not in model.tensors]
        if missing:
            raise model_store.MissingTensorError(f"model {name!r} version {model.version} lacks tensors: {', '.join(missing)}")
        out[shown] = networks.from_tensors(model)
    return out


def county_deep_network_score(spark: SparkSession, root: str, models: Mapping[str, Network] | None = None,
                              out: str | None = None) -> DataFrame:
    """Predict the rows without a target by several networks of any depth in one pass: ``record_id, model``, prediction.

    Inputs are scaled as the newest saved feed-forward model says. ``models`` are trained networks, e.g. from
    :func:`saved_networks`; by default the four county architectures get stand-in weights. With ``out`` the
    predictions are written there in front of the original columns.
    """
    ship_package(spark)
    records = read_table(spark, root, "county_records")
    scaler = model_store.load_latest(read_table(spark, root, "model_tensors"), MLP_MODEL, SCALER)
    models = models or {name: networks.stand_in(widths, len(scaler["features"].names))
                        for name, widths in NETWORK_WIDTHS.items()}
    rows = unlabelled(current_rows_of(records))
    predicted = networks.predict_all(models)(F.array(*standardized_inputs(rows, scaler)))
    scored = rows.withColumn("_all", predicted).select(
        "*", F.explode(F.arrays_zip(F.array(*map(F.lit, models)).alias("model"), F.col("_all").alias("value"))).alias("_one"))
    scored = scored.select("*", F.col("_one.model").alias("_model"), F.col("_one.value").alias(PREDICTED))
    if out:
        scored.select(PREDICTED, F.col("_model").alias("model"), *records.columns).write.mode("overwrite").parquet(out)
    return scored.select(KEY, F.col("_model").alias("model"), PREDICTED)


# ------------------------------------------------------------------ comparing saved versions

@dataclass(frozen=True)
class SavedRegressor:
    model: str
    version: str
    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    network: Network


def saved_regressors(tensors: DataFrame, models: tuple[str, ...] = (LINEAR_MODEL, MLP_MODEL)) -> tuple[
        list[SavedRegressor], list[tuple[str, str, str]]]:
    """Every usable version of ``models``, and (model, version, tensor) for each tensor that makes one unusable.

    A tensor is unusable if it is absent or has null values (for ``features``: null names).
    """
    found: dict[tuple[str, str], dict] = {}
    for r in model_store.distinct_tensors(tensors.where(F.col("model").isin(*models))).collect():
        held = r["names"] if r["tensor"] == "features" else r["vals"]
        usable = held is not None and not any(v is None for v in held)
        found.setdefault((r["model"], r["version"]), {})[r["tensor"]] = r if usable else None
    good, problems = [], []
    for (name, version), rows in sorted(found.items()):
        linear = name == LINEAR_MODEL
        needed = SCALER + (["coef", "intercept"] if linear else networks.tensor_names(max(1, networks.hidden_layers(list(rows)))))
        lacking = [t for t in needed if rows.get(t) is None]
        problems += [(name, version, t) for t in lacking]
        if lacking:
            continue
        model = model_store.LoadedModel(name, version, {
            t: model_store.Tensor(list(r["shape"]), None if r["vals"] is None else np.array(r["vals"], np.float64), r["names"])
            for t, r in rows.items() if r})
        network = Network((Layer(model["coef"].vals[None, :], model["intercept"].vals),)) if linear else networks.from_tensors(model)
        good.append(SavedRegressor(name, version, list(model["features"].names), model["scaler_mean"].vals,
                                   model["scaler_scale"].vals, network))
    return good, problems


def squared_errors(rows: DataFrame, target: str, regressors: list[SavedRegressor]) -> DataFrame:
    """``model, version, n, sse`` of each regressor, all from one scan of ``rows``."""
    ship_package(rows.sparkSession)
    columns = sorted({c for r in regressors for c in model_inputs(rows, r.features)})
    places = [[columns.index(c) for c in model_inputs(rows, r.features)] for r in regressors]

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sse = 0, np.zeros(len(regressors))
        for batch in batches:
            values = batch.to_numpy(np.float64)
            n += len(values)
            for i, (regressor, at) in enumerate(zip(regressors, places)):
                z = np.nan_to_num((values[:, at] - regressor.mean) / regressor.scale, nan=0.0)
                sse[i] += np.square(values[:, -1] - regressor.network.predict(z)).sum()
        yield pd.DataFrame({"i": range(len(regressors)), "n": n, "sse": sse})

    inputs = rows.select(*(cleaned(c).alias(f"v{i}") for i, c in enumerate([*columns, target])))
    sums = inputs.mapInPandas(errors, "i int, n long, sse double").groupBy("i").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"))
    names = F.array(*(F.struct(F.lit(r.model).alias("model"), F.lit(r.version).alias("version")) for r in regressors))
    return sums.select(names[F.col("i")].alias("r"), "n", "sse").select("r.*", "n", "sse")


def county_saved_model_compare(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Every usable saved version of the county models, ranked by its error on all labelled rows.

    Gives ``model, version, n, mse, r2, position``. Of equal errors the newer version comes first, then the model
    by name. Tensors that make a version unusable are written to ``report`` as ``model, version, tensor``.
    """
    regressors, problems = saved_regressors(read_table(spark, root, "model_tensors"))
    if report:
        spark.createDataFrame(problems, "model string, version string, tensor string").coalesce(1).write.mode(
            "overwrite").parquet(report)
    schema = "model string, version string, n long, mse double, r2 double, position int"
    if not regressors:
        return spark.createDataFrame([], schema)
    rows = labelled(current_rows_of(read_table(spark, root, "county_records")))
    spread = rows.agg(F.var_pop(TARGET).alias("spread"), (F.min(TARGET) == F.max(TARGET)).alias("constant"))
    errors = squared_errors(rows, TARGET, regressors).where("n > 0").withColumn("mse", F.col("sse") / F.col("n"))
    order = Window.orderBy("mse", F.desc("version"), "model")  # one row for each saved version
    r2 = F.when(~F.col("constant") & (F.col("spread") > 0), 1 - F.col("mse") / F.col("spread"))
    return errors.join(F.broadcast(spread)).select(
        "model", "version", "n", "mse", r2.alias("r2"), F.row_number().over(order).cast("int").alias("position"))
