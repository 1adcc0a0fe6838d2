"""Jobs over the versioned table of saved model tensors."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from kiln.operators.networks import hidden_layers, tensor_names
from kiln.plans.county import LINEAR_MODEL
from kiln.plans.county_models import SCALER
from kiln.plans.graphs import GCN_MODELS, gcn_tensors
from kiln.session import read_table
from kiln.sources import model_store


def needed_tensors(model: str, names: Collection[str]) -> list[str]:
    """Tensors that scoring a model of this name takes; ``names`` are those it has, which tell its depth."""
    if model in GCN_MODELS:
        return gcn_tensors(model)
    if model == LINEAR_MODEL:
        return [*SCALER, "coef", "intercept"]
    if model.startswith("mlp_"):
        return SCALER + tensor_names(max(1, hidden_layers(list(names))))
    return []


def model_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each model, with a description of its tensors."""
    return model_store.describe_latest(read_table(spark, root, "model_tensors")).select(
        "model", "version", "created_at", "tensors", "values", "shapes_ok")


def model_load_latest(spark: SparkSession, root: str) -> DataFrame:
    """Every tensor of each model's newest version, exactly as stored.

    Fails where a model lacks a tensor that scoring it takes, naming all of them. Models of kinds that this library
    doesn't score are loaded as they are.
    """
    newest = model_store.latest_tensors(read_table(spark, root, "model_tensors"))
    found: dict[str, set[str]] = {}
    for r in newest.select("model", "tensor").collect():  # names only, a few for each model
        found.setdefault(r["model"], set()).add(r["tensor"])
    lacking = [f"{model}: {t}" for model, names in sorted(found.items()) for t in needed_tensors(model, names) if t not in names]
    if lacking:
        raise model_store.MissingTensorError("saved models lack tensors: " + ", ".join(lacking))
    return newest
