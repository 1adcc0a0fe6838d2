"""Saving and loading versioned model tensors."""

import numpy as np
import pytest

from kiln.sources import model_store


def test_round_trip_and_newest_version(spark, out_dir):
    path = out_dir + "/models"
    model_store.save_version(spark, path, "m", {"w": np.arange(6.0).reshape(2, 3), "features": None},
                             names={"features": ["a", "b"]}, version="20240101_000000")
    model_store.save_version(spark, path, "m", {"w": np.ones((2, 3)), "features": None},
                             names={"features": ["a", "b"]}, version="20250101_000000")
    tensors = spark.read.parquet(path)
    loaded = model_store.load_latest(tensors, "m", ["w", "features"])
    assert loaded.version == "20250101_000000"
    assert np.array_equal(loaded["w"].array(), np.ones((2, 3)))
    assert loaded["features"].names == ["a", "b"] and loaded["features"].vals is None
    desc = model_store.describe_latest(tensors).collect()[0]
    assert desc["tensors"] == 2 and desc["values"] == 6 and desc["shapes_ok"]


def test_missing_tensor_is_named(spark, out_dir):
    path = out_dir + "/models"
    model_store.save_version(spark, path, "m", {"w": [1.0]}, version="20240101_000000")
    with pytest.raises(model_store.MissingTensorError, match="b, c"):
        model_store.load_latest(spark.read.parquet(path), "m", ["w", "b", "c"])


def test_two_saves_in_one_second_get_two_versions(spark, out_dir):
    path = out_dir + "/models"
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        versions = [model_store.save_version(spark, path, "m", {"w": [float(i)]}) for i in range(3)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    assert len(set(versions)) == 3
    loaded = model_store.load_latest(spark.read.parquet(path), "m", ["w"])
    assert loaded.version == max(versions) == versions[-1]
    assert loaded["w"].array().tolist() == [2.0]


def test_a_chosen_version_is_loaded(spark, out_dir):
    for version, value in (("20240101_000000", 1.0), ("20250101_000000", 2.0)):
        model_store.save_version(spark, out_dir + "/m", "m", {"w": np.array([value])}, version=version)
    tensors = spark.read.parquet(out_dir + "/m")
    assert model_store.load_latest(tensors, "m", ["w"], version="20240101_000000")["w"].vals.tolist() == [1.0]
    with pytest.raises(model_store.MissingTensorError, match="20230101"):
        model_store.load_latest(tensors, "m", version="20230101_000000")
