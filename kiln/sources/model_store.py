"""Versioned model tensors stored as a table.

One row per tensor: ``model, version, created_at, tensor, shape, vals, names``.
Versions are ``YYYYMMDD_HHMMSS`` text, so the newest version is the greatest
text. Loading collects one model version (bounded by the model's size, not by
any data) and fails naming every tensor a scorer needs but cannot find.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TENSOR_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("tensor", T.StringType(), False),
    T.StructField("shape", T.ArrayType(T.IntegerType()), False),
    T.StructField("vals", T.ArrayType(T.DoubleType()), True),
    T.StructField("names", T.ArrayType(T.StringType()), True),
])
ARROW_TYPES = (pa.string(), pa.string(), pa.timestamp("us", tz="UTC"), pa.string(), pa.list_(pa.int32()),
               pa.list_(pa.float64()), pa.list_(pa.string()))


class MissingTensorError(ValueError):
    """A model lacks tensors its scorer needs."""


@dataclass
class Tensor:
    shape: list[int]
    vals: np.ndarray | None
    names: list[str] | None

    def array(self) -> np.ndarray:
        return np.asarray(self.vals, dtype=np.float64).reshape(self.shape)


@dataclass
class LoadedModel:
    model: str
    version: str
    tensors: dict[str, Tensor]

    def __getitem__(self, name: str) -> Tensor:
        return self.tensors[name]


def distinct_tensors(tensors: DataFrame) -> DataFrame:
    """Rows equal in (model, version, tensor) are copies; keep one."""
    return tensors.dropDuplicates(["model", "version", "tensor"])


def latest_versions(tensors: DataFrame) -> DataFrame:
    """(model, version): the greatest version text of each model."""
    return tensors.groupBy("model").agg(F.max("version").alias("version"))


def latest_tensors(tensors: DataFrame) -> DataFrame:
    """Every tensor of each model's newest version, exactly as stored."""
    newest = latest_versions(tensors)
    return (distinct_tensors(tensors).join(newest, ["model", "version"], "left_semi")
            .select("model", "version", "tensor", "shape", "vals", "names"))


def describe_latest(tensors: DataFrame) -> DataFrame:
    """Per model: newest version, created_at, tensor count, value count, shape check."""
    rows = distinct_tensors(tensors).join(latest_versions(tensors), ["model", "version"], "left_semi")
    size = F.coalesce(F.size("vals"), F.lit(0))
    n_shape = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, d: acc * d.cast("long"))
    ok = F.when(F.col("vals").isNull(), F.lit(True)).otherwise(F.size("vals") == n_shape)
    return (rows.groupBy("model", "version")
            .agg(F.min("created_at").alias("created_at"),
                 F.countDistinct("tensor").alias("tensors"),
                 F.sum(F.when(F.col("vals").isNull(), 0).otherwise(size)).cast("long").alias("values"),
                 F.min(ok.cast("int")).cast("boolean").alias("shapes_ok")))


def load_latest(tensors: DataFrame, model: str, required: Sequence[str] = (),
                version: str | None = None) -> LoadedModel:
    """Collect the newest version of ``model``, or ``version``; fail naming missing required tensors."""
    chosen = F.col("model") == model
    if version is not None:
        chosen &= F.col("version") == version
    rows = latest_tensors(tensors.where(chosen)).collect()
    if not rows:
        raise MissingTensorError(f"model {model!r} has no saved version" + (f" {version}" if version else ""))
    version = rows[0]["version"]
    found = {r["tensor"]: Tensor(list(r["shape"]),
                                 None if r["vals"] is None else np.asarray(r["vals"], dtype=np.float64),
                                 None if r["names"] is None else list(r["names"]))
             for r in rows}
    missing = [name for name in required if name not in found]
    if missing:
        raise MissingTensorError(
            f"model {model!r} version {version} lacks tensors: {', '.join(missing)}")
    return LoadedModel(model, version, found)


def new_version(now: dt.datetime | None = None) -> tuple[str, dt.datetime]:
    now = (now or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0, tzinfo=None)
    return now.strftime("%Y%m%d_%H%M%S"), now


def tensor_rows(spark: SparkSession, model: str, arrays: Mapping[str, object],
                names: Mapping[str, Sequence[str]] | None = None,
                version: str | None = None) -> DataFrame:
    """Rows of a new model version. A value of None stores only names (e.g. ``features``)."""
    version, created = (version, dt.datetime.strptime(version, "%Y%m%d_%H%M%S")) if version \
        else new_version()
    names = names or {}
    rows = []
    for tensor, value in arrays.items():
        tensor_names = list(names[tensor]) if tensor in names else None
        if value is None:
            shape = [len(tensor_names or [])]
            vals = None
        else:
            arr = np.asarray(value, dtype=np.float64)
            shape = [int(d) for d in arr.shape] or [1]
            vals = arr.reshape(-1)
        rows.append((model, version, created.replace(tzinfo=dt.timezone.utc), tensor, shape, vals,
                     tensor_names))
    # An Arrow table carries large tensors without one Python object per value,
    # and needs no session setting.
    columns = [pa.array(list(col), type=kind) for col, kind in zip(zip(*rows), ARROW_TYPES)]
    return spark.createDataFrame(pa.table(columns, names=TENSOR_SCHEMA.fieldNames()), TENSOR_SCHEMA)


def unused_version(spark: SparkSession, path: str, model: str) -> str:
    """The present second as a version, or the second after the newest saved one."""
    version, _ = new_version()
    try:
        saved = spark.read.schema(TENSOR_SCHEMA).parquet(path)
    except AnalysisException:  # nothing saved at this path yet
        return version
    newest = saved.where(F.col("model") == model).agg(F.max("version")).first()[0]
    if newest is None or newest < version:
        return version
    after = dt.datetime.strptime(newest, "%Y%m%d_%H%M%S") + dt.timedelta(seconds=1)
    return after.strftime("%Y%m%d_%H%M%S")


def save_version(spark: SparkSession, path: str, model: str, arrays: Mapping[str, object],
                 names: Mapping[str, Sequence[str]] | None = None,
                 version: str | None = None) -> str:
    """Append a new version of ``model`` to the tensor table at ``path``; returns the version.

    Versions have a resolution of one second: a save in the second of an
    earlier one takes the next free second.
    """
    version = version or unused_version(spark, path, model)
    tensor_rows(spark, model, arrays, names, version).coalesce(1).write.mode("append").parquet(path)
    return version
