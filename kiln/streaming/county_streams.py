"""County streams: keep the current table and the predictions of unlabelled
rows up to date while deliveries arrive in any order and batching.

Each micro-batch reduces its own rows to the latest per record and writes them
as one entry of an upsert log (``batch_id=N``; a replayed batch rewrites its
own entry, so restarts neither lose nor double rows). The current table is
the latest row per record over the log: ``max`` over ordered rows is
associative and idempotent, so any order, batching or replay yields the same
result as the batch job over the whole table. :func:`compact` folds the log
into a snapshot so reads stay cheap as the log grows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.latest import latest_per_key
from kiln.plans import county as C
from kiln.session import new_run_dir, read_table
from kiln.sources import model_store
from kiln.streaming.sources import batch_log_path, run_available, stream_table


def _upsert_log_writer(sink: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, [C.KEY], C.current_order())
        if transform is not None:
            latest = transform(latest)
        latest.write.mode("overwrite").parquet(batch_log_path(sink, batch_id))
    return write


def read_current(spark: SparkSession, sink: str) -> DataFrame:
    """The current table: latest row per record over the upsert log."""
    log = spark.read.parquet(sink).drop("batch_id")
    return latest_per_key(log, [C.KEY], C.current_order())


def compact(spark: SparkSession, sink: str, snapshot: str) -> None:
    """Write the current table as a snapshot (a new folder; the log stays)."""
    read_current(spark, sink).write.mode("overwrite").parquet(snapshot)


def county_current_rows_stream(spark: SparkSession, root: str, state: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Current county rows maintained from a stream of deliveries.

    ``state`` names the folder holding progress and the upsert log; reusing it
    resumes a stopped stream. By default a new folder is used.
    """
    state = state or new_run_dir(spark, "county_current_rows_stream")
    sink = os.path.join(state, "log")
    records = stream_table(spark, root, "county_records", max_files_per_trigger)
    run_available(records.writeStream.foreachBatch(_upsert_log_writer(sink)),
                  os.path.join(state, "checkpoint"))
    return read_current(spark, sink)


def _fixed_version(spark: SparkSession, tensors: DataFrame, path: str) -> str:
    """The model version noted at ``path``; on the first run the newest one, which is then noted."""
    try:
        return spark.read.schema("version string").parquet(path).first()["version"]
    except AnalysisException:  # nothing noted yet
        version = model_store.load_latest(tensors, C.LINEAR_MODEL).version
        spark.createDataFrame([(version,)], "version string").coalesce(1).write.parquet(path)
        return version


def county_score_stream(spark: SparkSession, root: str, state: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Predictions for records whose current row has no target, kept up to date.

    The model is the newest saved linear model when the state folder is first used; a resumed run
    keeps it, so that all predictions come from one model. A later delivery with a target supersedes an
    earlier prediction of its record.
    """
    state = state or new_run_dir(spark, "county_score_stream")
    sink = os.path.join(state, "log")
    tensors = read_table(spark, root, "model_tensors")
    version = _fixed_version(spark, tensors, os.path.join(state, "model"))
    records = stream_table(spark, root, "county_records", max_files_per_trigger)

    def with_prediction(latest: DataFrame) -> DataFrame:
        pred = C.linear_prediction(latest, tensors, version)
        return latest.withColumn(C.PREDICTED, F.when(F.col(C.TARGET).isNull(), pred))

    run_available(records.writeStream.foreachBatch(_upsert_log_writer(sink, with_prediction)),
                  os.path.join(state, "checkpoint"))
    current = read_current(spark, sink)
    return current.where(F.col(C.TARGET).isNull()).select(C.KEY, C.PREDICTED)
