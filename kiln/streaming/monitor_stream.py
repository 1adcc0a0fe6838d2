"""Learning curves maintained while training runs append batch logs.

Each micro-batch (1) appends its rows to a batch log, rewriting its own entry
on replay, then (2) recomputes the curves of just the (run, epoch, split)
keys it touched from every logged row of those keys, and appends those curve
rows tagged with the batch id. The current curves are the newest entry per
key. A batch re-logged after a restart of a training run replaces its
earlier log because the clean log keeps the latest line per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators import trainlog
from kiln.session import new_run_dir
from kiln.streaming.sources import batch_log_path, run_available, stream_table

CURVE_KEY = ["run_id", "epoch", "split"]


def training_monitor_stream(spark: SparkSession, root: str, state: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (run, epoch, split) learning curves, kept current as logs arrive."""
    state = state or new_run_dir(spark, "training_monitor_stream")
    log_sink = os.path.join(state, "log")
    curve_sink = os.path.join(state, "curves")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.select(*trainlog.LOG_COLUMNS).write.mode("overwrite").parquet(
            batch_log_path(log_sink, batch_id))
        touched = batch.select(*CURVE_KEY).distinct()
        logged = batch.sparkSession.read.parquet(log_sink).where(F.col("batch_id") <= batch_id)
        rows = logged.drop("batch_id").join(touched, CURVE_KEY, "left_semi")
        curves = trainlog.epoch_curves(trainlog.clean_log(rows))
        curves.write.mode("overwrite").parquet(batch_log_path(curve_sink, batch_id))

    batches = stream_table(spark, root, "train_batches", max_files_per_trigger)
    run_available(batches.writeStream.foreachBatch(update), os.path.join(state, "checkpoint"))
    return read_curves(spark, curve_sink)


def read_curves(spark: SparkSession, curve_sink: str) -> DataFrame:
    """Newest curve row per (run, epoch, split)."""
    curves = spark.read.parquet(curve_sink)
    newest = curves.groupBy(*CURVE_KEY).agg(F.max("batch_id").alias("batch_id"))
    return curves.join(newest, [*CURVE_KEY, "batch_id"], "left_semi").select(*trainlog.CURVE_COLUMNS)
