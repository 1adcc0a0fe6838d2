"""Pair scan images with their masks as the files land, in any order.

Images and masks are two filtered reads of the same file stream joined on
(split, stem). Spark keeps each unmatched side in the join's checkpointed
state until its partner arrives, then emits the pair exactly once; a
restarted query restores that state from its checkpoint. Emitted pairs go to
a log keyed by micro-batch, rewritten whole when a batch is replayed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.images import scan_stem
from kiln.session import new_run_dir, read_table
from kiln.streaming.sources import batch_log_path, run_available, stream_table


def _pairs_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    def side(kind: str) -> DataFrame:
        files = stream_table(spark, root, "scan_files", max_files_per_trigger)
        rows = files.where(F.col("kind") == kind)
        if kind == "image":
            rows = rows.where(F.octet_length("data") > 0)
        return rows.select("split", scan_stem(F.col("path")).alias("stem"),
                           F.col("path").alias(f"{kind}_path"))

    return side("image").join(side("mask"), ["split", "stem"], "inner")


def scan_pairing_stream(spark: SparkSession, root: str, state: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Every (split, stem) pair emitted so far; resumable with ``state``.

    Files that still lack a partner at the end are written to ``unpaired`` in the state folder.
    """
    state = state or new_run_dir(spark, "scan_pairing_stream")
    sink = os.path.join(state, "pairs")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_log_path(sink, batch_id))

    pairs = _pairs_stream(spark, root, max_files_per_trigger)
    run_available(pairs.writeStream.foreachBatch(write), os.path.join(state, "checkpoint"))
    found = read_pairs(spark, sink)
    unpaired_at_end(spark, root, found).write.mode("overwrite").parquet(os.path.join(state, "unpaired"))
    return found


def read_pairs(spark: SparkSession, sink: str) -> DataFrame:
    try:
        return spark.read.parquet(sink).select("split", "stem", "image_path", "mask_path")
    except Exception as exc:  # no batch produced a pair yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], "split string, stem string, image_path string, mask_path string")
        raise


def unpaired_at_end(spark: SparkSession, root: str, pairs: DataFrame) -> DataFrame:
    """Files read so far that have no partner among the emitted pairs."""
    files = read_table(spark, root, "scan_files").select("path", "kind", "split")
    used = pairs.select(F.col("image_path").alias("path")).unionByName(
        pairs.select(F.col("mask_path").alias("path")))
    return files.join(used, "path", "left_anti")
