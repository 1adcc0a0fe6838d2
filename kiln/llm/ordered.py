"""Rows in a sorted order over all tasks, with a number for each place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import new_run_dir


def in_order(rows: DataFrame, key: Sequence[str], job: str) -> DataFrame:
    """``rows`` with ``place``, a number that grows along ``key``; nulls come first.

    Sampled splitters deal the rows over all tasks, so a group of any size is spread out; only rows with equal keys stay
    together. Neighbours in a task have consecutive places, and a task begins at a multiple of 2 ** 33, so places
    shifted right name blocks of bounded size. The result is written once, as places must be the same for all that reads them.
    """
    path = new_run_dir(rows.sparkSession, job)
    (rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("place", F.monotonically_increasing_id())
     .write.parquet(path))
    return rows.sparkSession.read.parquet(path)
