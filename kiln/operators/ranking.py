"""Exact ranks without a single-task global sort.

A global ``row_number()`` with no partitioning sends every row to one task.
Instead rows are cut into buckets that are ordered along the sort key
(for a hash key: its high bits; for an id: ``id div width``). Counting rows
per bucket is a partial aggregate; a running sum over the small table of
bucket counts gives each bucket's offset; ``row_number`` inside each bucket
finishes the rank. Work per task is bounded by the bucket size, so neither
size nor a hot group concentrates the sort in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage

TARGET_BUCKET_ROWS = 1 << 20


def hash_bucket_bits(n_rows: int, minimum: int = 6, maximum: int = 20) -> int:
    """Bits of a 32-bit hash to bucket by, so buckets hold about 1M rows."""
    wanted = math.ceil(math.log2(max(n_rows, 1) / TARGET_BUCKET_ROWS)) if n_rows > 0 else 0
    return max(minimum, min(maximum, wanted))


def rank_by_buckets(df: DataFrame, by: Sequence[str], bucket: Column,
                    order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add a 1-based rank within ``by`` groups following ``order``.

    ``bucket`` must be non-decreasing along ``order`` inside each group.
    """
    by = list(by)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order)
    ranked = tagged.withColumn("_rn", F.row_number().over(inside))
    return (ranked.join(offsets, on=[*by, "_bucket"], how="inner")
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))


def rank_by_hash(df: DataFrame, hash_col: str, key_col: str, n_rows: int,
                 by: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Rank rows by (32-bit hash, key) ascending, within optional ``by`` groups."""
    bits = hash_bucket_bits(n_rows)
    bucket = F.shiftright(F.col(hash_col), 32 - bits)
    return rank_by_buckets(df, by, bucket, [F.col(hash_col), F.col(key_col)], out)


def rank_within_groups(df: DataFrame, group: str, id_col: str, width: int = 1024,
                       out: str = "rank") -> DataFrame:
    """Rank rows by a unique integer id within each group.

    Buckets are id ranges of ``width`` ids, so each holds at most ``width`` rows
    even when one group holds most of the table.
    """
    bucket = F.floor(F.col(id_col) / F.lit(width))
    return rank_by_buckets(df, [group], bucket, [F.col(id_col)], out)


def rank_sorted(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "rank") -> DataFrame:
    """Rank rows within ``by`` groups along columns of any type, text included.

    Sampled splitters deal the rows over all tasks in order, so each task holds a stretch of the whole sort. The rows are
    numbered once and written; how many of a group lie in earlier stretches then turns numbers into ranks.
    Text compares by code point. ``by`` columns must not be null.
    """
    keys = [*by, *order]
    placed = cut_lineage(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_place", F.monotonically_increasing_id()))
    stretch = F.shiftright("_place", 33).alias("_stretch")
    runs = placed.groupBy(*by, stretch).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*by, "_stretch", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (placed.withColumn("_stretch", stretch).join(runs, [*by, "_stretch"])
            .withColumn(out, F.col("_place") + F.col("_shift")).drop("_place", "_stretch", "_shift"))
