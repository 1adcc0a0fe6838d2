"""Repeatable splits and samples by key hash.

Membership depends only on ``u(seed, key)``, never on partitioning or row
order. Exact sizes come from a bucketed hash rank (see
:mod:`kiln.operators.ranking`); threshold splits need no shuffle at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.hashing import hash32, unit_hash
from kiln.operators.ranking import rank_by_hash
from kiln.session import cut_lineage


def nested_sizes(n: int, test: float = 0.2, val: float = 0.2) -> tuple[int, int, int]:
    """Test gets ceil(n*test); validation ceil(rest*val/(1-test)); train the rest."""
    test_size = math.ceil(n * test)
    val_size = math.ceil((n - test_size) * (val / (1.0 - test)))
    return n - test_size - val_size, val_size, test_size


def ratio_sizes(n: int, ratios: Sequence[float]) -> list[int]:
    """Leading parts get floor(n*ratio); the last part gets the rest."""
    sizes = [math.floor(r * n) for r in ratios[:-1]]
    return sizes + [n - sum(sizes)]


def split_by_rank(df: DataFrame, key: str, seed: int, sizes: Sequence[int],
                  names: Sequence[str], n_rows: int) -> DataFrame:
    """(key, split): rows ordered by (u(seed, key), key) fill the parts in order."""
    ranked = rank_by_hash(df.select(key).withColumn("_h", hash32(seed, F.col(key))), "_h", key, n_rows)
    expr = None
    bound = 0
    for size, name in zip(sizes[:-1], names[:-1]):
        bound += size
        cond = F.col("rank") <= bound
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return ranked.select(key, expr.alias("split"))


def nested_split(df: DataFrame, key: str, seed: int = 100, test: float = 0.2,
                 val: float = 0.2) -> DataFrame:
    """Exact-size train/val/test split (60/20/20 by default)."""
    keys = cut_lineage(df.select(key))
    n = keys.count()
    return split_by_rank(keys, key, seed, nested_sizes(n, test, val), ["train", "val", "test"], n)


def ratio_split(df: DataFrame, key: str, ratios: Sequence[float], names: Sequence[str],
                seed: int = 42) -> DataFrame:
    """Exact-size split with floor(n*ratio) rows in each leading part."""
    keys = cut_lineage(df.select(key))
    n = keys.count()
    return split_by_rank(keys, key, seed, ratio_sizes(n, ratios), names, n)


def threshold_split(key: str, seed: int, bounds: Sequence[float], names: Sequence[str]) -> Column:
    """Split label by thresholds on u(seed, key): no shuffle, sizes only approximate."""
    u = unit_hash(seed, F.col(key))
    expr = None
    for bound, name in zip(bounds, names[:-1]):
        expr = F.when(u < bound, name) if expr is None else expr.when(u < bound, name)
    return expr.otherwise(names[-1])
