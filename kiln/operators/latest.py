"""Latest-row-per-key resolution (re-deliveries, corrections, re-logged batches).

The winner per key is the row with the greatest ordering tuple; the whole row
rides along inside a struct so one ``max`` aggregate picks it. ``max`` is
associative, so Spark aggregates partially before the shuffle: a key that
holds a third of all rows costs no more than any other, and the result does
not depend on row order, batching or how often a row repeats. Exact copies
collapse because they compare equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_lowest(col: str | Column) -> list[Column]:
    """Two sort fields that order ``col`` ascending with NULL below every value."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNotNull(), c]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Remaining ties are broken by the full row, so the choice is deterministic.
    Columns and their types are returned unchanged, in input order.
    """
    cols = df.columns
    sort_fields = [c.alias(f"_k{i}") for i, c in enumerate(order)]
    row_fields = [F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)]
    packed = F.struct(*sort_fields, *row_fields)
    winner = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return winner.select(*[F.col(f"_w._c{i}").alias(c) for i, c in enumerate(cols)])


def merge_latest(current: DataFrame, arriving: DataFrame, keys: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """Upsert: fold newly arriving rows into an existing current table."""
    return latest_per_key(current.unionByName(arriving), keys, order)
