"""Portable, partition-independent hashing for splits, samples and shuffles.

``u(seed, key)`` is the first 8 hex digits of ``md5("<seed>:<key>")`` read as
an unsigned 32-bit integer and divided by 2**32. It depends only on the key,
so the same row lands in the same split on any cluster and in any engine
that has md5 (DuckDB: ``('0x' || substr(md5(s), 1, 8))::BIGINT``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 4294967296  # 2**32: size of the hash space


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def hash32(seed, key) -> Column:
    """Integer form of ``u``: a long in [0, 2**32)."""
    text = F.concat(_as_col(seed).cast("string"), F.lit(":"), _as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit_hash(seed, key) -> Column:
    """``u(seed, key)`` in [0, 1)."""
    return hash32(seed, key) / F.lit(float(HASH_RANGE))
