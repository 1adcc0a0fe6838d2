"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare(spark_rows: list[tuple], spark_cols: list[str], duck: duckdb.DuckDBPyConnection, sql: str,
            rel: float = 1e-6, abs_: float = 1e-9, digits: int = 9) -> list[str]:
    """Differences between the Spark rows and the statement's rows (empty when equal)."""
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        problems.append(f"columns differ: spark {spark_cols} vs duckdb {cols}")
        return problems
    if len(duck_rows) != len(spark_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}")

    def key(r):
        return tuple((x is None, str(_norm(x, 6))) for x in r)

    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"row differs: spark {str(ra)[:300]} vs duckdb {str(rb)[:300]}")
            if len(problems) > 5:
                break
    return problems
