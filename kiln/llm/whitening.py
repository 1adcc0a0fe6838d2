"""Whitening of embeddings from exact covariances.

Entries are rounded down to whole multiples of ``1 / SCALE``, so that sums over any number of vectors
can be exact. The scatter matrix is built from bits: in a block of vectors each dimension is shifted
to start at zero and cut into bit planes, whose bits for 64 vectors fill one word. The product of two
dimensions is the weighted sum of the ones that their planes have in common. Blocks are added as
integers of any length and centred as such; only the covariance is rounded, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import new_run_dir, read_table, ship_package

SCALE = 256
COMPONENTS = 4
BLOCK_ROWS = 8192
LIMB_BITS = 32  # sums are added in parts of so many bits
LIMBS = 5


def bit_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """Planes (dimension, bit, word) of non-negative ``x`` (row, dimension)."""
    padded = np.zeros((x.shape[1], -(-len(x) // 64) * 64), np.uint64)
    padded[:, :len(x)] = x.T
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1) for b in range(bits)]
    return np.stack(planes, axis=1).view(np.uint64)


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums (dimension) and sums of products (dimension, dimension) of whole numbers, as Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).view(np.uint64)  # wraps around to the right distance however far apart they are
    bits = max(1, int(shifted.max()).bit_length())
    planes = bit_planes(shifted, bits)
    dims = len(planes)
    weights = np.array([1 << b for b in range(bits)], dtype=np.int64 if bits < 24 else object)
    products = np.zeros((dims, dims), dtype=object)
    for i in range(dims):
        for b in range(bits):
            common = np.bitwise_count(planes[i:] & planes[i, b]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (common @ weights if bits < 24 else (common * weights).sum(axis=1)).astype(object) << b
    products += np.triu(products, 1).T
    low = low.astype(object)
    sums = np.array([int(v) for v in np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object) @ weights.astype(object)],
                    dtype=object)
    n = len(x)
    return sums + n * low, products + np.outer(sums, low) + np.outer(low, sums) + n * np.outer(low, low)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of the matrix [n, sums; sums, products] of a task's vectors, cut into limbs."""
    total = 0
    for batch in batches:
        x = _matrix(batch.column(0))
        for start in range(0, len(x), BLOCK_ROWS):
            block = x[start:start + BLOCK_ROWS]
            sums, products = scatter(block)
            total = total + np.block([[np.array([[len(block)]], dtype=object), sums[None]], [sums[:, None], products]])
    if isinstance(total, int):
        return
    cells = total.reshape(-1)
    mask = (1 << LIMB_BITS) - 1
    limbs = [[int(v) >> k * LIMB_BITS & mask for v in cells] for k in range(LIMBS - 1)]
    limbs.append([int(v) >> (LIMBS - 1) * LIMB_BITS for v in cells])  # has the sign
    yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int64()), *(pa.array(v, pa.int64()) for v in limbs)],
                                     ["cell", *(f"l{k}" for k in range(LIMBS))])


def _decimals(values: np.ndarray) -> pa.Array:
    """Whole numbers, as int64 or Python integers, as decimals; null beyond 38 digits."""
    if values.dtype == object:
        return pa.array([Decimal(v) if abs(v) < 10 ** 38 else None for v in values.tolist()], pa.decimal128(38, 0))
    return pa.array(values).cast(pa.decimal128(38, 0))


@dataclass(frozen=True)
class Whitener:
    """What whitening needs to know: count and sums of the fitted vectors, components and their shares."""

    n: int
    sums: list[int]
    axes: np.ndarray      # (dimension, component), divided by the component's standard deviation
    explained: list[float]

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values (row, component) of whole-number vectors."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole) - rest) @ self.axes


def fit_whitener(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Fit on every row of the one column of ``vectors`` (arrays of longs of one length); None without rows.

    The driver gets one number for each pair of dimensions. A component without variance has null values.
    """
    ship_package(vectors.sparkSession)
    names = [f"l{k}" for k in range(LIMBS)]
    parts = vectors.mapInArrow(_partial_sums, "cell long, " + ", ".join(f"{c} long" for c in names))
    rows = parts.groupBy("cell").agg(*(F.sum(c).alias(c) for c in names)).orderBy("cell").collect()
    if not rows:
        return None
    side = int(len(rows) ** 0.5 + 0.5)
    cells = np.array([sum(r[c] << k * LIMB_BITS for k, c in enumerate(names)) for r in rows], dtype=object).reshape(side, side)
    n, sums = cells[0, 0], cells[0, 1:]
    centred = n * cells[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], dtype=np.float64).reshape(side - 1, side - 1)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    flat = values <= trace * len(covariance) * np.finfo(float).eps
    with np.errstate(divide="ignore", invalid="ignore"):
        axes = np.where(flat, np.nan, axes / np.sqrt(np.where(flat, np.nan, values)))
        explained = [0.0 if f else float(v / trace) for f, v in zip(flat, values)]
    return Whitener(int(n), [int(s) for s in sums], axes, explained)


def identity_error(vectors: DataFrame, whitener: Whitener) -> float:
    """Largest distance of the whitened vectors' covariance from the identity, over components with variance."""
    there = ~np.isnan(whitener.axes).any(axis=0)
    k = int(there.sum())

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                w = np.column_stack([np.ones(batch.num_rows), whitener.project(_matrix(batch.column(0)))[:, there]])
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.reshape(-1))], ["cell", "v"])

    rows = vectors.mapInArrow(moments, "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v")).orderBy("cell").collect()
    total = np.array([r["v"] for r in rows]).reshape(k + 1, k + 1) / whitener.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max(initial=0.0))


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, x`` of usable vectors, in whole multiples of ``1 / SCALE``; shorter ones are filled up with zeros."""
    entries = F.col(vector_col).cast("array<double>")
    usable = vectors.where(F.col(vector_col).isNotNull()).where(
        ~F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    rows = usable.select(F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c * SCALE).cast("long")).alias("x"))
    length = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.when(F.size("x") == length, F.col("x")).otherwise(
        F.concat("x", F.array_repeat(F.lit(0).cast("long"), length - F.size("x"))))).where(F.size("x") > 0)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: its whitened value and how far the vector lies from the mean.

    Rows whose vector is null or holds null or non-finite entries are left out. The fit counts equal
    vectors once, so copies don't weigh more; they still get rows of their own. ``deviation`` is the exact sum of
    squares of ``n * x - sums``, as a decimal (null beyond 38 digits). An empty table gives an empty result, as do
    vectors that all have no entries. Further columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = whole_vectors(vectors, id_col, vector_col)
    path = new_run_dir(spark, "whitening")
    rows.select("x").distinct().write.parquet(path)
    fitted = spark.read.schema("x array<long>").parquet(path)
    whitener = fit_whitener(fitted, components)
    schema = "id long, component int, squares decimal(38,0), cross decimal(38,0), whitened double"
    if whitener is None:
        error, explained, n, rest = 0.0, [0.0], 1, [0]
        parts = spark.createDataFrame([], schema)
    else:
        error, explained, n = identity_error(fitted, whitener), whitener.explained, whitener.n
        rest = [s % n for s in whitener.sums]
        whole, tail = np.array([s // n for s in whitener.sums], np.int64), np.array(rest, np.int64)
        k = whitener.axes.shape[1]

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch.column("x"))
                    near = x - whole
                    most = int(np.abs(near).max())
                    if most < 0 or x.shape[1] * most * max(most, n) >= 1 << 63:  # too large for machine integers
                        near = x.astype(object) - whole
                    values = whitener.project(x).reshape(-1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                         pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                         _decimals(np.repeat((near * near).sum(axis=1), k)), _decimals(np.repeat(near @ tail, k)),
                         pa.array(values, mask=np.isnan(values))], ["id", "component", "squares", "cross", "whitened"])

        parts = rows.select(F.col("id").cast("long").alias("id"), "x").mapInArrow(project, schema)

    def exact(value: int):
        return F.lit(str(value)).cast("decimal(38,0)")

    # With x = whole + near and sums = n * whole + rest, n * x - sums is n * near - rest.
    deviation = F.try_add(F.try_subtract(F.try_multiply(exact(n * n), F.col("squares")), F.try_multiply(
        exact(2 * n), F.col("cross"))), exact(sum(r * r for r in rest)))
    return parts.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"),
                        deviation.cast("decimal(38,0)").alias("deviation"), "whitened",
                        F.array(*map(F.lit, explained))[F.col("component") - 1].alias("explained"),
                        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector of the ``embeddings`` table, whitened. A ``deviation`` too large for a long is null,
    and ``exact_deviation`` always has it."""
    found = whiten(read_table(spark, root, "embeddings"))
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                        "explained", "identity_error", F.col("deviation").alias("exact_deviation"))
