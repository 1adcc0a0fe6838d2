"""Exact deduplication by sorting texts on their content.

Texts are normalised (each run of ASCII white space becomes one space) and
range-partitioned by sampled splitters on (leading characters, content hash,
id). Spark's external sort then places equal texts side by side, and each text
is compared in full with its neighbour. Since the id is part of the range key, a
text that fills a third of the table is spread over many partitions; groups
that reach the edge of a partition are joined afterwards from at most a few
rows per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import cut_lineage, read_table, ship_package

SPACE_RUN = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 24
FLUSH_ROWS = 20_000
_FOUND = "id long, keep_id long, size long, digest binary, first boolean, edge int"


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in one sorted partition.

    Of each group only ids are held, never its texts. ``edge`` is the number of
    the partition for groups that may go on in the one before or after.
    """
    part = TaskContext.get().partitionId()
    out: list[list] = [[], [], [], [], [], []]
    text, digest, key, ids = None, None, None, []
    first_key = None

    def close(edge: bool) -> None:
        out[0].extend(ids)
        out[1].extend([ids[0]] * len(ids))
        out[2].extend([len(ids)] * len(ids))
        out[3].extend([digest] * len(ids))
        out[4].extend([True] + [False] * (len(ids) - 1))
        out[5].extend([part if edge else None] * len(ids))

    def flush() -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_(), pa.int32())
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                           ["id", "keep_id", "size", "digest", "first", "edge"])
        for column in out:
            column.clear()
        return batch

    for batch in batches:
        texts, hashes, row_ids = batch.column("norm"), batch.column("hash").to_pylist(), batch.column("id").to_pylist()
        for i, (row_key, row_id) in enumerate(zip(hashes, row_ids)):
            row_text = texts[i].as_buffer()
            if ids and row_key == key and row_text.equals(text):
                ids.append(row_id)
                continue
            if ids:
                close(key == first_key)
                if len(out[0]) >= FLUSH_ROWS:
                    yield flush()
            else:
                first_key = row_key
            text, key, ids = row_text, row_key, [row_id]
            digest = hashlib.sha256(row_text).digest()
        if ids:  # let go of the batch that the last text points into
            text = pa.py_buffer(text.to_pybytes())
    if ids:
        close(True)
    yield flush()


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of space, tab, line
    feed, vertical tab, form feed or carriage return is replaced by one space; a
    null text counts as empty. In each group of equal texts the row with the
    smallest id is kept; of repeated rows with that id, one. Null ids come last,
    so they are kept only where a group has no other. ``text_sha256`` is of the
    normalised text. An empty table gives an empty result; further columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("norm"))
    keyed = keyed.select("id", "norm", F.substring("norm", 1, PREFIX_CHARS).alias("prefix"),
                         F.xxhash64("norm").alias("hash"))
    last = F.col("id").asc_nulls_last()
    ranged = keyed.repartitionByRange("prefix", "hash", last)
    ordered = ranged.sortWithinPartitions("prefix", "hash", "norm", last).select("id", "norm", "hash")
    found = cut_lineage(ordered.mapInArrow(_groups, _FOUND))

    # At most the first and last groups of each partition: two rows a partition.
    edges = (found.where(F.col("edge").isNotNull() & F.col("first"))
             .groupBy("digest")
             .agg(F.sum("size").alias("all_size"),
                  F.min(F.struct(F.col("keep_id").isNull().alias("none"), "keep_id", "edge")).alias("winner")))
    joined = found.join(F.broadcast(edges), "digest", "left")
    crossing = F.col("winner").isNotNull() & F.col("edge").isNotNull()
    return joined.select(
        F.col("id").alias(id_col),
        F.when(crossing, F.col("winner.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(crossing, F.col("all_size")).otherwise(F.col("size")).alias("group_size"),
        (F.col("first") & (~crossing | (F.col("edge") == F.col("winner.edge")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of another, over the whole ``documents`` table."""
    return exact_copies(read_table(spark, root, "documents"))
