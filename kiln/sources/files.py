"""Readers for the original file formats, producing the tables the jobs read.

- ``read_csv_table``: a county CSV file (header row, quoted fields with
  commas, Latin-1 text, empty cells missing).
- ``read_idx_digits``: digit images and labels in the IDX format (big-endian
  header: magic number, then one 32-bit size per dimension), paired by file
  name and record position, gzip or plain. Result shaped like ``digit_images``.
- ``read_scan_folder``: image and mask files of ``{split}/{image|mask}/``
  folders, decoded by Spark's image source. Result shaped like ``scan_files``.
- ``read_graph_dataset``: a graph collection in the five-file text layout
  (edge list, node-to-graph indicator, graph labels, node attributes, node
  labels) in which the 1-based line number is the id. Results shaped like
  ``graph_nodes``, ``graph_edges`` and ``graph_labels``.

Line numbers come from the file splits themselves: every row keeps its
split's start offset, per-split row counts give each split's first line
number, and a row's position within its split finishes the number, so no
file is read by a single task and no row is shuffled.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.sources.idx import read_idx

LATIN_1 = "ISO-8859-1"


def snake_case(name: str) -> str:
    """``TARGET_deathRate`` -> ``target_death_rate``, ``PctNoHS18_24`` -> ``pct_no_hs18_24``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return re.sub(r"_+", "_", spaced).lower()


def read_csv_table(spark: SparkSession, path: str, encoding: str = LATIN_1,
                   schema: T.StructType | str | None = None, snake_case_names: bool = False) -> DataFrame:
    """A CSV file with a header row; types inferred unless ``schema`` is given.
    With ``snake_case_names`` camel-case headers become the snake-case column
    names the county jobs use."""
    reader = (spark.read.option("header", True).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*[snake_case(c) for c in df.columns]) if snake_case_names else df


def read_text_table(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A CSV file with a header row, every cell as the text that was delivered; an empty cell is null.

    Nothing is guessed from the data, so the columns are the same for every delivery and the file is read once.
    """
    return (spark.read.option("header", True).option("encoding", encoding).option("quote", '"').option("escape", '"')
            .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


# ------------------------------------------------------------------ text lines

def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line, value): every line of the text file(s) at ``path`` with its
    1-based line number within its file."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_pos"))
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return lines.join(blocks, ["file", "block"]).select(
        "file", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line"), "value")


def _numbered(spark: SparkSession, path: str, key: str) -> DataFrame:
    return numbered_lines(spark, path).where(F.trim("value") != "").select(F.col("line").alias(key), "value")


def read_graph_dataset(spark: SparkSession, folder: str, prefix: str, node_attributes: bool = True,
                       node_labels: bool = True) -> dict[str, DataFrame]:
    """``{"graph_nodes", "graph_edges", "graph_labels"}`` from the text files
    ``<prefix>_A.txt``, ``_graph_indicator``, ``_graph_labels`` and, when present
    (flags), ``_node_attributes`` and ``_node_labels``."""
    def name(part):
        return os.path.join(folder, f"{prefix}_{part}.txt")

    def whole(col):
        return F.trim(col).cast("long")

    edge_text = _numbered(spark, name("A"), "_line")
    ends = F.split(F.col("value"), ",")
    edges = edge_text.select(whole(ends[0]).alias("src"), whole(ends[1]).alias("dst"))
    indicator = _numbered(spark, name("graph_indicator"), "node_id").select(
        "node_id", whole(F.col("value")).alias("graph_id"))
    labels = _numbered(spark, name("graph_labels"), "graph_id").select(
        "graph_id", whole(F.col("value")).cast("int").alias("label"))
    nodes = indicator
    if node_attributes:
        attrs = _numbered(spark, name("node_attributes"), "node_id").select(
            "node_id", F.transform(F.split(F.col("value"), ","), lambda v: F.trim(v).cast("double")).alias("attrs"))
        nodes = nodes.join(attrs, "node_id", "left")
    else:
        nodes = nodes.withColumn("attrs", F.lit(None).cast("array<double>"))
    if node_labels:
        per_node = _numbered(spark, name("node_labels"), "node_id").select(
            "node_id", whole(F.col("value")).cast("int").alias("node_label"))
        nodes = nodes.join(per_node, "node_id", "left")
    else:
        nodes = nodes.withColumn("node_label", F.lit(None).cast("int"))
    return {"graph_nodes": nodes.select("node_id", "graph_id", "node_label", "attrs"),
            "graph_edges": edges, "graph_labels": labels}


# ------------------------------------------------------------------ IDX files

def read_idx_digits(spark: SparkSession, path: str) -> DataFrame:
    """Digit rows (image_id, shard, ordinal, height, width, pixels, label) from IDX image and label files.

    Every file is read by as many tasks as its size asks for; see :mod:`kiln.sources.idx`."""
    return read_idx(spark, path).select(
        F.xxhash64("shard", F.col("ordinal").cast("int")).alias("image_id"), "shard", F.col("ordinal").cast("int").alias("ordinal"),
        "height", "width", "pixels", "label")


# ------------------------------------------------------------------ image folders

@F.pandas_udf(T.BinaryType())
def _bgr_to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Spark's image source stores colour pixels as BGR(A); reorder to RGB(A)."""
    out = []
    for raw, c in zip(data, channels):
        if c in (3, 4):
            px = np.frombuffer(raw, dtype=np.uint8).reshape(-1, c)
            order = [2, 1, 0] if c == 3 else [2, 1, 0, 3]
            out.append(px[:, order].tobytes())
        else:
            out.append(bytes(raw))
    return pd.Series(out)


def read_scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """``scan_files`` rows from ``root/{split}/{image|mask}/*``: path relative to
    ``root``, split, kind, size, channels, modification time and decoded bytes
    (row-major, channels interleaved, RGB order). Files that can't be decoded are
    left out; :func:`unreadable_scans` lists them."""
    images = (spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true")
              .load(root).select("image.*", F.col("_metadata.file_modification_time").alias("modified_at")))
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("origin"), "^.*?" + re.escape(base), "")
    parts = F.split(rel, "/")
    return images.select(rel.alias("path"), parts[0].alias("split"), parts[1].alias("kind"),
                         "height", "width", F.col("nChannels").alias("channels"), "modified_at",
                         _bgr_to_rgb(F.col("data"), F.col("nChannels")).alias("data")).where(
        F.col("kind").isin("image", "mask"))


def unreadable_scans(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of every file below ``root`` that can't be decoded as an image."""
    return (spark.read.format("image").option("recursiveFileLookup", "true").load(root)
            .where("image.height < 0").select(F.col("image.origin").alias("path")))
