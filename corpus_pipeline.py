"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes what the step before kept; all but the last return
documents. ``run`` writes the result of each step as Parquet and reads it again, so a step that
fails can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import content_sort, jaccard_join, packing, quality_rules, repeated_phrases
from kiln.session import new_run_dir, read_table


def _row_key(doc_id: Column, content: Column) -> Column:
    """Text that names a row by its id and a hash of its content, as an id may stand for several texts."""
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("none")), content.cast("string"))


def _chosen(docs: DataFrame, content: Column, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``doc_id, content`` in ``chosen``; ``content`` says how to take it from ``docs``.

    Names inside can't clash with those of ``docs``, whose columns are renamed for the join.
    """
    own = [f"_{i}" for i in range(len(docs.columns))]
    rows = docs.select(_row_key(F.col("doc_id"), content).alias("row"), *(F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, own)))
    wanted = chosen.select(_row_key(F.col("doc_id"), F.col("content")).alias("wanted"))
    kept = rows.join(wanted, F.col("row") == F.col("wanted"), "left_semi").dropDuplicates(["row"])
    return kept.select(*own).toDF(*docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents by the quality rules and remove lines that a host repeats everywhere.

    A null text fails for its length, rows without a source are one host, and rows with equal texts and sources
    share their fate. Ids are not looked at.
    """
    return quality_rules.keep_good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the row with the smallest id of each group of texts that differ in white space at most.

    Null texts are empty texts, a null id comes after all others, and of repeated rows one stays. Rows that share an
    id but not a text are judged apart.
    """
    kept = content_sort.exact_copies(docs).where("kept").withColumnRenamed("text_sha256", "content")
    return _chosen(docs, F.sha2(content_sort.normalised(F.col("text")), 256), kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the row with the smallest id of each group that links between similar texts join.

    Texts without words are similar to nothing and stay. A null id comes after all others, and of repeated rows one
    stays. Rows that share an id but not a text are judged apart.
    """
    found = jaccard_join.similar_documents(docs)
    first = found.where("cluster is not null").groupBy("cluster").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "content")).alias("first"))
    kept = first.select("first.doc_id", "first.content").union(found.where("cluster is null").select("doc_id", "content"))
    return _chosen(docs, F.xxhash64("text"), kept)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go.

    Earlier means a smaller id; a null id is the largest, and rows that share an id cut nothing from each other.
    A text without words has nothing left from the start.
    """
    own = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    left = repeated_phrases.strip_repeats(docs.toDF(*own.values()), own["doc_id"], own["text"]).where("n_removed < n_words")
    left = left.select(*own.values()).toDF(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in own else left


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents into sequences of equal length.

    A text without words has no bin, repeated rows are placed like other copies, and a null source is no source.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    out = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
