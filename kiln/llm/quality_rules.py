"""Quality rules: per-document measures, then lines that too many documents of a host share.

Everything runs as DataFrame expressions. Each text is read once and reduced to a narrow row: its
measures and the hashes of its normalised lines. The number of distinct documents that hold a line
is counted per host; exact copies on one host count once, so a page that was crawled many times does
not turn its own lines into boilerplate. Lines above the limits are removed, and a document that
loses more than half of its characters is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import cut_lineage, read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LINE_MIN_DOCS = 10
LINE_MAX_SHARE = 0.05
MAX_REMOVED_SHARE = 0.5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def line_hash(line: Column) -> Column:
    """Equal for lines that differ only in letter case and spaces around them."""
    return F.xxhash64(F.lower(F.trim(line)))


def shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One narrow row for each row of ``docs``: id, host, content hash, measures and line hashes."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("*", words_of(F.col("text")).alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # Windows of three words as one sorted array of longs: the hash above, the position below.
    count = F.greatest(F.size("words") - 2, F.lit(0))
    rows = rows.select("*", F.length(F.bin(F.size("words").cast("long"))).alias("bits"), F.arrays_zip(
        *(F.slice("words", first, count).alias(f"w{first}") for first in (1, 2, 3))).alias("triples"))
    rows = rows.select("*", F.sort_array(F.transform("triples", lambda x, i: shift_left(
        F.xxhash64(x), F.col("bits")).bitwiseOR(i.cast("long")))).alias("windows"),
        shift_left(F.lit(-1).cast("long"), F.col("bits")).alias("above"))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(y).bitwiseAND(F.col("above")) == 0, F.lit(False))

    first = F.filter("windows", lambda x, i: same(x, F.get("windows", i + 1)))
    later = F.filter("windows", lambda x, i: same(x, F.get("windows", i - 1)))
    rows = rows.select("*", first.alias("first"))
    rows = rows.select("*", F.when(F.size("first") > 0, F.array_union("first", later)).otherwise(F.col("first")).alias("twice"))
    rows = rows.select("*", F.sort_array(F.transform("twice", lambda x: x.bitwiseAND(F.bitwise_not("above")))).alias("repeats"))
    covered = F.transform("repeats", lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("repeats", i + 1) - p, F.lit(3).cast("long"))))
    return rows.select(
        "id", "host", F.xxhash64("text").alias("content"),
        F.size("words").cast("long").alias("n_words"),
        F.length("text").alias("n_chars"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _total(covered).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_hash(x).alias("hash"), F.length(x).alias("chars")))
        .alias("lines"))


def frequent_lines(rows: DataFrame, min_docs: int, max_share: float) -> DataFrame:
    """(host, hash) of lines in at least ``min_docs`` documents and over ``max_share`` of the host's."""
    contents = rows.groupBy("host", "content").agg(F.first("lines").alias("lines"))
    hosts = contents.groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"))
    held = contents.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["hash"]))).alias("hash"))
    return (held.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_docs)
            .join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("docs") > max_share * F.col("host_docs")).select("host", "hash"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    min_docs: int = LINE_MIN_DOCS, max_share: float = LINE_MAX_SHARE) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``, then
    ``removed_chars`` and ``removed_lines`` (hashes of lines to remove), and ``host`` and
    ``content``, which name the judged text. A null text is empty and fails for its length. Rows
    with a null host form a host of their own, repeated rows are judged alike, an empty table gives
    an empty result, and further columns of ``docs`` are not read.
    """
    rows = cut_lineage(measures(docs, id_col, text_col, host_col))
    frequent = frequent_lines(rows, min_docs, max_share).select(F.col("host").alias("of"), "hash")
    lines = (rows.groupBy("host", "content").agg(F.first("lines").alias("lines"))
             .select("host", "content", F.explode("lines").alias("line"))
             .select("host", "content", F.col("line.hash").alias("line"), "line.chars"))
    removed = (lines.join(frequent, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("hash")))
               .groupBy(F.col("host").alias("of"), F.col("content").alias("text_hash"))
               .agg(F.sum("chars").alias("removed_chars"), F.collect_set("hash").alias("removed_lines")))
    joined = rows.join(removed, F.col("host").eqNullSafe(F.col("of")) & (F.col("content") == F.col("text_hash")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost = F.coalesce(F.col("removed_chars"), F.lit(0))
    return joined.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (lost <= MAX_REMOVED_SHARE * F.col("n_chars"))).alias("kept"),
        lost.alias("removed_chars"), "removed_lines", "host", "content")


def keep_good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` without rejected documents, and without the lines above the limits in the others."""
    judged = (judge_documents(docs, host_col, text_col, host_col).where("kept")
              .groupBy(F.col("host").alias("on"), F.col("content").alias("at"))
              .agg(F.first("removed_lines").alias("gone")))
    own = {c: f"_{i}" for i, c in enumerate(docs.columns)}  # any name may be taken in docs
    rows = docs.toDF(*own.values())
    given, host = F.col(own[text_col]), F.col(own[host_col])
    text = F.coalesce(given, F.lit(""))
    kept = rows.join(judged, host.cast("string").eqNullSafe(F.col("on")) & (F.xxhash64(text) == F.col("at")))
    clean = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("gone", line_hash(x))), "\n")
    kept = kept.withColumn(own[text_col], F.when(F.col("gone").isNull(), given).otherwise(clean))
    return kept.select(*(F.col(n).alias(c) for c, n in own.items()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of the ``documents`` table."""
    return judge_documents(read_table(spark, root, "documents")).drop("host", "content")
