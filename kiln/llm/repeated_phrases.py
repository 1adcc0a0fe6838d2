"""Removal of passages that an earlier document already has.

A passage is a run of windows of ``WINDOW`` words. Three steps find them in all documents:

1. Each window picks the smallest hash among its runs of ``ANCHOR`` words. Equal windows pick the same
   one, so only windows whose pick occurs in several documents can recur. Neighbouring windows
   mostly share their pick, which keeps this first shuffle small.
2. The windows left are grouped by their own hash; those that start in a document with a smaller id
   are confirmed.
   A text that an earlier document has whole is one passage and needs no windows.
3. Documents are streamed in shards. The confirmed windows of a shard, merged into whole passages,
   are compiled into one Aho-Corasick automaton, which then locates every occurrence in the
   documents of the shard. An automaton is as large as a shard, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.words import Words, slices, split_words
from kiln.session import read_table, ship_package

WINDOW = 13
ANCHOR = 5
FREQUENT = 0.001  # keys with a larger share of all rows are dealt over several groups
GROUPS = 1024
_LAST_ID = (1 << 63) - 1


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window that lies in one text."""
    hashes, inside = words.grams(WINDOW)
    grams, _ = words.grams(ANCHOR)
    anchors = grams[:len(hashes)].copy()
    for i in range(1, WINDOW - ANCHOR + 1):
        np.minimum(anchors, grams[i:i + len(hashes)], out=anchors)
    first = np.flatnonzero(inside)
    return first, hashes[first], anchors[first]


def _rows(ids: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(values.view(np.int64))], ["id", name])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            first, _, anchors = windows(words)
            ids = np.asarray(part.column("id"))[words.owner()[first]]
            new = np.ones(len(ids), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (ids[1:] != ids[:-1])
            yield _rows(ids[new], anchors[new], "anchor")


def _candidates(often: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with a shared anchor; a frequent window has one of the anchors ``often``."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            first, hashes, anchors = windows(words)
            shared = np.isin(anchors, np.asarray(part.column("anchors").flatten()).view(np.uint64))
            found = _rows(np.asarray(part.column("id"))[words.owner()[first[shared]]], hashes[shared], "window")
            yield found.append_column("frequent", pa.array(np.isin(anchors[shared].view(np.int64), often)))


def _passages(starts: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges covered by windows that start at these words, merged where windows follow each other."""
    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
    return [(int(run[0]), int(run[-1]) + WINDOW) for run in np.split(starts, cuts) if len(run)]


def locate(ids: list[int], texts: list[list[str]], found: list[list[tuple[int, int]]]) -> list[np.ndarray]:
    """Mark the words of every text that lie in a passage found in it or in a text with a smaller id."""
    phrases = ahocorasick.Automaton()
    for doc, words, ranges in zip(ids, texts, found):
        for a, b in ranges:
            phrase = f" {' '.join(words[a:b])} "
            owner = phrases.get(phrase, None)
            if owner is None or doc < owner[0]:
                phrases.add_word(phrase, (doc, b - a))
    phrases.make_automaton()
    out = []
    for doc, words in zip(ids, texts):
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)  # the space after each word
        edges = np.zeros(len(words) + 1, np.int64)
        for at, (owner, size) in phrases.iter(f" {' '.join(words)} "):
            if owner <= doc:
                last = int(np.searchsorted(ends, at)) + 1
                edges[last - size] += 1
                edges[last] -= 1
        out.append(np.cumsum(edges[:-1]) > 0)
    return out


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, texts = split_words(part.column("text")), part.column("text").to_pylist()
            hashes, inside = words.grams(WINDOW)
            marks, whole = part.column("windows"), part.column("source").is_valid().to_numpy(zero_copy_only=False)
            chosen, found = [], []
            for i in np.flatnonzero(whole | np.asarray(marks.is_valid())).tolist():
                a, b = words.firsts[i], words.firsts[i + 1] - WINDOW + 1
                hit = np.ones(max(0, b - a), bool) if whole[i] else np.isin(
                    hashes[a:max(a, b)], np.asarray(marks[i].values).view(np.uint64))
                chosen.append(i)
                found.append(_passages(np.flatnonzero(hit)))
            removed = np.zeros(len(texts), np.int64)
            if chosen:
                raw, ids = words.data.tobytes(), part.column("id").to_pylist()
                bounds = [(int(words.firsts[i]), int(words.firsts[i + 1])) for i in chosen]
                split = [[raw[s:e].decode() for s, e in zip(words.starts[a:b], words.ends[a:b])] for a, b in bounds]
                for i, (a, b), gone in zip(chosen, bounds, locate([ids[i] for i in chosen], split, found)):
                    removed[i] = gone.sum()
                    if gone.any():
                        stops = np.append(words.starts[a + 1:b], words.ends[b - 1])
                        flips = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True]))))
                        texts[i] = b"".join(raw[words.starts[a + s]:stops[e - 1] if e < b - a else words.ends[b - 1]]
                                            for s, e in zip(flips[::2], flips[1::2])).decode().rstrip(" \t\n\v\f\r")
            at = part.schema.get_field_index("text")
            out = part.set_column(at, "text", pa.array(texts, part.schema.field("text").type)).drop_columns(["windows", "source", "id"])
            yield out.append_column("n_words", pa.array(np.diff(words.firsts))).append_column("n_removed", pa.array(removed))


def _frequent(rows: DataFrame, key: str) -> list[int]:
    """A thousand keys at most, with every one among them that over ``FREQUENT`` of the rows have."""
    return rows.freqItems([key], FREQUENT).first()[0]


def _repeats(rows: DataFrame, key: str) -> DataFrame:
    """The rows ``id, key`` whose key a smaller id has too, and a smaller id as ``source``.

    Rows of keys marked ``frequent`` are dealt over groups, so that no task gets all of them. All but the smallest id
    of a group are then known to be repeats; the smallest ones are compared with each other.
    """
    # Both uses read this one shuffle, as long as they take the same columns of it and filter nothing below it.
    dealt = rows.select("id", key, F.when(F.col("frequent"), F.pmod(F.xxhash64("id"), F.lit(GROUPS))).alias("deal")).repartition(key, "deal")
    first = "first(id) over (partition by {} order by id rows unbounded preceding) as source"
    heads = dealt.groupBy(key, "deal").agg(F.min("id").alias("id"), F.max("deal").alias("dealt")).where("dealt is not null")
    return dealt.selectExpr("id", key, first.format(f"{key}, deal")).union(
        heads.selectExpr("id", key, first.format(key))).where("source < id")


def strip_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages of smaller ids, and with ``n_words`` and ``n_removed``.

    Words are runs of characters other than ASCII white space. Each word covered by a window of
    13 words that also starts in a document with a smaller id is removed, with the space after
    it; other texts stay as they are. Windows are judged on the input, not on what is left. A null
    text has no words and stays null, a null id counts as the largest, rows that share an id
    are never copies of each other, and an empty table gives an empty result. Other columns are kept.
    """
    ship_package(docs.sparkSession)
    own = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != text_col}
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID))
    rows = docs.select(order.alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("content"), *(F.col(f"`{c}`").alias(n) for c, n in own.items()))
    # Both joins below read this one shuffle, as long as they take the same columns of it.
    dealt = rows.repartition("id")

    contents = rows.select("id", "content")
    copies = _repeats(contents.withColumn("frequent", F.col("content").isin(_frequent(contents, "content"))), "content").select(
        F.col("id").alias("copy"), F.col("content").alias("same"), "source").distinct()
    # Compared by a condition that is no join key, so that the documents stay where they are.
    is_copy = (F.col("id") == F.col("copy")) & (F.col("content").bitwiseXOR(F.col("same")) == 0)

    anchors = rows.select("id", "text").mapInArrow(_anchors, "id long, anchor long")
    # Frequent anchors count as shared without a look at their rows, which are dealt over many groups.
    often = _frequent(anchors, "anchor")
    shared = anchors.withColumn("frequent", F.col("anchor").isin(often)).withColumn("deal", F.when(F.col("frequent"), F.col("id"))).selectExpr(
        "id", "anchor", "frequent", "lag(id) over (partition by anchor, deal order by id) as before",
        "lead(id) over (partition by anchor, deal order by id) as after").where("frequent or before <> id or after <> id")
    shared = shared.groupBy(F.col("id").alias("of")).agg(F.collect_list("anchor").alias("anchors"))
    # An anti join would be moved below the shuffle of the texts, which could then not be shared.
    found = dealt.join(copies, is_copy, "left").where("copy is null").join(
        shared, F.col("id") == F.col("of")).mapInArrow(partial(_candidates, np.array(often, np.int64)),
                                                       "id long, window long, frequent boolean")
    known = _repeats(found, "window").groupBy(F.col("id").alias("of")).agg(F.collect_list("window").alias("windows"))

    ready = dealt.join(known, F.col("id") == F.col("of"), "left").join(copies, is_copy, "left").drop(
        "of", "copy", "same", "content")
    types = {n: docs.schema[c].dataType.simpleString() for c, n in own.items()}
    schema = ", ".join(["text string", *(f"{n} {t}" for n, t in types.items()), "n_words long, n_removed long"])
    out = ready.mapInArrow(_strip, schema)
    return out.select(*(F.col("text" if c == text_col else own[c]).alias(c) for c in docs.columns), "n_words", "n_removed")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the words that stay."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return strip_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
