"""Language identification by rank-order profiles of character n-grams.

A profile lists the ``PROFILE`` most frequent runs of one to three letters of a language, word
boundaries included. A text is ranked the same way. Its distance to a language is the sum of how far each of its
n-grams is out of place there; an n-gram that the profile lacks counts as ``PROFILE`` places. The
language at the least distance wins.

Counts for profiles cover all texts given: tasks add up the n-grams of their texts by language, and
Spark adds the sums. Only the profiles, a few hundred n-grams for each language, are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.words import slices
from kiln.session import cut_lineage, read_table, ship_package

PROFILE = 400
UNKNOWN = "und"
MOST_LANGUAGES = 8000  # there are fewer in ISO 639-3; bounds what is sent to every task
EDGE, NOTHING = 0, 1   # symbols of a word boundary, and of the places that a short n-gram leaves empty
_CODE_BITS = 21        # of a Unicode character
_MASK = (1 << _CODE_BITS) - 1


def _letters(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each character as a symbol, and the lower-case letter that each symbol stands for."""
    there = np.flatnonzero(np.bincount(codes))
    lower = [ord(c.lower()[0]) if (c := chr(i)).isalpha() else EDGE for i in there.tolist()]
    alphabet = np.unique(np.array([EDGE, NOTHING, *lower]))
    table = np.zeros(int(there[-1]) + 1, np.int64)
    table[there] = np.searchsorted(alphabet, lower)
    return table[codes], alphabet


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, n-gram and count, sorted by the first two. N-grams hold a letter in every 21 bits."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(np.asarray(pc.utf8_length(texts)).astype(np.int64) + 1)
    codes = np.frombuffer((" " + " ".join(texts.to_pylist()) + " ").encode("utf-32-le"), np.uint32)
    symbols, alphabet = _letters(codes)
    keep = np.ones(len(codes), bool)
    keep[1:] = (symbols[1:] != EDGE) | (symbols[:-1] != EDGE)  # one boundary between words
    place, symbols = np.flatnonzero(keep), symbols[keep]
    owner = np.searchsorted(ends, place - 1, side="right")
    bits = int(len(alphabet)).bit_length()
    grams = []
    for size in (1, 2, 3):
        n = len(symbols) - size + 1
        if n <= 0:
            continue
        runs = [symbols[i:i + n] for i in range(size)]
        # An edge may begin or end an n-gram, but not stand alone or inside it.
        sound = symbols[:n] != EDGE if size == 1 else runs[1] != EDGE if size == 3 else (runs[0] != EDGE) | (runs[1] != EDGE)
        key = owner[1:n + 1] if size == 3 else np.where(runs[0] != EDGE, owner[:n], owner[size - 1:size - 1 + n])
        for run in [*runs, *[np.full(n, NOTHING)] * (3 - size)]:
            key = key << bits | run
        grams.append(key[sound])
    keys, counts = np.unique(np.concatenate(grams) if grams else np.empty(0, np.int64), return_counts=True)
    mask = (1 << bits) - 1
    out = alphabet[keys >> 2 * bits & mask]
    for shift in (bits, 0):
        out = out << _CODE_BITS | alphabet[keys >> shift & mask]
    return keys >> 3 * bits, out, counts


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a batch by language."""
    for batch in batches:
        parts = []
        for part in slices(batch, "text"):
            owner, grams, counts = ngrams(part.column("text"))
            parts.append(pa.table({"lang": part.column("lang").take(pa.array(owner)), "gram": grams, "n": counts}))
        if parts:
            total = pa.concat_tables(parts).group_by(["lang", "gram"]).aggregate([("n", "sum")])
            yield from total.select(["lang", "gram", "n_sum"]).rename_columns(["lang", "gram", "n"]).combine_chunks().to_batches()


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> DataFrame:
    """``lang, gram, place``: the ``size`` most frequent n-grams of each language in all texts of ``docs``.

    Of equally frequent n-grams the one with the smaller characters comes first. Rows without
    a language or a text teach nothing.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = rows.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size).drop("n")


class Profiles:
    """Profiles of all languages as one table of places: a row for each n-gram, a column for each language."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.size = size
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        column = {lang: i for i, lang in enumerate(self.languages)}
        self.places = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)  # the last row: unknown n-grams
        for lang, gram, place in rows:
            self.places[np.searchsorted(self.grams, gram), column[lang]] = place

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Column of the nearest language of each text, -1 without letters, and a score from 0 to 1."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        owner, grams, counts = ngrams(texts)
        if not len(grams) or not self.languages:
            return best, score
        order = np.lexsort((-counts, owner))
        owner, grams, counts = owner[order], grams[order], counts[order]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        place = np.arange(len(owner)) - np.repeat(first, np.diff(first, append=len(owner)))
        top = place < self.size
        owner, grams, place = owner[top], grams[top], place[top]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.places[np.where(self.grams[at] == grams, at, len(self.grams))]
        out = np.where(known < 0, self.size, np.abs(known - place[:, None]))
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        distance = np.add.reduceat(out, first) / (np.diff(first, append=len(owner)) * self.size)[:, None]
        best[owner[first]] = distance.argmin(axis=1)
        score[owner[first]] = 1 - distance.min(axis=1)
        return best, score


def identify(docs: DataFrame, profiles: DataFrame, text_col: str = "text", size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the worst distance that the text stays clear of.

    Only the text is read. One that is null or has no letter gets ``und`` and 0, as does every text
    where no language was learned; of languages at the same distance the first by name wins.
    """
    ship_package(docs.sparkSession)
    rows = [tuple(r) for r in profiles.select("lang", "gram", "place").limit(size * MOST_LANGUAGES + 1).collect()]
    if len(rows) > size * MOST_LANGUAGES:
        raise ValueError(f"profiles of more than {MOST_LANGUAGES} languages")
    known = Profiles(rows, size)
    names = pa.array([*known.languages, UNKNOWN], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, own[text_col]):
                best, score = known.judge(part.column(own[text_col]))
                yield pa.RecordBatch.from_arrays([*part.columns, names.take(pa.array(best % len(names))), pa.array(score)],
                                                 [*part.schema.names, "lang_pred", "score"])

    own = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    types = ", ".join(f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in own.items())
    found = docs.toDF(*own.values()).mapInArrow(judge, f"{types}, lang_pred string, score double")
    return found.select(*(F.col(n).alias(c) for c, n in own.items()), "lang_pred", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those whose id isn't held out for testing (a quarter)."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = cut_lineage(learn_profiles(docs.where(~held_out)))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
