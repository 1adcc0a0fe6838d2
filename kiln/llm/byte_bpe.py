"""Byte-level BPE encoding and decoding by merge ranks.

A text is cut into pieces by the split pattern. The bytes of each distinct piece are folded by their
ranked merges: the adjacent pair whose joined bytes have the lowest rank becomes one part, until no
pair has a rank. Every task remembers the pieces it has folded. Decoding joins the bytes of the ids.

``fold_words`` does the same fold with higher-order functions for a column of words.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import read_table, ship_package

#: How texts are cut before merging; white space is that of the Unicode property.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Maps pieces to their ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        # A pattern that takes the whole piece leaves nothing but the merges.
        self.fold = tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = packed = array("I", self.fold(piece)).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=1)
def shared_encoder(ranks_path: str) -> Encoder:
    """One encoder a worker process, which keeps its memory from task to task."""
    return Encoder(read_ranks(ranks_path))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False) -> DataFrame:
    """``id_col, n_tokens, ids, decoded`` of every row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the bytes that they decode to. With
    ``digests`` both are replaced by their SHA-256 in the task. A null text is empty and has no
    tokens, repeated rows are encoded alike, an empty table gives an empty result, and further
    columns of ``docs`` are not read. ``ranks_path`` has to exist on every executor.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts, ids, decoded = [], [], []
                for text in part.column("text"):
                    packed = encoder.encode(text.as_py())
                    counts.append(len(packed) // 4)
                    plain = encoder.decode(packed)
                    ids.append(hashlib.sha256(packed).digest() if digests else packed)
                    decoded.append(hashlib.sha256(plain).digest() if digests else plain)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                                                  pa.array(decoded, pa.binary())], [id_col, "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, n_tokens long, ids binary, decoded binary")


def fold_words(word: Column, ranks: dict[bytes, int], buckets: int = 1 << 16) -> Column:
    """Ids of each word by higher-order functions alone, for tables of distinct words.

    ``aggregate`` makes one merge a step. The rank map is a literal array of buckets, since a lookup in
    a map of this size would compare every key. A null word gives null.
    """
    spark = SparkSession.active()
    keys = [(token.hex().upper(), rank) for token, rank in ranks.items()]
    table = (spark.createDataFrame(pa.table({"k": [k for k, _ in keys], "r": pa.array([r for _, r in keys], pa.int32())}))
             .groupBy(F.pmod(F.xxhash64("k"), F.lit(buckets)).cast("int").alias("b"))
             .agg(F.map_from_entries(F.collect_list(F.struct("k", "r"))).alias("m")).collect())
    maps = {row["b"]: row["m"] for row in table}
    literal = F.from_json(F.lit(json.dumps([maps.get(i, {}) for i in range(buckets)])), "array<map<string,int>>")

    def rank(key: Column) -> Column:
        return F.try_element_at(F.get(literal, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")), key)

    none = F.lit(len(ranks))
    parts = F.regexp_extract_all(F.hex(word.cast("binary")), F.lit("(..)"), F.lit(1))

    def merge(acc: Column, _: Column) -> Column:
        found = F.transform(acc, lambda x, i: F.coalesce(rank(F.concat(x, F.get(acc, i + 1))), none))
        return F.aggregate(F.array(F.struct(found.alias("f"))), acc, lambda a, s: F.when(
            F.array_min(s["f"]) == none, a).otherwise(F.aggregate(
                F.array(F.array_position(s["f"], F.array_min(s["f"])).cast("int")), a, lambda p, i: F.concat(
                    F.slice(p, 1, i - 1), F.array(F.concat(F.get(p, i - 1), F.get(p, i))),
                    F.slice(p, i + 2, F.size(p))))))

    steps = F.sequence(F.lit(1), F.greatest(F.octet_length(word), F.lit(1)))
    return F.when(F.octet_length(word) == 0, F.array().cast("array<int>")).otherwise(
        F.transform(F.aggregate(steps, parts, merge), rank))


def document_encodings(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of what these decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = encode_texts(read_table(spark, root, "documents"), path, digests=True)
    return found.select("doc_id", "n_tokens", F.lower(F.hex("ids")).alias("ids_sha256"),
                        F.lower(F.hex("decoded")).alias("decoded_sha256"))
