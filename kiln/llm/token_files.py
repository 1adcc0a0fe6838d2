"""Token ids in Arrow files of equal-length sequences.

Documents are range-partitioned and sorted by id. Each task encodes its documents, ends each with
an end id and writes one Arrow IPC file whose batches hold fixed-size lists: ``ids`` (sequences of
``sequence_length`` tokens, cut without regard to documents) and ``mask`` (false where the last
sequence is padded). Sequence i of a file is at a known place of a known batch, so a memory-mapped
file gives any sequence, or any document by its start, without copying or parsing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.words import Words, cut_at_marks, slices, split_words
from kiln.session import cut_lineage, new_run_dir, read_table, ship_package

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 64
END_ID = 1
CACHED_WORDS = 400_000


class WordEncoder:
    """Encodes words with a ``tokenizers`` file and remembers their ids.

    Only for vocabularies that drop white space, so that the ids of a text are
    those of its words in order. The memory is cleared when it holds
    ``CACHED_WORDS`` words, which changes the speed but no result.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full, self.plain, self.latin = (Tokenizer.from_file(path) for _ in range(3))
        for encoder in (self.full, self.plain, self.latin):
            encoder.encode_special_tokens = True
        # Words of the letters a-z pass both steps unchanged, other small Latin letters only have their bytes renamed.
        self.plain.normalizer = self.plain.pre_tokenizer = self.latin.normalizer = None
        self.latin.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(i) for i in range(0xDF, 0x100) if chr(i).isalpha()]
        given = [*letters, "".join(letters)]
        self.renames = (self.full.encode(given, is_pretokenized=True, add_special_tokens=False).ids
                        == self.latin.encode(given, is_pretokenized=True, add_special_tokens=False).ids)
        self.size = self.full.get_vocab_size()
        # Where the vocabulary parts letters from punctuation anyway, words are cut there, so that fewer differ.
        spans = [span for _, span in self.full.pre_tokenizer.pre_tokenize_str("ab,.c")] if self.full.pre_tokenizer else []
        self.cuts = spans == [(0, 2), (2, 4), (4, 5)]
        vocabulary, suffix = self.full.get_vocab(), getattr(self.full.model, "end_of_word_suffix", None)
        self.last = np.zeros(1 + max(vocabulary.values(), default=0), bool)  # tokens that end a word
        if suffix:
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._clear()

    def _step(self, word: str) -> int:
        """Which encoder does for a word: 0 the full one, 1 that for a-z, 2 that for small Latin letters."""
        if not word.isalpha():
            return 0
        return 1 if word.isascii() else 2 if self.renames and word.islower() and max(word) <= "ÿ" else 0

    def _clear(self) -> None:
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.first, self.count = np.empty(0, np.int64), np.empty(0, np.int64)  # by slot, in the order of learning
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def _learn(self, words: list[str]) -> None:
        """Append the ids of new words to the memory, in the order given."""
        steps = np.fromiter(map(self._step, words), np.int8, len(words))
        firsts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for step, encoder in enumerate((self.full, self.plain, self.latin)):
            chosen = np.flatnonzero(steps == step)
            if not len(chosen):
                continue
            given = words if len(chosen) == len(words) else [words[i] for i in chosen.tolist()]
            ids, stops = np.empty(0, np.uint32), ()
            if step:
                ids = np.array(encoder.encode_batch_fast([given], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
                stops = np.flatnonzero(self.last[ids]) + 1
            if len(stops) == len(chosen):  # such a word has at most one last token, so each has its own
                count = np.diff(stops, prepend=0)
            else:
                found = encoder.encode(given, is_pretokenized=True, add_special_tokens=False)
                ids = np.array(found.ids, np.uint32)
                count = np.bincount(np.array(found.word_ids, np.int64), minlength=len(chosen))
            firsts[chosen], counts[chosen] = self.used + np.cumsum(count) - count, count
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate((self.ids[:self.used], np.empty(self.used + len(ids), np.uint32)))
            self.ids[self.used:self.used + len(ids)] = ids
            self.used += len(ids)
        self.first, self.count = np.concatenate((self.first, firsts)), np.concatenate((self.count, counts))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        if len(self.keys) > CACHED_WORDS:
            self._clear()
        if self.cuts:
            words = cut_at_marks(words)
        keys, where, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[at] != keys
        new |= at == len(self.keys)
        if new.any():
            raw, chosen, slots = words.data.tobytes(), where[new], len(self.first)
            self._learn([raw[a:b].decode() for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist())])
            self.slots = np.insert(self.slots, at[new], np.arange(slots, len(self.first)))
            self.keys = np.insert(self.keys, at[new], keys[new])
            at += np.cumsum(new) - new  # every new key before moved this one on
        slots = self.slots[at]
        count = self.count[slots][inverse]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.first[slots][inverse] - total[:-1], count) + np.arange(total[-1])]
        return ids, np.diff(total[words.firsts])


class TokenFile:
    """Random access to a file of sequences."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self.reader = pa.ipc.open_file(filesystem.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size
        self.batch, self.ids = -1, np.empty(0)

    def _open(self, number: int) -> np.ndarray:
        if number != self.batch:
            self.batch, self.ids = number, self.reader.get_batch(number).column("ids").flatten().to_numpy()
        return self.ids

    def sequence(self, number: int) -> np.ndarray:
        batch, row = divmod(number, BATCH_SEQUENCES)
        return self._open(batch)[row * self.length:(row + 1) * self.length]

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file on."""
        size, parts = BATCH_SEQUENCES * self.length, []
        while count > 0:
            batch, at = divmod(start, size)
            parts.append(self._open(batch)[at:at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


class _Writer:
    def __init__(self, filesystem: fs.FileSystem, path: str, length: int, small: bool):
        self.dtype = np.uint16 if small else np.uint32
        self.ids_type = pa.list_(pa.from_numpy_dtype(self.dtype), length)
        self.schema = pa.schema([("ids", self.ids_type), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = filesystem.open_output_stream(path)
        self.out, self.length, self.held, self.size = pa.ipc.new_file(self.sink, self.schema), length, [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.size += len(ids)
        whole = BATCH_SEQUENCES * self.length
        if self.size >= whole:
            ids = np.concatenate(self.held)
            for start in range(0, len(ids) - whole + 1, whole):
                self._write(ids[start:start + whole], whole)
            self.held, self.size = [ids[len(ids) - len(ids) % whole:]], len(ids) % whole

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = pa.array(np.arange(len(ids)) < used)
        self.out.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), type=self.ids_type),
             pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.held)
            self._write(np.concatenate((ids, np.zeros(-len(ids) % self.length, self.dtype))), len(ids))
        self.out.close()
        self.sink.close()


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """One encoder a worker process, which keeps its memory from task to task."""
    return WordEncoder(path)


def write_token_files(docs: DataFrame, out: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` to Arrow files in the folder ``out`` and read every document back.

    Returns ``id_col, start, n_tokens, ids_crc32, file, file_start``: ``start`` counts the ids of all
    documents before this one in ascending id order, ``file_start`` those in its file; the checksum
    is of the ids read back, as little-endian 32-bit integers. A null or empty text has the end id
    alone. Null ids come last, repeated rows are written as often as they occur, an empty table
    gives no rows, and further columns of ``docs`` are not read. ``out`` may be any folder or URI
    that all executors share. A repeated task writes a new file; the result names the valid ones.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = shared_encoder(tokenizer), TaskContext.get()
        filesystem, folder = fs.FileSystem.from_uri(out if "://" in out else os.path.abspath(out))
        filesystem.create_dir(folder)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        path, writer, ids, counts = f"{folder}/{name}", None, [], []
        for batch in batches:
            for part in slices(batch, "text"):
                writer = writer or _Writer(filesystem, path, sequence_length, encoder.size <= 1 << 16)
                tokens, n = encoder.encode(split_words(part.column("text"), lower=True))
                writer.add(np.insert(tokens, np.cumsum(n), end_id))
                ids += part.column("id").to_pylist()
                counts.append(n + 1)
        if writer is None:
            return
        writer.close()
        counts = np.concatenate(counts)
        starts = np.cumsum(counts) - counts
        written = TokenFile(filesystem, path)
        for a in range(0, len(ids), 10_000):
            s, n = starts[a:a + 10_000], counts[a:a + 10_000]
            crc = [zlib.crc32(written.tokens(x, y).astype("<u4").tobytes()) for x, y in zip(s.tolist(), n.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[a:a + 10_000], pa.int64()), pa.array(s), pa.array(n), pa.array(crc, pa.int64()),
                 pa.array([name] * len(s)), pa.array(np.full(len(s), task.partitionId(), np.int32))],
                ["id", "file_start", "n_tokens", "ids_crc32", "file", "part"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    last = F.col("id").asc_nulls_last()
    found = cut_lineage(rows.repartitionByRange(last).sortWithinPartitions(last).mapInArrow(
        run, "id long, file_start long, n_tokens long, ids_crc32 long, file string, part int"))
    # One row for each file, so the window and the broadcast stay small.
    before = (found.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    return found.join(F.broadcast(before), "part").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32",
        "file", "file_start")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None,
                    out: str | None = None) -> DataFrame:
    """The whole ``documents`` table as token files, with the place of every document in them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return write_token_files(read_table(spark, root, "documents"), out or new_run_dir(spark, "token-files"),
                             os.path.join(folder, "word_bpe_49k.json"))
