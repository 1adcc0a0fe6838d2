"""Best-fit packing of documents into sequences, with conflicts.

Every sequence (bin) has room for ``capacity`` units and takes at most one piece
of each source and of each group of copies. A long document first fills whole
sequences of its own; what remains of it is packed. Pieces are placed by falling
length, each into the fullest bin that has room and no conflict.

Rows are dealt evenly over partitions without their texts and packed in blocks
of ``block_rows``, so no source or group of copies meets in one task, and memory
is bounded by the block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import read_table, ship_package

CAPACITY = 8192  # bytes, the tokens of a byte-level model
BLOCK_ROWS = 20_000


class Bins:
    """Open bins ordered by the room left in them.

    A search tree over the room left holds, at each node, the sources and the
    groups that *all* bins below it already have. The successor search for the
    tightest compatible bin skips every part of the tree where a conflict is certain.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sources: list[int] = []
        self.groups: list[int] = []
        self.all_sources = [-1] * (2 * self.leaves)  # no bin below: every bit is set
        self.all_groups = [-1] * (2 * self.leaves)

    def _refresh(self, room: int) -> None:
        sources = groups = -1
        for b in self.by_room[room]:
            sources &= self.sources[b]
            groups &= self.groups[b]
        node = room + self.leaves
        self.all_sources[node], self.all_groups[node] = sources, groups
        while node > 1:
            node >>= 1
            sources = self.all_sources[2 * node] & self.all_sources[2 * node + 1]
            groups = self.all_groups[2 * node] & self.all_groups[2 * node + 1]
            if self.all_sources[node] == sources and self.all_groups[node] == groups:
                break
            self.all_sources[node], self.all_groups[node] = sources, groups

    def _below(self, node: int, source: int, group: int) -> tuple[int, int] | None:
        """The first compatible bin under ``node`` and its room."""
        stack = [node]
        while stack:
            node = stack.pop()
            sources, groups = self.all_sources[node], self.all_groups[node]
            if sources == -1 and groups == -1 or sources & source or groups & group:
                continue
            if node < self.leaves:
                stack += (2 * node + 1, 2 * node)
                continue
            room = node - self.leaves
            for b in self.by_room[room]:
                if not (self.sources[b] & source or self.groups[b] & group):
                    return b, room
        return None

    def place(self, length: int, capacity: int, source: int, group: int) -> int:
        """Put a piece into the tightest compatible bin, or a new one; returns its number."""
        node = length + self.leaves
        found = self._below(node, source, group)
        while found is None and node > 1:
            if not node & 1:
                found = self._below(node + 1, source, group)
            node >>= 1
        if found is None:
            b, room = len(self.sources), capacity
            self.sources.append(0)
            self.groups.append(0)
        else:
            b, room = found
            self.by_room[room].remove(b)
            self._refresh(room)
        self.sources[b] |= source
        self.groups[b] |= group
        if room > length:
            self.by_room[room - length].append(b)
            self._refresh(room - length)
        return b


def pack_block(lengths: list[int], sources: list, groups: list, capacity: int) -> list[int]:
    """Bin number of each piece; lengths are between 1 and ``capacity``."""
    bins = Bins(capacity)
    bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    shared = [g for g, n in Counter(groups).items() if n > 1 and g is not None]
    group_bit = {g: 1 << i for i, g in enumerate(shared)}
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        out[i] = bins.place(lengths[i], capacity, bit.get(sources[i], 0), group_bit.get(groups[i], 0))
    return out


def pack(docs: DataFrame, length: Column, source: Column, copies: Column, capacity: int = CAPACITY,
         block_rows: int = BLOCK_ROWS, id_col: str = "doc_id") -> DataFrame:
    """One row per piece: ``bin_id, id_col, start, length``.

    The pieces of a document cover it without gaps. No bin exceeds ``capacity`` or holds two pieces
    of one ``source`` or of one group of ``copies``; null stands in no conflict. An empty document
    has one row with length 0 and no bin. Repeated rows are packed as documents of their own, an
    empty table gives an empty result, and the expressions name the only columns that are read.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        held, rows = [], 0

        def block() -> pa.RecordBatch:
            nonlocal base
            table = pa.Table.from_batches(held)
            ids, sizes, sources, groups = (table.column(c).to_pylist() for c in ("id", "length", "source", "copies"))
            out: tuple[list, ...] = ([], [], [], [])
            tails = [i for i, n in enumerate(sizes) if n % capacity]
            bins = pack_block([sizes[i] % capacity for i in tails], [sources[i] for i in tails],
                              [groups[i] for i in tails], capacity)
            for i, b in zip(tails, bins):
                for c, v in zip(out, (base + b, ids[i], sizes[i] - sizes[i] % capacity, sizes[i] % capacity)):
                    c.append(v)
            free = base + max(bins, default=-1) + 1
            for i, n in enumerate(sizes):
                for start in range(0, n - n % capacity, capacity):
                    for c, v in zip(out, (free, ids[i], start, capacity)):
                        c.append(v)
                    free += 1
                if n == 0:
                    for c, v in zip(out, (None, ids[i], 0, 0)):
                        c.append(v)
            base = free
            return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], table.schema.field("id").type),
                                               *(pa.array(c, pa.int64()) for c in out[2:])],
                                              ["bin_id", id_col, "start", "length"])

        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, block_rows - rows))
                rows, batch = rows + held[-1].num_rows, batch.slice(held[-1].num_rows)
                if rows == block_rows:
                    yield block()
                    held, rows = [], 0
        if held:
            yield block()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(length.cast("long"), F.lit(0)).alias("length"),
                       source.alias("source"), copies.alias("copies"))
    id_type = docs.schema[id_col].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts).mapInArrow(run, f"bin_id long, `{id_col}` {id_type}, start long, length long")


def copies_key(text: Column) -> Column:
    """Equal for texts that differ only in white space and the case of their letters."""
    return F.xxhash64(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack documents by their UTF-8 bytes, keeping sources and copies apart.

    Copies are texts that differ only in white space and the case of their letters. Texts with an
    edited word count as unrelated, so remove near duplicates first where they must not meet.
    """
    text = F.col("text")
    return pack(docs, F.octet_length(text), F.col("source"), copies_key(text), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of 8192 bytes packed from the whole ``documents`` table."""
    return pack_documents(read_table(spark, root, "documents"))
