"""Exact Jaccard join of documents on word n-grams, in the metric space of their shingle sets.

The Jaccard distance obeys the triangle inequality, but unrelated texts are all at distance 1 from each
other and from any pivot, so pivots alone can't part a corpus. The join therefore works in steps:

1. Documents with equal sets are one point.
2. Linked points meet in one key at least. For thresholds from ``RANGE_PERCENT`` on, the hash space is cut
   into more ranges than linked sets can have differences, so they agree in one range; each range holds
   many shingles, so few other points do. Below, ranges would be too narrow to tell points apart: each
   point shows a share of its shingles, of which linked points have a known number in common. A point
   that shows fewer shingles known elsewhere leaves; the others keep their rarest ones as keys.
3. Points that meet form regions. Regions too large for one task are cut into blocks, and every two
   blocks are joined.
4. Inside a region, documents become pivots with a ball of radius r = 1 - threshold around each. A
   document is compared with the pivots within 2r, and with those members of their balls whose
   distance to the pivot leaves a link possible.

Sets are moved only for documents that share a region with another one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.components import components
from kiln.llm.words import mix, slices, split_words
from kiln.session import cut_lineage, read_table, ship_package

RING_RATIO = 1.5
RANGE_PERCENT = 90
TILE_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found = split_words(texts, lower=True)
    grams, _ = found.grams(words)
    for a, b in zip(found.firsts[:-1].tolist(), found.firsts[1:].tolist()):
        if b - a >= words:
            yield np.unique(grams[a:b - words + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for h in found.hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            yield np.array([whole])
        else:
            yield np.empty(0, np.uint64)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


@lru_cache(maxsize=None)
def rings(percent: int) -> list[tuple[int, int, int]]:
    """(largest size, number of ranges, weak ranges allowed) of each size class."""
    out, top = [], 1
    while top < 1 << 40:
        differences = (100 - percent) * 2 * top // (100 + percent)
        weak = 0
        for _ in range(8):  # empty ranges say nothing, so there are as many more as are usual
            ranges = differences + 1 + weak
            usual = ranges * math.exp(-top / RING_RATIO / ranges)
            weak = math.ceil(usual + 2 * math.sqrt(usual)) if top > 60 else 0
        out.append((top, differences + 1 + weak, weak))
        top = max(top + 1, int(top * RING_RATIO))
    return out


def range_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key for the shingles in each range of hashes; linked sets agree in one range at least."""
    n, keys = len(shingles), []
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    classes = rings(percent)
    ring = next(i for i, (top, _, _) in enumerate(classes) if n <= top)
    while ring == 0 or classes[ring - 1][0] < n * 100 // percent:
        top, ranges, weak = classes[ring]
        bounds = np.arange(1, ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)
        cuts = np.concatenate(([0], np.searchsorted(shingles, bounds), [n]))
        held = np.diff(cuts) > 0
        sums = total[cuts[1:]] - total[cuts[:-1]]
        number = np.arange(ranges, dtype=np.uint64) + np.uint64(ring << 40)
        found = mix(sums ^ mix(number))
        keys.append(found[held] if ranges - held.sum() <= weak else found)
        ring += 1
        if classes[ring - 1][0] >= n * 100 // percent:
            break
    return np.concatenate(keys)


def shown(n: int, percent: int) -> int:
    """How many of its ``n`` shingles, in the order of their hashes, a set shows.

    Linked sets have at least ``percent`` of either in common. If a set showed all but that many and
    one more, it would show one common shingle; each further one shown is one more in common.
    """
    return n - -(-percent * n // 100) + (100 - percent) * n // 200 + 1


def least_shared(n: str, percent: int) -> str:
    """SQL for how many shown shingles a set of ``n`` shares with a linked one, whose size may be smaller."""
    return f"({100 - percent} * (({percent} * {n} + 99) div 100) div 200 + 1)"


def link_region(names: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(name, representative) of the sets that links join; the links themselves are not listed."""
    flat = np.concatenate(sets)
    _, codes, count = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))  # rare shingles first
    parts = [np.sort(p) for p in np.split(rank[codes], np.cumsum([len(s) for s in sets])[:-1])]
    marked = np.zeros(len(count), bool)
    root = list(range(len(sets)))
    balls: dict[int, list[tuple[float, int]]] = {}
    pivots_with: dict[int, list[int]] = {}
    radius, near = 1 - percent / 100, 2 * percent - 100

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def common(i: int, j: int) -> tuple[int, int]:
        inner = int(np.count_nonzero(marked[parts[j]]))
        return inner, len(parts[i]) + len(parts[j]) - inner

    for i, part in enumerate(parts):
        marked[part] = True
        n = len(part)
        prefix = part[:n - max(1, -(-near * n // 100)) + 1].tolist()
        home = None
        for p in {p for c in prefix for p in pivots_with.get(c, ())}:
            inner, union = common(i, p)
            if 100 * inner >= percent * union:
                root[find(i)] = find(p)
                home = home or (1 - inner / union, p)
            elif 100 * inner >= near * union:
                least = 1 - inner / union - radius - 1e-9
                for distance, m in balls[p]:
                    if distance >= least and find(m) != find(i):
                        inner, union = common(i, m)
                        if 100 * inner >= percent * union:
                            root[find(i)] = find(m)
        if home:
            balls[home[1]].append((home[0], i))
        else:
            balls[i] = []
            for c in prefix:
                pivots_with.setdefault(c, []).append(i)
        marked[part] = False
    return [(names[i], names[find(i)]) for i in range(len(sets)) if find(i) != i]


def _range_meetings(points: DataFrame) -> DataFrame:
    """Edges ``a, b`` that join all points with a range key in common.

    Copies are the same point, so however many there are, each key gets it once; most repeats go before the shuffle.
    """
    held = points.select("point", F.explode("keys").alias("key")).distinct()
    return held.selectExpr(
        "point as a", "first(point) over (partition by key order by point rows unbounded preceding) as b").where("a <> b")


def _shingle_meetings(points: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that join all points with one of their rarest shown shingles in common."""
    held = points.groupBy("point", "n").agg(F.first("keys").alias("keys")).select("point", "n", F.explode("keys").alias("key"))
    known = held.groupBy(F.col("key").alias("at")).agg(F.count(F.lit(1)).alias("points")).where("points > 1")
    found = held.join(known, F.col("key") == F.col("at")).groupBy("point", "n").agg(
        F.sort_array(F.collect_list(F.struct("points", "key"))).alias("keys"))
    spare = F.size("keys") - F.expr(least_shared("n", percent)).cast("int")
    meeting = cut_lineage(found.where(spare >= 0).select(
        "point", F.explode(F.slice("keys", F.lit(1), spare + 1)["key"]).alias("key")))
    least = meeting.groupBy(F.col("key").alias("at")).agg(F.min("point").alias("least"))
    return meeting.join(least, F.col("key") == F.col("at")).select(F.col("point").alias("a"), F.col("least").alias("b"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, cluster, content`` of every row of ``docs``.

    Words are split at ASCII white space, with A-Z lower-cased. Two documents are linked when
    100 * shared shingles >= ``percent`` * all shingles of both (``percent`` from 51 to 100);
    ``component_id`` is the smallest id that links reach, the row's own included. Where rows with different texts
    share an id, ``cluster`` still tells apart what links join, and ``content`` (``xxhash64`` of the text) the rows
    with that id; ``cluster`` is null for a text that is linked with nothing because it is empty. A text with fewer
    words than a shingle is one shingle; a null text or one without words has none and is linked with
    nothing. Repeated rows are linked like other copies, an empty table gives an empty result, and
    further columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), words))
                keys = [s if not len(s) else range_keys(s, percent) if percent >= RANGE_PERCENT
                        else s[:shown(len(s), percent)] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("content"), pa.array([len(s) for s in sets], pa.int64()), signed([point(s) for s in sets]),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32),
                                              signed(np.concatenate(keys)))], ["id", "content", "n", "point", "keys"])

    def point(shingles: np.ndarray) -> int:
        return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    points = cut_lineage(rows.withColumn("content", F.xxhash64("text")).mapInArrow(
        describe, "id long, content long, n long, point long, keys array<long>"))
    filled = points.where("n > 0")
    regions = components(_range_meetings(filled) if percent >= RANGE_PERCENT else _shingle_meetings(filled, percent))

    # Regions too large for one task are cut into blocks, and every two blocks are joined.
    nodes = filled.groupBy("point").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    members = nodes.join(regions, F.col("point") == F.col("node")).select("point", "id", "n", "component")
    blocks = members.groupBy(F.col("component").alias("region")).agg(
        F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    members = members.join(blocks, F.col("component") == F.col("region")).select(
        F.col("id").alias("member"), "point", "region", F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.struct(F.least(other, block).alias("i"), F.greatest(other, block).alias("j"))).alias("tiles"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), words))
                same = pa.compute.equal(signed([point(s) for s in sets]), part.column("point"))  # an id may repeat
                out = part.drop_columns(["text"]).append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
                yield out.filter(same)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((tuple(key), name, data) for b in batches for *key, name, data in zip(
            *(b.column(c).to_pylist() for c in ("region", "i", "j", "point", "shingles"))))
        links: list[tuple[int, int]] = []
        for _, group in groupby(rows, lambda row: row[0]):
            region = {name: np.frombuffer(data, np.uint64) for _, name, data in group}
            links += link_region(list(region), list(region.values()), percent) if len(region) > 1 else []
            if len(links) > 10_000:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links])
                links = []
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    sets = (rows.join(members, F.col("id").eqNullSafe(F.col("member"))).select("text", "point", "region", "tiles")
            .mapInArrow(load, "point long, region long, tiles array<struct<i: int, j: int>>, shingles binary"))
    tiles = sets.select("region", F.explode("tiles").alias("tile"), "point", "shingles").select(
        "region", "tile.i", "tile.j", "point", "shingles")
    links = tiles.repartition("region", "i", "j").sortWithinPartitions("region", "i", "j").mapInArrow(link, "a long, b long")

    joined = components(links)
    named = nodes.select("point", "id").join(joined, F.col("point") == F.col("node"))
    first = named.groupBy(F.col("component").alias("of")).agg(F.min("id").alias("first"))
    named = named.join(first, F.col("component") == F.col("of")).select("point", "component", "first")
    alone = nodes.join(named, "point", "left").select(
        F.col("point").alias("at"), F.coalesce("first", "id").alias("component_id"),
        F.coalesce("component", "point").alias("cluster"))
    return points.join(alone, (F.col("point") == F.col("at")) & (F.col("n") > 0), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        "cluster", "content")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), words=3, percent=90).drop("cluster", "content")
