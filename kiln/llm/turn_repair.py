"""Structure repair of conversations, with the edits that did it.

A sound conversation is empty, or has at most one system turn, which comes first, and then pairs of
a user and an assistant turn. Roles count by their first letter. Each turn is kept, given another
role or deleted, and empty turns are inserted where one is missing. The audit of a repair is the
text of its edits: K keep, R rerole, D delete, I insert. Of the cheapest audits the least text wins.

How a conversation of any length is repaired:

1. Turns are sorted over all tasks by sampled splitters and numbered, then cut into blocks of
   ``BLOCK_TURNS``. Exact repeats of a turn are counted before the sort, so they can't fill one task.
2. Each block finds the best audit between any two states it may be entered and left in. Audits
   share their beginnings as linked :class:`Trail` nodes, so a step costs the same however long they are.
3. A pass over the blocks of each conversation joins them by the same rule.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.ordered import in_order
from kiln.session import cut_lineage, ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # for each truncated turn that stays
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
NAMES = {"u": "user", "a": "assistant"}

# What has been written so far: nothing, or a turn of this kind last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
WRITTEN = {EMPTY: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ENDINGS = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # inserts that complete the last pair
SOUND_PAIRS = ("su", "ua", "au")

BLOCK_BITS = 12
BLOCK_TURNS = 1 << BLOCK_BITS
_MODULUS, _BASE = (1 << 61) - 1, 0x1F3D5B79A8C6E421
_SPACES = " \t\n\v\f\r"


class Trail:
    """An audit: its last piece, linked to the audit before that piece.

    ``ups[k]`` is the audit 2**k pieces shorter and ``digest`` a rolling hash of all pieces, so the first
    difference of two audits is found in a logarithmic number of steps.
    """

    __slots__ = ("piece", "digest", "ups")

    def __init__(self, piece: str = "", before: Trail | None = None):
        self.piece, self.digest, self.ups = piece, 0, []
        if before is not None:
            self.digest = (before.digest * _BASE + zlib.crc32(piece.encode()) + 1) % _MODULUS
            ups = self.ups
            ups.append(before)
            while len(ups[-1].ups) >= len(ups):
                ups.append(ups[-1].ups[len(ups) - 1])

    def pieces(self) -> list[str]:
        out, at = [], self
        while at.ups:
            out.append(at.piece)
            at = at.ups[0]
        return out[::-1]


def same(a: Trail, b: Trail) -> bool:
    """Whether two audits of as many pieces are equal; equal hashes are checked piece by piece."""
    if a.digest != b.digest:
        return False
    while a is not b and a.ups:
        if a.piece != b.piece:
            return False
        a, b = a.ups[0], b.ups[0]
    return True


def precedes(a: Trail, piece_a: str, b: Trail, piece_b: str) -> bool:
    """Whether audit ``a`` with ``piece_a`` is the lesser text than ``b`` with ``piece_b``.

    Both cover the same turns and each piece ends with the edit of its last turn, so at
    the first difference neither piece begins with the other.
    """
    if same(a, b):
        return piece_a < piece_b
    for k in range(len(a.ups) - 1, -1, -1):
        if k < len(a.ups) and not same(a.ups[k], b.ups[k]):
            a, b = a.ups[k], b.ups[k]
    return a.piece < b.piece


def _better(new: tuple[int, Trail, str], old: tuple[int, Trail, str] | None) -> bool:
    return old is None or new[0] < old[0] or new[0] == old[0] and precedes(*new[1:], *old[1:])


@lru_cache(maxsize=None)
def moves(initial: str, fault: str) -> tuple[tuple[int, tuple[tuple[int, int, str], ...]], ...]:
    """For each state after a turn: the states before it, with the cost and piece of the best edits between.

    One insert before a turn is enough, as two lead back to where they began. None is needed
    before a deleted turn: the same insert after it gives a lesser text.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in WRITTEN:
        options = [(COSTS[DELETE], DELETE, start)]
        for inserts in () if fault in (BLANK, DUPLICATE) else ("", INSERT):
            at = WRITTEN[start][1] if inserts else start
            cost = len(inserts) * COSTS[INSERT] + (TRUNCATED_COST if fault == TRUNCATED else 0)
            options.append((cost + COSTS[REROLE], inserts + REROLE, WRITTEN[at][1]))
            if initial == WRITTEN[at][0]:
                options.append((cost, inserts + KEEP, WRITTEN[at][1]))
            elif initial == "s" and at == EMPTY:
                options.append((cost, inserts + KEEP, SYSTEM))
        for cost, piece, end in options:
            best[end, start] = min(best.get((end, start), (cost, piece)), (cost, piece))
    return tuple((end, tuple((s, *best[e, s]) for e, s in sorted(best) if e == end)) for end in WRITTEN)


def best_trails(turns: Iterable[tuple[str, str, int]], start: int = EMPTY) -> dict[int, tuple[int, Trail]]:
    """Cost and audit of the best repair of (initial, fault, copies) by the state it ends in."""
    reached = {start: (0, Trail())}
    for initial, fault, copies in turns:
        now = {}
        for end, ways in moves(initial, fault):
            best = None
            for before, cost, piece in ways:
                if before in reached:
                    spent, trail = reached[before]
                    if _better((spent + cost, trail, piece), best):
                        best = spent + cost, trail, piece
            if best:
                cost, trail, piece = best
                if copies > 1:  # all but the first repeat it
                    piece, cost = piece + DELETE * (copies - 1), cost + COSTS[DELETE] * (copies - 1)
                now[end] = cost, Trail(piece, trail)
        reached = now
    return reached


def finish(reached: dict[int, tuple[int, Trail]]) -> tuple[int, int, Trail]:
    """Total cost, last state and audit of the best repair, without the inserts that end it."""
    best, state = None, EMPTY
    for end, (cost, trail) in reached.items():
        if _better((cost + len(ENDINGS[end]) * COSTS[INSERT], trail, ""), best):
            best, state = (cost + len(ENDINGS[end]) * COSTS[INSERT], trail, ""), end
    return best[0], state, best[1]


# ------------------------------------------------------------------ blocks of turns

_PATH = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("pieces", pa.list_(pa.string())),
                   ("roles", pa.string())])
_COUNTS = ("n_turns", BLANK, DUPLICATE, TRUNCATED, "illegal", "turns")
_BLOCK = pa.schema([("conv", pa.int64()), ("place", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
                    ("low", pa.int64()), ("high", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                    ("paths", pa.list_(_PATH))])
_BLOCK_SQL = ("conv long, place long, n_turns long, blank long, duplicate long, truncated long, illegal long, turns long, "
              "low long, high long, first string, last string, "
              "paths array<struct<start:int,end:int,cost:long,pieces:array<string>,roles:string>>")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 1024:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _roles(pieces: list[str], initials: list[str], state: int) -> Iterator[str]:
    """First letter of each turn's role after the repair, a dash where it is deleted."""
    for piece, initial in zip(pieces, initials):
        if piece[0] == INSERT:
            state, piece = WRITTEN[state][1], piece[1:]
        if piece[0] == DELETE:
            yield "-"
        elif piece[0] == KEEP and initial == "s":
            state = SYSTEM
            yield "s"
        else:
            role, state = WRITTEN[state]
            yield role


def _judge_block(conv: int | None, rows: list[tuple]) -> dict:
    """Counts and best audits of the turns (conv, place, turn, initial, fault, copies) of one block."""
    place, initials = rows[0][1], [r[3] for r in rows]
    numbers = [r[2] for r in rows if r[2] is not None]
    counts = dict.fromkeys(_COUNTS, 0)
    for _, _, _, initial, fault, copies in rows:
        counts["n_turns"] += copies
        counts["illegal"] += copies - 1
        if fault:
            counts[fault] += copies if fault == BLANK else 1
        if fault != BLANK:
            counts[DUPLICATE] += copies - 1
    counts["illegal"] += sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    counts["turns"] = len(set(numbers))
    # Only a conversation that begins its block can have turns in the block before.
    starts = WRITTEN if place % BLOCK_TURNS == 0 else (EMPTY,)
    turns = [r[3:] for r in rows]
    paths = []
    for start in starts:
        for end, (cost, trail) in best_trails(turns, start).items():
            pieces = trail.pieces()
            paths.append({"start": start, "end": end, "cost": cost, "pieces": pieces,
                          "roles": "".join(_roles(pieces, initials, start))})
    return {"conv": conv, "place": place, **counts, "low": min(numbers, default=None), "high": max(numbers, default=None),
            "first": initials[0], "last": initials[-1], "paths": paths}


def _judge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = groupby(_rows(batches), lambda r: (r[1] >> BLOCK_BITS, r[0]))
    yield from _batches((_judge_block(conv, list(rows)) for (_, conv), rows in groups), _BLOCK)


_SUMMARY = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
_CHOICE = pa.schema([("conv", pa.int64()), ("place", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                     ("ending", pa.string()), *((c, pa.int64()) for c in _SUMMARY)])
_CHOICE_SQL = ("conv long, place long, start int, end int, ending string, gaps long, blank long, duplicate long, truncated long, "
               "illegal long, cost long")


def _join_blocks(conv: int | None, blocks: Iterator[dict]) -> Iterator[dict]:
    """The states between the blocks of a conversation; its first block also carries its figures.

    Blocks are held one at a time, and of those before only the audits still in play.
    """
    total, reached, before, seen = dict.fromkeys(_COUNTS, 0), {EMPTY: (0, Trail())}, None, []
    low = high = None
    for block in blocks:
        for count in _COUNTS:
            total[count] += block[count]
        if before is not None:
            total["illegal"] += before + block["first"] not in SOUND_PAIRS
        if block["low"] is not None:
            total["turns"] -= block["low"] == high
            low, high = block["low"] if low is None else low, block["high"]
        before = block["last"]
        now, came = {}, {}
        for path in block["paths"]:
            if path["start"] in reached:
                cost, trail = reached[path["start"]]
                new = cost + path["cost"], trail, "".join(path["pieces"])
                if _better(new, now.get(path["end"])):
                    now[path["end"]] = new
                    came[path["end"]] = path["start"]
        seen.append((block["place"], came))
        reached = {end: (cost, Trail(piece, trail)) for end, (cost, trail, piece) in now.items()}
    cost, state, _ = finish(reached)
    figures = {c: total[c] for c in _SUMMARY if c in total} | {
        "cost": cost, "gaps": 0 if low is None else high - low + 1 - total["turns"]}
    ending = ENDINGS[state]
    for i, (place, came) in reversed(list(enumerate(seen))):
        yield {"conv": conv, "place": place, "start": came[state], "end": state, "ending": ending, **({} if i else figures)}
        state, ending = came[state], ""


def _join_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (dict(zip(_BLOCK.names, row)) for row in _rows(batches))
    yield from _batches((row for conv, blocks in groupby(rows, itemgetter("conv")) for row in _join_blocks(conv, blocks)),
                        _CHOICE)


# ------------------------------------------------------------------ the operator

def _fault(text: Column, first: Column, place: Column) -> Column:
    shown = F.rtrim(text, F.lit(_SPACES))
    return (F.when(shown == "", BLANK).when(first < place, DUPLICATE)
            .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(""))


class RepairedTurns:
    """The repair of a table of turns (``conv_id, turn, role, text``).

    ``report`` has a row for each conversation, ``messages`` one for each turn after the repair. Turns follow
    each other by number, those without one first, then by role and text. A null role or text counts as one
    space, a null ``conv_id`` names a conversation, an empty table gives empty results, and further columns
    are not read.
    """

    def __init__(self, turns: DataFrame):
        ship_package(turns.sparkSession)
        key = ["conv", "turn", "role", "text"]
        rows = turns.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
                            *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
        counted = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
        self.turns = in_order(counted.withColumn("content", F.unhex(F.sha2("text", 256))), key, "turn-repair")
        said = {"conv": "of", "role": "by", "content": "words"}
        repeated = self.turns.groupBy(*said).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where(
            "n > 1").withColumnsRenamed(said)
        judged = self.turns.join(repeated, [F.col(a).eqNullSafe(F.col(b)) for a, b in said.items()], "left").select(
            "conv", "place", "turn", F.left("role", F.lit(1)).alias("initial"),
            _fault(F.col("text"), F.coalesce("first", "place"), F.col("place")).alias("fault"), "copies")
        blocks = cut_lineage(judged.repartition(F.shiftright("place", BLOCK_BITS)).sortWithinPartitions("place").mapInArrow(
            _judge_blocks, _BLOCK_SQL))
        chosen = blocks.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(_join_all, _CHOICE_SQL)
        paths = blocks.select(F.col("place").alias("at"), "paths")
        path = F.filter("paths", lambda p: (p["start"] == F.col("start")) & (p["end"] == F.col("end")))[0]
        self.choices = cut_lineage(chosen.join(paths, F.col("place") == F.col("at")).select(
            "conv", "place", "ending", *_SUMMARY, path["pieces"].alias("pieces"), path["roles"].alias("roles")))

    def report(self) -> DataFrame:
        """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of every conversation.

        ``gaps`` counts numbers missing between the first and the last turn, the next three count turns by their
        first fault, and ``illegal`` counts neighbours whose roles don't follow each other.
        """
        audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
            "place", F.concat(F.array_join("pieces", ""), "ending").alias("audit")))), lambda b: b["audit"]), "")
        return self.choices.groupBy(F.col("conv").alias("conv_id")).agg(
            *(F.max(c).alias(c) for c in _SUMMARY), audit.alias("audit"))

    def messages(self) -> DataFrame:
        """``conv_id, place, step, edit, role, text``: turns that stay or were inserted, ordered by ``place, step``."""
        edits = self.choices.select("place", "roles", "ending", F.size("pieces").alias("n"), F.posexplode("pieces").alias(
            "i", "piece")).select(
            (F.col("place") + F.col("i")).alias("at"), F.substring("roles", F.col("i") + 1, F.lit(1)).alias("to"),
            F.concat("piece", F.when(F.col("i") == F.col("n") - 1, F.col("ending")).otherwise("")).alias("piece"))
        rows = self.turns.join(edits, F.col("place") == F.col("at"))
        edit = F.substring(F.ltrim("piece", F.lit(INSERT)), 1, 1)
        after = F.length("piece") - F.length(F.rtrim("piece", F.lit(INSERT)))

        def message(step: int, edit: Column | str, role: Column, text: Column, there: Column) -> Column:
            edit = F.lit(edit) if isinstance(edit, str) else edit
            return F.when(there, F.struct(F.lit(step).alias("step"), edit.alias("edit"), role.alias("role"), text.alias("text")))

        empty, user, assistant = F.lit(""), F.lit(NAMES["u"]), F.lit(NAMES["a"])
        role = F.when(edit == KEEP, F.col("role")).when(F.col("to") == "u", user).otherwise(assistant)
        found = F.array_compact(F.array(
            message(0, INSERT, F.when(F.col("to") == "u", assistant).otherwise(user), empty, F.col("piece").startswith(INSERT)),
            message(1, edit, role, F.col("text"), edit != DELETE),
            message(2, INSERT, user, empty, after == 2), message(3, INSERT, assistant, empty, after >= 1)))
        return rows.select(F.col("conv").alias("conv_id"), "place", F.explode(found).alias("m")).select("conv_id", "place", "m.*")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[dict]:
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(rows):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield {"conv_id": conv, "repaired_sha256": digest.hexdigest()}

    yield from _batches(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


EMPTY_SHA256 = hashlib.sha256().hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """:meth:`RepairedTurns.report` with ``repaired_sha256``, the digest of the repaired conversation.

    The digest covers the lines ``role:text``. It can only be taken in order, so each conversation is
    streamed through one task, of which no more than a batch of rows is held.
    """
    repaired = RepairedTurns(turns)
    lines = repaired.messages().repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    digests = lines.select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    report = repaired.report()
    return report.join(digests.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256"))
