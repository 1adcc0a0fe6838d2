"""Chat formatting: repair the roles of a conversation at minimum cost, then render it.

A legal conversation has at most one system message, which comes first, and then turns of user and
assistant that alternate, starting with the user. Each turn may keep its role, take another one,
be merged into the message before it, or have an empty message put before it. The cheapest
repair is a shortest path through the states "last role written".

Costs of a path add up, so a conversation can be cut into blocks: each block gives the cheapest
cost from every state to every state, a short pass over the blocks of a conversation picks the
states between them, and each block is then repaired alone. So a conversation of any length is
shared out over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.ordered import in_order
from kiln.session import cut_lineage, read_table, ship_package

ROLES = ("system", "user", "assistant")
START = len(ROLES)
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE_COST, RELABEL_COST, INSERT_COST, NAME_COST = 2, 3, 4, 1
NEVER = 1 << 40
BLOCK_TURNS = 1024


def _link(last: int, role: int) -> tuple[int, str, int | None]:
    """Cost and way to write ``role`` after ``last``, and the role of an empty message between them."""
    if role in NEXT[last]:
        return 0, "keep", None
    if role == last:
        return MERGE_COST, "merge", None
    for between in NEXT[last]:
        if role in NEXT[between]:
            return INSERT_COST, "insert", between
    return NEVER, "", None


LINKS = [[_link(last, role) for role in range(len(ROLES))] for last in range(len(ROLES) + 1)]


def _rename(given: str | None, role: int) -> int:
    """An unknown role has to be named; a known one is changed at a higher cost."""
    if given not in ROLES:
        return NAME_COST
    return 0 if ROLES[role] == given else RELABEL_COST


def repair(given: list[str | None], start: int = START, end: int | None = None) -> tuple[list[int], list[tuple[int, int]]]:
    """Cheapest costs by last role, and (role, last role) of each turn on the path to ``end``.

    Without ``end`` the path to the cheapest last role is given; of equal costs the first role wins.
    """
    costs, back = [0 if s == start else NEVER for s in range(len(ROLES) + 1)], []
    for name in given:
        best = [min((costs[s] + LINKS[s][r][0], s) for s in range(len(costs))) for r in range(len(ROLES))]
        costs = [c + _rename(name, r) for r, (c, _) in enumerate(best)] + [NEVER]
        back.append([s for _, s in best])
    role = costs.index(min(costs)) if end is None else end
    path = []
    for last in reversed(back):
        path.append((role, last[role]))
        role = last[role]
    return costs, path[::-1]


def _runs(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[tuple, list[dict]]]:
    """Rows of a sorted partition, grouped by ``keys``; only one group is held at a time."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, lambda row: tuple(row[k] for k in keys)):
        yield key, list(group)


def _mapped(run: Callable[[tuple, list[dict]], Iterator[dict]], keys: tuple[str, ...], schema: pa.Schema):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for key, rows in _runs(batches, keys):
            out += run(key, rows)
            if len(out) >= 4096:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)
    return work


def _block_costs(key: tuple, rows: list[dict]) -> Iterator[dict]:
    names = [row["role"] for row in rows]
    yield {"conv": key[0], "block": key[1], "costs": [repair(names, s)[0] for s in range(len(ROLES) + 1)]}


def _choose_states(key: tuple, rows: list[dict]) -> Iterator[dict]:
    """The states between the blocks of one conversation on its cheapest path."""
    costs, back = [NEVER] * len(ROLES) + [0], []
    for row in rows:
        best = [min((costs[s] + row["costs"][s][e], s) for s in range(len(costs))) for e in range(len(costs))]
        costs = [c for c, _ in best]
        back.append([s for _, s in best])
    end, total = costs.index(min(costs)), min(costs)
    for row, last in zip(reversed(rows), reversed(back)):
        yield {"conv": key[0], "block": row["block"], "start": last[end], "end": end, "cost": total}
        end = last[end]


def _render(key: tuple, rows: list[dict]) -> Iterator[dict]:
    _, path = repair([row["role"] for row in rows], rows[0]["start"], rows[0]["end"])
    for row, (role, last) in zip(rows, path):
        _, action, between = LINKS[last][role]
        text = (row["text"] or "").replace("<|", "< |")  # a text can't open a message
        head = "" if action == "merge" else f"<|{ROLES[role]}|>\n"
        if between is not None:
            head = f"<|{ROLES[between]}|>\n\n{head}"
        if row["role"] != ROLES[role]:
            action = "relabel" if action == "keep" else f"relabel+{action}"
        yield {"conv": key[0], "turn": row["turn"], "given": row["role"], "role": ROLES[role], "action": action,
               "cost": row["cost"], "rendered": f"{head}{text}\n"}


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv_id, turn, given_role, role, action, repair_cost, rendered``.

    The ``rendered`` pieces of a conversation, joined in the order of (turn, role, text), are the
    repaired conversation: each message is ``<|role|>``, a line feed, its text and a line feed.
    ``repair_cost`` is that of the whole conversation. Exact repeats of a turn are dropped first. A
    null or unknown role is named at a small cost, a null text is empty, turns without a number come
    first, rows without a conversation id form one conversation, an empty table gives an empty
    result, and further columns of ``turns`` are not read.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.lower(F.trim(F.col(role_col))).alias("role"), F.col(text_col).alias("text")).distinct()
    # Blocks follow places in the sorted table, so turns that share a number, or have none, can't fill one.
    rows = in_order(rows, ["conv", "turn", "role", "text"], "chat-format").withColumn("block", F.floor(F.col("place") / BLOCK_TURNS))
    order = ("conv", "block", "place")
    blocks = rows.repartition("conv", "block").sortWithinPartitions(*order).select("conv", "block", "role")
    state = pa.list_(pa.list_(pa.int64()))
    costs = blocks.mapInArrow(
        _mapped(_block_costs, ("conv", "block"), pa.schema([("conv", pa.int64()), ("block", pa.int64()), ("costs", state)])),
        "conv long, block long, costs array<array<long>>")
    states = costs.repartition("conv").sortWithinPartitions("conv", "block").mapInArrow(
        _mapped(_choose_states, ("conv",), pa.schema([(c, pa.int64()) for c in ("conv", "block", "start", "end", "cost")])),
        "conv long, block long, start long, end long, cost long")
    states = cut_lineage(states).withColumnsRenamed({"conv": "of", "block": "part"})
    chosen = rows.join(states, F.col("conv").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
    ready = chosen.repartition("conv", "block").sortWithinPartitions(*order).drop("of", "part", "place")
    text = pa.string()
    schema = pa.schema([("conv", pa.int64()), ("turn", pa.int64()), ("given", text), ("role", text), ("action", text),
                        ("cost", pa.int64()), ("rendered", text)])
    out = ready.mapInArrow(_mapped(_render, ("conv", "block"), schema),
                           "conv long, turn long, given string, role string, action string, cost long, rendered string")
    return out.select(F.col("conv").alias(conv_col), F.col("turn").alias(turn_col), F.col("given").alias("given_role"),
                      "role", "action", F.col("cost").alias("repair_cost"), "rendered")


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of the ``conversations`` table, repaired and rendered."""
    return format_chats(read_table(spark, root, "conversations"))
