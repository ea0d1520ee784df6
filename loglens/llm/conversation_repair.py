"""Repairing the order of turns in conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. Turns are kept, deleted, given another role, or
inserted without text. Iterative-deepening A* finds the cheapest edits: a
depth-first search tries them in ASCII order of their letters under a bound on
their cost, which rises until a path gets through. The first one that does is the
answer, so of equally cheap ones it is the first in ASCII order.

A state is a row of the conversation and what the repaired turns end with. What a
failed state costs at least is noted, so it's entered again only with more to
spend. Long conversations are searched in pieces, from and to every state, which
keeps time in proportion to their length. Which piece edits are best doesn't
depend on the other pieces, so they join to the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loglens.llm.store import Scratch

DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Rows searched at once.
PIECE = 64
#: Characters that don't make a text: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"

#: What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_COMPLETE = (NOTHING, ASSISTANT)
_KEPT = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
#: The role that an inserted or renamed turn has to get after each of them.
_DUE = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def _edits(rows: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Possible edits in ASCII order: letter, cost, and the row and state they lead to.

    `rows` has a letter per row: the first of its role, in upper case if its text is
    truncated, or `-` if it has to go.
    """
    row = rows[at : at + 1]
    if row:
        yield "D", DELETE_COST, at + 1, state
    yield "I", INSERT_COST, at, _DUE[state]
    if row and row != "-":
        flaw = TRUNCATED_COST if row.isupper() else 0
        kept = _KEPT.get(row.lower(), {}).get(state)
        if kept is not None:
            yield "K", flaw, at + 1, kept
        yield "R", RENAME_COST + flaw, at + 1, _DUE[state]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(rows: str, start: int = NOTHING, ends: tuple[int, ...] = _COMPLETE) -> tuple[int, str]:
    """Cost and letters of the cheapest edits from state `start` to one of `ends`, which must be in reach."""
    forced = [0]
    for row in reversed(rows):
        forced.append(forced[-1] + (DELETE_COST if row == "-" else TRUNCATED_COST if row.isupper() else 0))
    least = [[cost] * 4 for cost in reversed(forced)]  # of what is left to do from each state
    while True:
        bound = least[0][start]
        # Each open state: row, state, what may be spent, edits not tried yet, least cost of those tried.
        path, letters = [[0, start, bound, _edits(rows, 0, start), float("inf")]], []
        while path:
            at, state, budget, untried, low = path[-1]
            if at == len(rows) and state in ends:
                return bound, "".join(letters)
            for letter, cost, next_at, next_state in untried:
                if cost + least[next_at][next_state] <= budget:
                    letters.append(letter)
                    path.append(
                        [next_at, next_state, budget - cost, _edits(rows, next_at, next_state), float("inf")]
                    )
                    path[-2][4] = min(low, path[-2][4])
                    break
                low = path[-1][4] = min(low, cost + least[next_at][next_state])
            else:
                path.pop()
                least[at][state] = max(least[at][state], low)
                if path:
                    letter = letters.pop()
                    parent = path[-1]
                    parent[4] = min(parent[4], parent[2] - budget + least[at][state])


def _in_reach(rows: str, start: int, end: int) -> bool:
    if end == NOTHING:
        return start == NOTHING
    return end != SYSTEM or start == SYSTEM or (start == NOTHING and "s" in rows.lower())


def repair(rows: str, piece: int = PIECE) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation of any length."""
    found = {NOTHING: (0, "")}
    starts = range(0, max(len(rows), 1), piece)
    for first in starts:
        part = rows[first : first + piece]
        ends = [_COMPLETE] if first == starts[-1] else [(end,) for end in range(4)]
        ways: dict[int, tuple[int, str]] = {}
        for start, (cost, letters) in found.items():
            for end in ends:
                if len(end) > 1 or _in_reach(part, start, end[0]):
                    more, added = cheapest_edits(part, start, end)
                    way = (cost + more, letters + added)
                    ways[end[0]] = min(way, ways.get(end[0], way))
        found = ways
    return found[NOTHING]


_TURNS = pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())]))
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SCHEMA = (
    "conv_id bigint, " + "".join(f"{name} bigint, " for name in _COUNTS)
    + "audit string, turns array<struct<row: bigint, role: string>>"
)


def _examine(turns: list[dict]) -> dict:
    """Faults and cheapest repair of one conversation, whose rows are in order."""
    found = dict.fromkeys(_COUNTS, 0)
    seen, letters = set(), []
    for turn in turns:
        key = (turn["key"], turn["key2"])
        fault = turn["fault"]
        if fault != "blank" and key in seen:
            fault = "duplicate"
        seen.add(key)
        if fault:
            found[fault] += 1
        initial = turn["initial"] if turn["initial"] in _KEPT else "x"
        gone = fault in ("blank", "duplicate")
        letters.append("-" if gone else initial.upper() if fault else initial)
    initials = [turn["initial"] for turn in turns]
    found["illegal"] = sum(pair not in _LEGAL for pair in zip(initials, initials[1:]))
    numbers = {turn["turn"] for turn in turns if turn["turn"] is not None}
    found["gaps"] = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    found["cost"], found["audit"] = repair("".join(letters))

    found["turns"], state, at = [], NOTHING, 0
    for edit in found["audit"]:
        row = None if edit == "I" else turns[at]["row"]
        at += edit != "I"
        if edit == "K":
            state = _KEPT[initials[at - 1]][state]
            found["turns"].append({"row": row, "role": None})
        elif edit != "D":
            state = _DUE[state]
            found["turns"].append({"row": row, "role": _NAMES[state]})
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_examine(turns) for turns in batch["turns"].to_pylist()]
        columns = [batch["conv_id"].cast(pa.int64())]
        columns += [pa.array([f[name] for f in found], pa.int64()) for name in _COUNTS]
        columns += [pa.array([f["audit"] for f in found], pa.string()), pa.array([f["turns"] for f in found], _TURNS)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", *_COUNTS, "audit", "turns"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and edits of every conversation of `turns` (conv_id, turn, role, text), and the repaired turns.

    The first table has conv_id; gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (rows by their first fault), illegal
    (neighbours whose roles can't follow each other), cost, and audit: the letters of
    the edits in order (Delete, Insert, Keep, Rename). The second has conv_id, place, role and text.

    Rows are taken by turn, null first, then by role and text. Null roles and texts
    count as empty, and a text without visible characters is blank. A row is a duplicate
    if role and text occurred earlier in the conversation. Deleting blank and duplicate
    rows is required. Rows with a null conv_id form one conversation; an empty table
    gives empty tables, and other columns are ignored.

    Texts stay out of the search: about 100 bytes for each row of a conversation meet in one task.
    """
    scratch = Scratch(turns.sparkSession, "conversation-repair")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = scratch.keep(
        turns.select("conv_id", F.col("turn").cast("bigint"), role, text)
        .withColumn("row", F.monotonically_increasing_id()),
        "turns",
    )
    seen = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(seen == "", "blank").when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated")
    fact = F.struct(
        "turn", F.left("role", F.lit(16)).alias("by_role"), F.left("text", F.lit(16)).alias("by_text"),
        F.xxhash64("role", "text").alias("key"), F.xxhash64(F.lit(1), "role", "text").alias("key2"), "row",
        F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"),
    )
    grouped = rows.select("conv_id", fact.alias("fact")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("fact")).alias("turns")
    )
    repairs = scratch.keep(grouped.mapInArrow(_search, _SCHEMA), "repairs")

    places = repairs.select("conv_id", F.posexplode("turns").alias("place", "turn"))
    place = places.select("conv_id", "place", "turn.row", F.col("turn.role").alias("new_role"))
    kept = place.filter("row is not null").join(rows.select("row", "role", "text"), "row").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text"
    )
    inserted = place.filter("row is null").select("conv_id", "place", "new_role", F.lit(""))
    return repairs.drop("turns"), kept.union(inserted)
