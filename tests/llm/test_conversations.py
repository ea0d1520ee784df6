"""Conversation repair and the prefix trie against brute-force versions. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.llm import conversation_repair as repairing
from loglens.llm.digests import joined_sha256
from loglens.llm.prefix_trie import prefix_nodes

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost and letters by trying everything, cheapest and then ASCII-least first."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, last = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, letters
        if (at, last) in seen:
            continue
        seen.add((at, last))
        row = rows[at : at + 1]
        if row:
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last))
            if row != "-" and row.lower() in NEXT[last]:
                heapq.heappush(heap, (cost + row.isupper(), letters + "K", at + 1, row.lower()))
        for role in NEXT[last].replace("s", ""):
            heapq.heappush(heap, (cost + 2, letters + "I", at, role))
            if row and row != "-":
                heapq.heappush(heap, (cost + 2 + row.isupper(), letters + "R", at + 1, role))


def test_edits_are_the_first_of_the_cheapest():
    pick = random.Random(4)
    rows = ["".join(p) for n in range(4) for p in itertools.product("suaxUA-", repeat=n)]
    rows += ["".join(pick.choice("uauauauaSUAX-s") for _ in range(pick.randint(5, 40))) for _ in range(500)]
    for row in rows:
        assert repairing.repair(row) == repairing.repair(row, piece=3) == cheapest(row)


def odd_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 4, "assistant", "  "), (2, 5, "assistant", "It is"),
        (3, None, None, None), (3, 1, "assistant", "Yes."), (None, 1, "user", "x" * 100_000),
        (4, 7, "tool", "?"), (5, 1, "user", "Hi!"), (5, 2, "assistant", "Hello.\n"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for name in ("row", "key", "place", "fault", "turns", "words", "n", "at", "part"):
        df = df.withColumn(name, F.lit("clash"))
    return df


def test_repairs_of_odd_conversations(spark):
    repairs, turns = repairing.repair_conversations(odd_turns(spark))
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, letters
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 7, "KDDK"), 3: (0, 1, 0, 0, 1, 5, "DIK"),
        None: (0, 0, 0, 1, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 3, "D"), 5: (0, 0, 0, 0, 0, 0, "KK"),
    }
    left = sorted((r.conv_id, r.place, r.role, r.text) for r in turns.collect())
    assert [t[2:] for t in left if t[0] == 3] == [("user", ""), ("assistant", "Yes.")]
    assert [t[2:] for t in left if t[0] == 2] == [("user", "Hi!"), ("assistant", "It is")]
    assert {t[0] for t in left} == {1, 2, 3, 5}
    empty = repairing.repair_conversations(odd_turns(spark).limit(0))
    assert [t.count() for t in empty] == [0, 0]


def test_digests_follow_the_order_of_places(spark):
    rows = [(k, i, None if i == 3 else f"v{i}") for k in (1, 2, None) for i in range(50)]
    random.Random(1).shuffle(rows)
    got = joined_sha256(spark.createDataFrame(rows, "key long, place long, value string"), b"--").collect()
    expected = hashlib.sha256("--".join("" if i == 3 else f"v{i}" for i in range(50)).encode()).hexdigest()
    assert {tuple(r) for r in got} == {(k, expected) for k in (1, 2, None)}


def trie(conversations):
    """Nodes of the trie from the members of every prefix."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    nodes = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        nodes.append((
            min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children),
            len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return nodes


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_trie_matches_brute_force(spark, partitions):
    pick = random.Random(6)
    conversations = {
        i: tuple((pick.choice(["user", "assistant"]), pick.choice(["a", "a b", ""])) for _ in range(pick.randint(0, 5)))
        for i in range(120)
    }
    conversations |= {i: conversations[7] for i in range(200, 260)}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = [tuple(r) for r in prefix_nodes(turns, ids).select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
        ).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(got) == Counter(trie(conversations))


def test_trie_of_odd_conversations(spark):
    turns = odd_turns(spark)
    nodes = {(r.conv_id, r.depth): r for r in prefix_nodes(turns.filter("conv_id is not null")).collect()}
    assert nodes[1, 0].n_convs == 5 and nodes[1, 0].parent_conv_id is None
    assert (nodes[2, 1].n_convs, nodes[2, 1].n_children) == (2, 2)
    assert prefix_nodes(turns.limit(0)).count() == 0
    assert prefix_nodes(turns).filter("depth = 0").first().n_convs == 6
