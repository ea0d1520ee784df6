"""The prefix trie of conversations: which begin with the same turns, and what sharing them saves.

Conversations are sorted as sequences of turns, so those that share a prefix stand
next to each other. For every prefix of every conversation, the interval of its
members is found by two binary searches, one to each side, for the furthest place to
which neighbours have that many turns in common. A sparse table answers what the least
common prefix of any range is, so prefixes don't depend on each other and there's no
stack to keep.

The sorted conversations are cut into ranges, one for each task. Most prefixes lie
within one range. The few that reach over its ends are added up over the ranges.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loglens.llm.digests import joined_sha256
from loglens.llm.hashing import mix
from loglens.llm.store import Scratch

#: Turns of different conversations in a range, which bounds a task's memory.
TURNS_PER_RANGE = 1 << 20
_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition's number above these
_NO_ID = (1 << 63) - 1  # stands for a null conv_id, after all others
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, open boolean, id array<bigint>, parent_id array<bigint>"
)


class SparseTable:
    """Least value of any range of an array, from the least values of all ranges of 1, 2, 4, ... items."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least value of each range, ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        result = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            result[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return result

    def left_end(self, at: np.ndarray, limit: np.ndarray, first: int) -> np.ndarray:
        """Furthest place left of each `at`, but not before `first`, with all values in between, own included, at the limit or above."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            start = at - (1 << k) + 1
            some = np.flatnonzero(start > first)
            at[some[self.levels[k][start[some]] >= limit[some]]] -= 1 << k
        return at

    def right_end(self, at: np.ndarray, limit: np.ndarray, last: int) -> np.ndarray:
        """Furthest place right of each `at`, but not after `last`, with all values in between at the limit or above."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            some = np.flatnonzero(at + (1 << k) <= last)
            at[some[self.levels[k][at[some] + 1] >= limit[some]]] += 1 << k
        return at


def common_prefixes(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Turns that each sequence has in common with the one before; 0 for the first.

    `keys` has all sequences in a row, one row per turn.
    """
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(len(keys)) - starts[owner]
    before = np.maximum(owner - 1, 0)
    other = np.minimum(starts[before] + nth, max(len(keys) - 1, 0))
    same = (owner > 0) & (nth < sizes[before]) & (keys == keys[other]).all(axis=1)
    shared = sizes.copy()
    differs = np.flatnonzero(~same)[::-1]  # of several values given to one place the last stays: the first difference
    shared[owner[differs]] = nth[differs]
    shared[:1] = 0
    return shared


def _running(values: np.ndarray) -> np.ndarray:
    return np.append(values[:0].sum(keepdims=True), np.cumsum(values))  # a zero of the same type


def range_nodes(table: pa.Table) -> pa.Table:
    """What one range of sorted sequences adds to each node of the trie.

    The neighbours from the ranges before and after have `guest` set and aren't counted.
    """
    table = table.combine_chunks().sort_by("at")
    guest = table["guest"].to_numpy()
    first, last = int(guest[0]), len(guest) - 1 - int(guest[-1])
    flat = pc.list_flatten(table["keys"]).to_numpy().reshape(-1, 2)
    sizes = pc.list_value_length(table["keys"]).to_numpy().astype(np.int64) // 2
    members = np.where(guest, 0, table["n"].to_numpy())
    least, ends = table["least"].to_numpy(), table["ends_sha256"].combine_chunks()
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(len(flat)) - starts[owner]

    def from_start(values: np.ndarray):
        """Sums of the values of a sequence's first turns."""
        sums = _running(values)
        return lambda row, depth: sums[starts[row] + depth] - sums[starts[row]]

    words = from_start(pc.list_flatten(table["words"]).to_numpy())
    salt = mix(nth.astype(np.uint64), 31)
    ids = [from_start(mix(flat[:, i].view(np.uint64) + salt, 32 + i)) for i in range(2)]

    shared = common_prefixes(flat, sizes)
    neighbours = SparseTable(shared)
    # Every prefix of every sequence, the empty one too.
    row = np.repeat(np.arange(first, last + 1), sizes[first : last + 1] + 1)
    depth = np.arange(len(row)) - np.repeat(_running(sizes[first : last + 1] + 1)[:-1], sizes[first : last + 1] + 1)
    left = neighbours.left_end(row, depth, first)
    right = neighbours.right_end(row, depth, last)
    _, at, node = np.unique(left * (sizes.max() + 1) + depth, return_index=True, return_inverse=True)
    # The parent's entry is the one before, as a row's prefixes are listed by depth.
    parent = np.where(depth[at] > 0, node[at - 1], -1)
    left, right, depth = left[at], right[at], depth[at]

    goes_back = (left == first) & bool(guest[0]) & (shared[first] >= depth)
    after = np.append(shared[1:], 0)
    goes_on = (right == last) & bool(guest[-1]) & (after[last] >= depth)
    is_open = goes_back | goes_on
    all_words = words(np.arange(len(sizes)), sizes)
    above = words(left, np.maximum(depth - 1, 0))
    n_members, of_members = _running(members), _running(members * all_words)
    n_convs = n_members[right + 1] - n_members[left]
    # Each node's words count once for its first sequence: those after what it shares with the one before.
    new = all_words - words(np.arange(len(sizes)), shared)
    once = _running(new)
    distinct = once[right + 1] - once[left + 1] + np.where(goes_back, new[left], all_words[left] - above)
    leaves = _running(after < sizes)
    begins = ~goes_back & (depth > 0)
    columns = {
        "conv_id": SparseTable(least).least(left, right),
        "depth": depth,
        "n_convs": n_convs,
        "n_children": np.bincount(parent[begins], minlength=len(depth)),
        "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": of_members[right + 1] - of_members[left] - n_convs * above - distinct,
    }
    columns["parent_conv_id"] = pa.array(columns["conv_id"][parent], pa.int64(), mask=parent < 0)
    columns["ends_sha256"] = pc.if_else(pa.array(sizes[left] == depth), ends.take(pa.array(left)), None)
    columns["open"] = is_open

    def identity(at: np.ndarray, wanted: np.ndarray) -> pa.Array:
        pairs = np.stack([i(left, depth[at]) for i in ids], axis=1).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(left) + 1) * 2, pa.int32()), pa.array(pairs.ravel()))
        return pc.if_else(pa.array(wanted), lists, None)

    columns["id"] = identity(np.arange(len(left)), is_open)
    columns["parent_id"] = identity(parent, (parent >= 0) & is_open[parent])
    names = [part.split()[0] for part in _NODE.split(", ")]
    return pa.table({name: columns[name] for name in names})


def _sequences(turns: DataFrame, conversations: DataFrame | None, scratch: Scratch) -> DataFrame:
    """Distinct sequences of turns: keys (two numbers for each turn), words, members, and the digest of their ids."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turn = F.struct(
        "turn", F.left(role, F.lit(16)).alias("by_role"), F.left(text, F.lit(16)).alias("by_text"),
        F.xxhash64(role, text).alias("key"), F.xxhash64(F.lit(1), role, text).alias("key2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    rows = turns.select(F.col("conv_id").cast("bigint"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None)))
    # collect_list leaves out nulls, so a conversation without turns has an empty list.
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    keys = F.flatten(F.transform("turns", lambda t: F.array(t["key"], t["key2"])))
    convs = scratch.keep(
        listed.select("conv_id", keys.alias("keys"), F.col("turns.words").alias("words"))
        .withColumn("key", F.xxhash64("keys")),
        "conversations",
    )
    ids = convs.select("key", F.col("conv_id").alias("place"), F.col("conv_id").cast("string").alias("value"))
    distinct = convs.groupBy("key", "keys", "words").agg(
        F.count("*").alias("n"), F.min(F.coalesce("conv_id", F.lit(_NO_ID))).alias("least")
    )
    digests = joined_sha256(ids, b",").withColumnRenamed("sha256", "ends_sha256")
    return distinct.join(digests, "key").drop("key")


def prefix_nodes(
    turns: DataFrame, conversations: DataFrame | None = None, turns_per_range: int = TURNS_PER_RANGE
) -> DataFrame:
    """One row for every distinct sequence of first turns of `turns` (conv_id, turn, role, text).

    A node is named by its smallest member, `conv_id`, and its `depth` in turns; the
    root has depth 0 and no parent. n_convs counts the conversations that begin with
    its turns, n_children the nodes one turn deeper, n_leaves the childless nodes below
    it or itself. saved_tokens is the number of words that needn't be processed again
    when its members share the turns from its own last one on. ends_sha256 is the digest
    of the ids, in ascending order, of conversations that end here.

    Turns are taken in order of `turn`, null first, then by role and text. Null roles and
    texts count as empty. `conversations` (conv_id) names conversations that may have no
    turns; they end at the root. Without any conversation there are no nodes, not even a
    root. Rows with a null conv_id form one conversation, which names only nodes it's
    alone in. Other columns are ignored.

    A conversation's turns meet in one task, at about 100 bytes each; texts don't.
    """
    spark = turns.sparkSession
    scratch = Scratch(spark, "prefix-trie")
    sequences = scratch.keep(_sequences(turns, conversations, scratch), "sequences")
    n_turns = sequences.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // turns_per_range))
    ordered = sequences.repartitionByRange(ranges, "keys").sortWithinPartitions("keys")
    ordered = scratch.keep(ordered.withColumn("at", F.monotonically_increasing_id()), "sorted")

    part = F.shiftright("at", _PARTITION_BITS)
    found = ordered.groupBy(part.alias("part")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ends = sorted(tuple(r) for r in found.collect())  # three numbers per range
    guests = [(a[2], b[0]) for a, b in zip(ends, ends[1:])] + [(b[1], a[0]) for a, b in zip(ends, ends[1:])]
    sent = F.broadcast(spark.createDataFrame(guests, "at bigint, part bigint"))  # two rows per range
    in_ranges = ordered.select(part.alias("part"), F.lit(False).alias("guest"), *ordered.columns).union(
        ordered.join(sent, "at").select("part", F.lit(True), *ordered.columns)
    )
    nodes = scratch.keep(in_ranges.groupBy("part").applyInArrow(range_nodes, _NODE), "nodes")

    across = nodes.filter("open").groupBy("id", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_id").alias("parent_id"),
        F.max("ends_sha256").alias("ends_sha256"), *[F.sum(c).alias(c) for c in _SUMS],
    )
    across = scratch.keep(across, "across")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    whole = nodes.filter("not open")
    # Where the parent reaches over a range's end, its smallest member may lie elsewhere.
    orphans = whole.filter("parent_id is not null").select(*columns, "parent_id").unionByName(
        across.filter("depth > 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns, "parent_id")
    )
    parents = across.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent"))
    adopted = orphans.join(parents, "parent_id").withColumn("parent_conv_id", F.col("parent")).select(*columns)
    root = across.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns)
    everything = whole.filter("parent_id is null").select(*columns).union(adopted).union(root)
    nobody = hashlib.sha256(b"").hexdigest()
    named = {c: F.nullif(c, F.lit(_NO_ID)) for c in ("conv_id", "parent_conv_id")}
    return everything.withColumns(named | {"ends_sha256": F.coalesce("ends_sha256", F.lit(nobody))})
