"""Removing long passages that occur more than once, byte by byte, by sorting suffixes.

A byte goes when some string of `length` bytes that covers it also starts
anywhere else in the corpus. Such a string is the beginning of two suffixes,
which stand side by side once all suffixes are sorted. Sorting every suffix
would move hundreds of times the corpus, so it's done in two steps, each a sort
over ranges that sampled splitters mark, with neighbours compared in each range
and, for the rows at its ends, across ranges:

1. Of each run of suffixes one is chosen by its content: that whose first
   three quarters hash lowest among all that start in the same string. Equal
   strings choose alike. Chosen suffixes are sorted by the name of these bytes
   and then by that of everything the run's strings cover. Equal neighbours
   settle whole runs. A suffix that shares its first bytes with no other
   settles its run too: nothing in it repeats.
2. For the runs that are left, at the edges of copied passages, every suffix is
   sorted by the names of the two halves of its first `length` bytes.

Names are 64-bit hashes. No text moves in either sort. Many copies of a passage
become equal rows, which ranges split like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from loglens.llm.bloom import BloomFilter, build_filter
from loglens.llm.hashing import mix, running_sums, slice_hashes, window_hashes, word_bounds, word_hashes
from loglens.llm.store import Scratch

LENGTH = 400
#: Texts are read in overlapping blocks of so many string starts.
_BLOCK = 1 << 17
_PLACE = np.uint64(_BLOCK * 2 - 1)
#: Size of the filters that keep documents without repeats from being moved.
FILTER_BYTES = 8 << 20


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value in each window of `width` values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def chosen_suffixes(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of string starts that chose the same suffix.

    Returns arrays: first and last start of each run, the name of the first
    bytes of the chosen suffix, and the name of all bytes the run covers.
    """
    core = length * 3 // 4
    parts = []
    for base in range(0, len(text) - length + 1, _BLOCK):
        data = np.frombuffer(text, np.uint8, min(_BLOCK + length - 1, len(text) - base), base)
        sums = running_sums(data)
        names = window_hashes(sums, core)
        ranked = (names & ~_PLACE) | np.arange(len(names), dtype=np.uint64)
        chosen = (_sliding_min(ranked, length - core + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        at = chosen[first]
        covered = slice_hashes(sums, first, last + length)
        shape = ((at - first) << 32 | (last - first)).astype(np.uint64)
        parts.append((first + base, last + base, names[at], mix(covered ^ mix(shape))))
    if not parts:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([_longs(c) for c in columns.values()], names=list(columns))


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for row, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if text and len(text) >= length:
                    runs = chosen_suffixes(text, length)
                    ids.append(np.full(len(runs[0]), row))
                    found.append(runs)
            if ids:
                first, last, name1, name2 = (np.concatenate(c) for c in zip(*found))
                yield _batch(row=np.concatenate(ids), first=first, last=last, name1=name1, name2=name2)

    return run


def _with_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch of sorted rows with four flags per row.

    Whether the row before has the same `name1`, and the same `name2` too; the
    same for the row after. At the ends of a range the flags are -1: unknown.
    """
    held: pa.RecordBatch | None = None
    before: tuple[int, int] | None = None

    def flags(batch: pa.RecordBatch, after: tuple[int, int] | None):
        a, b = np.asarray(batch["name1"]), np.asarray(batch["name2"])
        same_a = (a[1:] == a[:-1]).astype(np.int8)
        same_b = same_a & (b[1:] == b[:-1])
        start = (-1, -1) if before is None else (a[0] == before[0], (a[0], b[0]) == before)
        end = (-1, -1) if after is None else (a[-1] == after[0], (a[-1], b[-1]) == after)
        return (
            batch,
            np.append(np.int8(start[0]), same_a), np.append(np.int8(start[1]), same_b),
            np.append(same_a, np.int8(end[0])), np.append(same_b, np.int8(end[1])),
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            yield flags(held, (batch["name1"][0].as_py(), batch["name2"][0].as_py()))
            before = (held["name1"][-1].as_py(), held["name2"][-1].as_py())
        held = batch
    if held is not None:
        yield flags(held, None)


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat as a whole (repeated = 1), and those whose strings must be sorted (0).

    Of equal runs, those at either end of their group are sorted as well if the
    next group begins with the same bytes, to be found by its strings.
    """
    for batch, a_before, b_before, a_after, b_after in _with_neighbours(batches):
        repeated = (b_before == 1) | (b_after == 1)
        to_sort = ((b_before != 1) & (a_before != 0)) | ((b_after != 1) & (a_after != 0))
        columns = {n: np.asarray(batch[n]) for n in ("row", "first", "last")}
        for flag, rows in ((1, repeated), (0, to_sort)):
            some = np.flatnonzero(rows)
            yield _batch(**{n: c[some] for n, c in columns.items()}, repeated=np.full(len(some), flag))


def _settle_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings equal to a neighbour (edge = 0), and the first and last row of the range (edge = 1)."""
    for batch, _, before, _, after in _with_neighbours(batches):
        columns = {n: np.asarray(batch[n]) for n in ("row", "first", "name1", "name2")}
        for edge, rows in ((0, (before == 1) | (after == 1)), (1, (before == -1) | (after == -1))):
            some = np.flatnonzero(rows)
            yield _batch(**{n: c[some] for n, c in columns.items()}, edge=np.full(len(some), edge))


def _strings(length: int):
    """Every string start of the listed runs, with the names of the string's halves."""
    half = length // 2

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, runs in zip(*(batch[i].to_pylist() for i in range(3))):
                sums = running_sums(np.frombuffer(text, np.uint8))
                for some in range(0, len(runs), 10_000):
                    bounds = [(r["first"], r["last"]) for r in runs[some : some + 10_000]]
                    starts = np.concatenate([np.arange(a, b + 1) for a, b in bounds])
                    yield _batch(
                        row=np.full(len(starts), row), first=starts,
                        name1=slice_hashes(sums, starts, starts + half),
                        name2=slice_hashes(sums, starts + half, starts + length),
                    )

    return strings


def _sorted_by_name(rows: DataFrame) -> DataFrame:
    """Rows dealt to ranges of names by sampled splitters, and sorted in each range.

    `row` and `first` are part of the range key, so equal names are split too.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["name1", "name2", "row", "first"]
    return rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)


def repeated_spans(texts: DataFrame, scratch: Scratch, length: int = LENGTH) -> DataFrame:
    """`row`, `first`, `last`: starts of repeated strings, as ranges that may overlap.

    `texts` has a unique bigint `row` and a binary `text`.
    """
    columns = "row bigint, first bigint, last bigint"
    runs = texts.mapInArrow(_runs(length), f"{columns}, name1 bigint, name2 bigint")
    settled = scratch.keep(
        _sorted_by_name(runs).mapInArrow(_settle_runs, f"{columns}, repeated bigint"), "runs"
    )
    to_sort = settled.filter("repeated = 0").distinct()
    listed = to_sort.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    within = _possible_rows(texts, build_filter(to_sort.select("row"), FILTER_BYTES))
    strings = (
        within.join(listed, "row").select("row", "text", "runs")
        .mapInArrow(_strings(length), "row bigint, first bigint, name1 bigint, name2 bigint")
    )
    found = scratch.keep(
        _sorted_by_name(strings).mapInArrow(
            _settle_strings, "row bigint, first bigint, name1 bigint, name2 bigint, edge bigint"
        ),
        "strings",
    )
    # Strings on both sides of a splitter: a few rows per range.
    edges = found.filter("edge = 1").select("name1", "name2", "row", "first")
    across = edges.groupBy("name1", "name2").count().filter("count > 1")
    starts = found.filter("edge = 0").select("row", "first").union(
        edges.join(across, ["name1", "name2"], "left_semi").select("row", "first")
    )
    return settled.filter("repeated = 1").select("row", "first", "last").union(
        starts.select("row", "first", F.col("first").alias("last"))
    )


def _possible_rows(texts: DataFrame, rows: BloomFilter, inside: bool = True) -> DataFrame:
    """The texts whose `row` may be in the filter, or (inside=False) surely isn't."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = rows.contains(np.asarray(batch["row"]).astype(np.int64).view(np.uint64))
            yield batch.filter(pa.array(hit if inside else ~hit))

    return texts.mapInArrow(choose, texts.schema)


def merged_spans(firsts: np.ndarray, lasts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte ranges covered by the strings that start in the given ranges."""
    order = np.argsort(firsts, kind="stable")
    starts, ends = firsts[order], np.maximum.accumulate(lasts[order] + length)
    opens = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return starts[opens], ends[np.append(opens[1:], len(starts)) - 1]


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """`text` without the bytes of the given ranges."""
    kept, at = [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


#: Bytes that stand for a word when passages are measured in words.
_WORD_BYTES = 4


def _word_codes(texts: pa.Array) -> pa.Array:
    """Each text with every word replaced by a few bytes of its hash, without blanks."""
    codes = [(word_hashes(t) >> np.uint64(32)).astype("<u4").tobytes() for t in texts.to_pylist()]
    return pa.array(codes, pa.binary())


def _spans_of_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the whole words, with the blanks after them, in ranges of word codes."""
    bounds = np.append(word_bounds(np.frombuffer(text, np.uint8))[0], len(text))
    return bounds[-(-starts // _WORD_BYTES)], bounds[ends // _WORD_BYTES]


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, text: str = "text", whole_characters: bool = True,
    by_words: bool = False,
) -> DataFrame:
    """All rows and columns of `docs`, with a struct `removal` beside them.

    `removal` has n_bytes, n_removed, n_spans (maximal removed ranges) and kept:
    the bytes that are left. With `whole_characters`, what is left of a character
    that a cut went through is left out too. Null and short texts lose nothing;
    a null text counts as empty. With `by_words`, `length` is a number of words, and
    blanks between them don't matter. Equal rows lose all that they share, so copies
    of a long text end up empty. Rows are told apart by a 64-bit hash of all
    their columns. A column of the name `removal` is replaced.
    """
    others = [c for c in docs.columns if c != "removal"]
    scratch = Scratch(docs.sparkSession, "repeats")
    raw = F.coalesce(docs[text].cast("binary"), F.lit(b""))
    whole = F.struct(*[docs[c] for c in others if c != text], docs[text].isNull().alias("no text"))
    rows = docs.select(
        F.xxhash64(*[docs[c] for c in others]).alias("row"), raw.alias("text"), whole.alias("whole")
    )
    searched = rows.select("row", "text")
    if by_words:
        length *= _WORD_BYTES
        searched = rows.select("row", arrow_udf(_word_codes, "binary")("text").alias("text"))
    spans = repeated_spans(searched, scratch, length)
    listed = spans.groupBy("row").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")
    )
    kind = pa.struct(
        [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
    )

    def remove(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        found = []
        for value, first, last in zip(texts.to_pylist(), firsts.to_pylist(), lasts.to_pylist()):
            starts, ends = merged_spans(np.array(first), np.array(last), length)
            if by_words:
                starts, ends = _spans_of_words(value, starts, ends)
            kept = cut(value, starts, ends)
            removed = len(value) - len(kept)
            if whole_characters:
                kept = kept.decode("utf-8", "ignore").encode()
            found.append((len(value), removed, len(starts), kept))
        return pa.array([dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), f)) for f in found], kind)

    result = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    changed = arrow_udf(remove, result).asNondeterministic()("text", "firsts", "lasts")
    unchanged = F.struct(
        F.length("text").cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"),
        F.lit(0).cast("bigint").alias("n_spans"), F.col("text").alias("kept"),
    )
    touched = build_filter(spans.select("row"), FILTER_BYTES)
    joined = _possible_rows(rows, touched).join(listed, "row", "left")
    done = (
        joined.filter("firsts is not null").select("whole", "text", changed.alias("removal"))
        .unionByName(joined.filter("firsts is null").select("whole", "text", unchanged.alias("removal")))
        .unionByName(
            _possible_rows(rows, touched, inside=False).select("whole", "text", unchanged.alias("removal"))
        )
    )
    back = F.when(~F.col("whole")["no text"], F.col("text").cast("string")).alias(text)
    columns = [back if c == text else F.col("whole")[c].alias(c) for c in others]
    return done.select(*columns, "removal")
