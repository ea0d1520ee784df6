"""Fingerprints that tell how close two texts are in edit distance, by order MinHash.

A text's k-mers are its strings of 12 bytes, each numbered by how often it
occurred before, so repeats count. They're dealt to 64 bins by a hash; the two
that hash lowest in a bin are put back in text order and hashed together. Texts
share such a pair only where they have the same pieces in the same order. The
likeness of two fingerprints is the share of bins that agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from loglens.llm.hashing import mix, running_sums, window_hashes
from loglens.llm.store import Scratch

KMER_BYTES = 12
BINS = 64
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(58)


def signature(text: bytes) -> np.ndarray:
    """64 numbers of 16 bits; 0 for a bin without k-mers. A text shorter than a k-mer is one."""
    result = np.zeros(BINS, dtype=np.uint16)
    if not text:
        return result
    sums = running_sums(np.frombuffer(text, np.uint8))
    kmers = window_hashes(sums, min(KMER_BYTES, len(text)))
    n = len(kmers)
    place = np.uint64((1 << n.bit_length()) - 1)
    # Sorting hashes with their places in the low bits groups equal k-mers in text order.
    grouped = np.sort((kmers & ~place) | np.arange(n, dtype=np.uint64))
    at = (grouped & place).astype(np.int64)
    new = np.append(True, (grouped[1:] & ~place) != (grouped[:-1] & ~place))
    index = np.arange(n)
    occurrence = index - np.maximum.accumulate(np.where(new, index, 0))
    rank = np.empty(n, dtype=np.uint64)
    rank[at] = mix(kmers[at] + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), 11)

    lowest = np.sort((rank & ~place) | np.arange(n, dtype=np.uint64))
    starts = np.searchsorted(lowest, _BIN_STARTS)
    ends = np.append(starts[1:], n)
    filled = np.flatnonzero(ends > starts)
    one = (lowest[starts[filled]] & place).astype(np.int64)
    two = (lowest[np.minimum(starts[filled] + 1, ends[filled] - 1)] & place).astype(np.int64)
    pair = mix(rank[np.minimum(one, two)], 1) + mix(rank[np.maximum(one, two)], 2)
    result[filled] = (mix(pair, 3) % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the bins that either text fills in which both agree; 1 for two empty texts."""
    either = np.count_nonzero((a != 0) | (b != 0))
    return float(np.count_nonzero((a == b) & (a != 0)) / either) if either else 1.0


def _as_bytes(signed: np.ndarray) -> bytes:
    return signed.astype(">u2").tobytes()


_COLUMNS = (
    "doc_id bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, "
    "edited_fingerprint binary, near_edited double, near_next double"
)
_ARROW = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, columns.split(", "))])


_NAMES = _arrow_schema(_COLUMNS).names


def _compare(doc_id: int | None, text: str, own: np.ndarray, following: str, next_one: np.ndarray) -> tuple:
    """One result row: a text against its edited form and the document that follows."""
    third = len(text) // 3
    edited = (text[: len(text) - third] + following[:third]).encode()
    changed = signature(edited)
    return (
        doc_id, len(text), hashlib.sha256(edited).digest(), _as_bytes(own), _as_bytes(changed),
        likeness(own, changed), likeness(own, next_one),
    )


_ENDS = "part bigint, first_text string, last_id bigint, last_text string"


def _fingerprint_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of all rows of a sorted range but the last; then one row with the range's ends."""
    schema = _arrow_schema(f"{_COLUMNS}, {_ENDS}")
    first: str | None = None
    held: tuple | None = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            own = signature(text.encode())
            if held is None:
                first = text
            else:
                rows.append(_compare(*held, text, own))
            held = (doc_id, text, own)
        columns = list(zip(*rows)) or [()] * len(_NAMES)
        none = [None] * len(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip([*columns, none, none, none, none], schema)], schema=schema
        )
    if held is not None:
        ends = [None] * len(_NAMES) + [TaskContext.get().partitionId(), first, held[0], held[1]]
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(ends, schema)], schema=schema)


def _fingerprint_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema(_COLUMNS)
    for batch in batches:
        rows = [
            _compare(doc_id, text, signature(text.encode()), following, signature(following.encode()))
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns))
        ]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema
            )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of `docs` (doc_id, text), and compare it with two others.

    One is the text after an edit: its last third gives way to the beginning of
    the next document's. The other is the next document, in descending order of
    `doc_id`; the first follows the last. Null texts count as empty. Rows of one
    `doc_id` are ordered by a hash of the text, and those with a null one come last.

    Documents are dealt to sorted ranges once. Only the last document of each
    range needs a neighbour from another one: the ends of the ranges, two texts
    for each, are joined afterwards.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark samples the columns it deals rows by into the driver, so texts mustn't be among them.
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    found = Scratch(spark, "order-minhash").keep(
        dealt.mapInArrow(_fingerprint_range, f"{_COLUMNS}, {_ENDS}"), "ranges"
    )
    ends = found.filter("part is not null").select("part", "first_text", "last_id", "last_text")
    parts = sorted(r["part"] for r in ends.select("part").collect())  # one number per range
    following = spark.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1])), "part bigint, next_part bigint"
    )
    firsts = ends.select(F.col("part").alias("next_part"), "first_text")
    lasts = ends.select("part", "last_id", "last_text").join(following, "part")
    pairs = lasts.join(firsts, "next_part").select("last_id", "last_text", "first_text")
    rows = found.filter("part is null").select(*_NAMES).union(pairs.mapInArrow(_fingerprint_pairs, _COLUMNS))
    # Kept as bytes until here: half the size in the shared folder.
    in_hex = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return rows.withColumns(in_hex)
