"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits; each is set when more than half of the text's word
shingles have it set in their hash. Texts link when their fingerprints differ
in at most two bits, and linked texts form groups.

Linked fingerprints are found without comparing all pairs. A fingerprint is cut
into three segments. Two differing bits leave, for one segment of three and the
one that follows it in a circle, no error in the first and at most one in the
second. So each fingerprint is filed three times, under one exact segment and
the nearest Golay codeword of the next, and looked up under all of that
segment's nearby codewords. Pairs that meet are checked bit by bit.

Copies share a fingerprint and count once. A key that many fingerprints share,
as slightly edited copies of one text do, isn't searched pair by pair: its
fingerprints are linked through the vectors one bit away from each, which any
two linked fingerprints have in common and which at most 65 share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from loglens.llm.components import connected_components
from loglens.llm.golay import codeword_keys
from loglens.llm.store import Scratch

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: First bit and length of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys with more fingerprints than this are linked through neighbouring vectors instead.
CROWDED = 64
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, unsigned; 0 for a text without words."""
    words = text.lower().split()  # for bytes: A-Z only, and ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    n = max(len(words) - shingle_words + 1, 1)
    spans = zip(ends, ends[min(shingle_words, len(words)) :])
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for first in range(0, n, _SHINGLES_AT_ONCE):
        count = min(_SHINGLES_AT_ONCE, n - first)
        hashes = np.fromiter(
            (digest(joined[s : e - 1], HASH_SEED) for (s, e), _ in zip(spans, range(count))),
            dtype="<u8", count=count,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a bigint with the same 64 bits; 0 for null or no words."""

    def compute(texts: pa.Array) -> pa.Array:
        prints = [fingerprint_of(t or b"", shingle_words) for t in texts.to_pylist()]
        return pa.array(np.array(prints, dtype=np.uint64).view(np.int64))

    return arrow_udf(compute, "bigint")(text.cast("binary"))


def _file_under_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, fp, filed): each fingerprint's own keys (filed) and those to look it up under."""
    for batch in batches:
        prints = np.asarray(batch[0]).view(np.uint64)
        parts = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1) for at, n in _SEGMENTS]
        near = [codeword_keys(part) for part in parts]
        for exact in range(3):
            codes = near[(exact + 1) % 3]
            keys = (np.int64(exact) << 40) | (parts[exact][:, None] << 12) | codes
            row, column = np.nonzero(codes >= 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[row, column]),
                    pa.array(prints[row].view(np.int64)),
                    pa.array(column == 0),
                ],
                names=["key", "fp", "filed"],
            )


def near_fingerprints(prints: DataFrame, scratch: Scratch) -> DataFrame:
    """Links `a`, `b` that join all distinct fingerprints `fp` differing in one or two bits.

    Every such pair is connected, directly or through other fingerprints.
    """
    keys = scratch.keep(
        prints.select("fp").mapInArrow(_file_under_keys, "key bigint, fp bigint, filed boolean"),
        "keys",
    )
    crowded = keys.groupBy("key").count().filter(F.col("count") > CROWDED).select("key")
    sparse = keys.join(crowded, "key", "left_anti")
    a, b = sparse.filter("filed").alias("a"), sparse.alias("b")
    pairs = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_BITS),
    ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))

    one_bit = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    vectors = (
        keys.join(crowded, "key", "left_semi").select("fp").distinct()
        .select("fp", F.explode(one_bit).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("vector"))
    )
    least = F.min("fp").over(Window.partitionBy("vector"))
    through = vectors.select(F.col("fp").alias("a"), least.alias("b")).filter("a != b")
    return pairs.union(through).distinct()


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every row's doc_id, `row` (a hash of it and the text), fp, and group: `root` and its smallest doc_id."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.keep(
        docs.select("doc_id", _row(docs).alias("row"), simhash(docs["text"], shingle_words).alias("fp")),
        "fingerprints",
    )
    first = scratch.keep(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    roots = connected_components(near_fingerprints(first, scratch), scratch)
    member = first.join(roots.select(F.col("a").alias("fp"), F.col("b").alias("root")), "fp", "left")
    member = member.select("fp", "least", F.coalesce("root", "fp").alias("root"))
    names = member.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = member.join(names, "root").select("fp", "root", "component_id")
    return prints.join(groups, "fp").select("doc_id", "row", "fp", "root", "component_id")


def _row(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], F.lit("|"), docs["text"])


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id`, `fp` (bigint) and `component_id` for every row of `docs` (doc_id, text).

    `component_id` is the smallest `doc_id` that can be reached over links,
    itself included. Null and blank texts have fingerprint 0 and link like any
    other. Rows with a null `doc_id` get a group too, but never name it unless
    they are alone in it. An empty table gives no rows.
    """
    return _grouped(docs, shingle_words).select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near duplicates, all columns kept: that of the smallest `doc_id`.

    Rows with unlike texts all stay, even if they share a `doc_id` or have none.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    chosen = _grouped(docs, shingle_words).groupBy("root").agg(F.min_by("row", order).alias("kept_row")).select("kept_row")
    rows = docs.select(_row(docs).alias("row_id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # Repeated rows have the same number. They meet where the join needs them, so texts move once.
    kept = rows.join(chosen, rows["row_id"] == chosen["kept_row"], "left_semi")
    return kept.groupBy("row_id").agg(F.first("row").alias("row")).select("row.*")
