"""A Bloom filter of 64-bit keys, built by Spark and small enough to send to every worker.

Its size is fixed when it is made, whatever the number of keys. An overfull
filter only says "maybe" more often, so callers must either check what passes
or be able to live with extra hits. A key that was added always passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loglens.llm.hashing import mix

#: Each key sets three bits in each of so many 64-bit words.
_WORDS_PER_KEY = 2


def _places(keys: np.ndarray, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word index and bits of each key, for each of its words."""
    for turn in range(_WORDS_PER_KEY):
        spread = mix(keys, 101 + turn)
        bits = np.zeros(len(keys), dtype=np.uint64)
        for shift in (0, 6, 12):
            bits |= np.uint64(1) << ((spread >> np.uint64(shift)) & np.uint64(63))
        yield ((spread >> np.uint64(18)) % np.uint64(n_words)).astype(np.int64), bits


@dataclass
class BloomFilter:
    """The filter's bits, as 64-bit words."""

    words: np.ndarray

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], dtype=np.uint64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each key (uint64), whether it may have been added."""
        found = np.ones(len(keys), dtype=bool)
        for at, bits in _places(keys, len(self.words)):
            found &= self.words[at] & bits == bits
        return found


def filter_of(keys: np.ndarray, n_bytes: int) -> BloomFilter:
    """A filter of `n_bytes` of the given keys (uint64), made in place."""
    words = np.zeros(max(1, n_bytes // 8), dtype=np.uint64)
    for at, bits in _places(keys, len(words)):
        np.bitwise_or.at(words, at, bits)
    return BloomFilter(words)


def build_filter(keys: DataFrame, max_bytes: int) -> BloomFilter:
    """A filter of `max_bytes` of all keys in the first column of `keys` (bigint; nulls don't count).

    Tasks combine the bits they set in the same word, Spark combines those of all
    tasks, and the driver gets each word once.
    """
    n_words = max(1, max_bytes // 8)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = np.unique(np.asarray(batch[0]).astype(np.int64).view(np.uint64))
            if not len(column):
                continue
            pairs = list(_places(column, n_words))
            at = np.concatenate([p[0] for p in pairs])
            bits = np.concatenate([p[1] for p in pairs])
            order = np.argsort(at)
            at, bits = at[order], bits[order]
            first = np.flatnonzero(np.diff(at, prepend=-1))
            merged = np.bitwise_or.reduceat(bits, first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at[first]), pa.array(merged.view(np.int64))], names=["at", "bits"]
            )

    name = keys.columns[0]
    rows = keys.select(name).filter(F.col(name).isNotNull()).mapInArrow(set_bits, "at bigint, bits bigint")
    found = rows.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, dtype=np.uint64)
    words[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return BloomFilter(words)
