"""Vectorised 64-bit hashes of every word or every fixed-length window of a byte string.

A string's hash is the sum of a table value per byte times a power of an odd
multiplier, modulo 2**64. Running sums of it give the hash of any slice with
one subtraction, and multiplying by the inverse power makes equal slices hash
alike wherever they start. A final mixing step spreads all bits. Hashes depend
on the bytes alone, so every worker computes the same ones.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20250217)).integers(
    1, 1 << 63, size=256, dtype=np.uint64
)
#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; kept per worker and grown as needed."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        length = max(1 << 16, 1 << (size - 1).bit_length())
        table = np.full(length, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = values ^ np.uint64(seed & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Hash sums of data[:0], data[:1], ..., data[:n]."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = _BYTE_VALUES[data]
    terms *= _power_table(_MULTIPLIER, len(data))
    np.cumsum(terms, out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice data[start:end], for arrays of starts and ends."""
    inverse = _power_table(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts], seed=0x51ED270B)


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of `length` bytes, in order of their starts."""
    count = len(sums) - length
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    return mix((sums[length:] - sums[:count]) * _power_table(_INVERSE, count), seed=0x51ED270B)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of `data`: runs of bytes that are no ASCII blank."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_BLANK[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of `text`, in text order."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    return slice_hashes(running_sums(data), starts, ends)
