"""Fuzzy keys from the perfect binary Golay code, for vectors of up to 23 bits.

Every 23-bit vector lies within 3 bits of exactly one of the 4,096 codewords.
Its keys are all codewords within 4 bits: one for some vectors, six for the
others. The nearest codeword of a vector is then a key of every vector that
differs from it in at most one bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x**11 + x**9 + x**7 + x**6 + x**5 + x + 1, which generates the code.
_GENERATOR = 0b101011100011
_CHECK_BITS = 11
_LENGTH = 23
MAX_KEYS = 6


def _remainders(vectors: np.ndarray) -> np.ndarray:
    """Remainder of each vector, as a polynomial over GF(2), divided by the generator."""
    rest = vectors.astype(np.int64)
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - _CHECK_BITS)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """For each remainder, the patterns of up to 4 bits that leave it; lightest first, then -1."""
    patterns = [
        sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(_LENGTH), weight)
    ]
    table = np.full((1 << _CHECK_BITS, MAX_KEYS), -1, dtype=np.int64)
    used = np.zeros(1 << _CHECK_BITS, dtype=int)
    for pattern, rest in zip(patterns, _remainders(np.array(patterns))):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table


_PATTERNS = _error_patterns()


def codeword_keys(vectors: np.ndarray) -> np.ndarray:
    """For each vector a row of six: its keys from 0 to 4095, the nearest codeword's first, then -1."""
    patterns = _PATTERNS[_remainders(vectors)]
    codewords = vectors.astype(np.int64)[:, None] ^ patterns
    return np.where(patterns >= 0, codewords >> _CHECK_BITS, -1)
