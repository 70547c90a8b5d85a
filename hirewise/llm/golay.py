"""Nearby codewords of the binary Golay code, which tolerate a wrong bit in a key.

Every word of 23 bits lies within 3 bits of exactly one codeword. If two words
differ in at most one bit, the codeword nearest to the one is within 4 bits of
the other. So one side of a join takes its nearest codeword as key, the other
side all codewords within 4 bits (1 or 6 of them), and they meet.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
LENGTH, CHECK_BITS = 23, 11


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - CHECK_BITS)
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and of the high 11 bits; for each remainder its patterns of up to 4 wrong bits."""
    bits = [_remainder(1 << i) for i in range(LENGTH)]
    low = np.array([_remainder(w) for w in range(1 << 12)], dtype=np.uint32)
    high = np.array([_remainder(w << 12) for w in range(1 << 11)], dtype=np.uint32)
    patterns: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for wrong in range(5):
        for places in combinations(range(LENGTH), wrong):
            remainder = 0
            for i in places:
                remainder ^= bits[i]
            patterns[remainder].append(sum(1 << i for i in places))
    # The least pattern comes first and fills the row where there are no others.
    table = np.array([p + p[:1] * (6 - len(p)) for p in patterns], dtype=np.uint32)
    return low, high, table


def codewords_near(words: np.ndarray) -> np.ndarray:
    """Indexes (12 bits) of the codewords within 4 bits of each word, the nearest first.

    The result has 6 columns; words with a single such codeword repeat it.
    """
    low, high, table = _tables()
    words = words.astype(np.uint32)
    remainder = low[words & 0xFFF] ^ high[words >> 12]
    return (words[:, None] ^ table[remainder]) >> CHECK_BITS
