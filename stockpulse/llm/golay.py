"""Fuzzy keys from the perfect binary Golay code of length 23.

Every 23-bit word lies within distance 3 of exactly one of the 4,096
codewords.  A word at distance 3 has five more codewords at distance 4, and a
nearer word has none.  So if two words differ in one bit, the nearest codeword
of either is always among the codewords within distance 4 of the other.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH = 23
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
PATTERNS = 6  # codewords within distance 4 of a word, at most


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word, read as a polynomial, after division by the generator."""
    rest = words.copy()
    for bit in range(LENGTH - 1, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """Per syndrome, the error patterns of up to four bits, lightest first; -1 fills unused places."""
    masks = [sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(LENGTH), weight)]
    table = np.full((2048, PATTERNS), -1, dtype=np.int64)
    used = np.zeros(2048, dtype=np.int64)
    for mask, s in zip(masks, syndrome(np.array(masks, dtype=np.int64)).tolist()):
        table[s, used[s]] = mask
        used[s] += 1
    return table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of all codewords within distance 4 of each word, nearest first; -1 fills."""
    errors = error_patterns()[syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)
