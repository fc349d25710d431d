"""Sets of word shingles as sorted hashes, for texts of any length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash

from stockpulse.llm.batches import space_words

SLICE_BYTES = 1 << 20
_SPACE = re.compile(r"[\t-\r ]")
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def word_slices(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text (see ``space_words``), about a million characters at a time."""
    text = text or ""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield space_words(text[start:end])
        start = end


@lru_cache(maxsize=200_000)
def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 11)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that all their bits look random."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX[1]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX[2]
    return hashes ^ (hashes >> np.uint64(31))


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mixed(total * _MIX[0] + words[i : i + len(total)])
    return total


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    parts, words = [], np.empty(0, dtype=np.uint64)
    for found in word_slices(text):
        words = np.concatenate([words, np.fromiter(map(_word_hash, found), dtype=np.uint64, count=len(found))])
        if len(words) >= width:
            parts.append(np.unique(_rolled(words, width)))
            words = words[len(words) - width + 1 :]
    if parts:
        return np.unique(np.concatenate(parts)) if len(parts) > 1 else parts[0]
    return _rolled(words, len(words)) if len(words) else words
