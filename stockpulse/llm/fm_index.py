"""An FM-index over word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class FMIndex:
    """Finds every place of a phrase in a sequence of runs of word numbers.

    ``text`` holds word numbers from 1 up; 0 ends each run, the last included.
    Suffixes are sorted up to the end of their run, then by position, which
    keeps the last-to-first mapping valid inside runs.  Every eighth position
    of a run, counted from its start, keeps its place in the text, so an
    occurrence is located in at most seven steps.
    """

    def __init__(self, text: np.ndarray):
        text = np.asarray(text, dtype=np.int64)
        order = _suffix_order(text)
        self.last = text[order - 1]  # the symbol before each suffix; a run starts after a 0
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        ends = np.flatnonzero(text == 0)
        run_start = np.concatenate([[0], ends[:-1] + 1])
        offset = np.arange(len(text)) - np.repeat(run_start, np.diff(ends, prepend=-1))
        self.place = np.where(offset[order] % SAMPLE_EVERY == 0, order, -1)
        self.levels = _wavelet_levels(self.last, int(text.max(initial=1)).bit_length())

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in ``last`` before each row."""
        low = np.zeros_like(rows)
        for shift, zeros_before in self.levels:
            one = (symbols >> shift) & 1 == 1
            zeros = zeros_before[-1]
            low = np.where(one, zeros + low - zeros_before[low], zeros_before[low])
            rows = np.where(one, zeros + rows - zeros_before[rows], zeros_before[rows])
        return rows - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range [low, high) of the suffixes that start with each phrase (one per line)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for symbols in phrases.T[::-1]:
            known = symbols < len(self.starts) - 1
            symbols = np.where(known, symbols, 0)
            low = np.where(known, self.starts[symbols] + self.rank(symbols, low), 0)
            high = np.where(known, self.starts[symbols] + self.rank(symbols, high), 0)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of the suffix in each row."""
        steps = np.zeros_like(rows)
        rows = rows.copy()
        while len(open_ := np.flatnonzero(self.place[rows] < 0)):
            at = rows[open_]
            symbols = self.last[at]
            rows[open_] = self.starts[symbols] + self.rank(symbols, at)
            steps[open_] += 1
        return self.place[rows] + steps


def _wavelet_levels(symbols: np.ndarray, bits: int) -> list[tuple[int, np.ndarray]]:
    """Per bit, highest first: how many symbols before each place have a 0 there."""
    levels = []
    for shift in range(bits - 1, -1, -1):
        one = (symbols >> shift) & 1 == 1
        levels.append((shift, np.concatenate([[0], np.cumsum(~one)]).astype(np.int32)))
        symbols = np.concatenate([symbols[~one], symbols[one]])
    return levels


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions by what follows up to the end of the run, then by position."""
    n = len(text)
    ends = np.flatnonzero(text == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)  # words before the end of the run
    width = max(1, int(text.max(initial=1)).bit_length())
    known = 62 // width
    key = np.zeros(n, dtype=np.int64)
    padded = np.concatenate([text, np.zeros(known, dtype=np.int64)])
    for step in range(known):
        key = key << width | np.where(left >= step, padded[step : step + n], 0)
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if known > left.max(initial=0) or rank[order[-1]] == n - 1:
            return order
        further = np.where(left >= known, np.take(rank, np.arange(n) + known, mode="clip") + 1, 0)
        key = rank * (n + 1) + further
        known *= 2
