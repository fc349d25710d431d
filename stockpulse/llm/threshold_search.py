"""Finding the vectors with the highest inner products, skipping those that cannot reach a threshold.

Vectors hold whole numbers, and products are exact while they stay below 2**53.
Dimensions are taken in slices, those with the largest values first.  For a
threshold, the index holds a vector's first slices only: the rest is left out
once its norm shows that it cannot lift a product to the threshold.  Products
of the indexed slices are summed up, pairs that stay below the threshold even
with the norms of what remains are dropped, and the others are multiplied out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

SLICE = 8
ANCHORS_AT_ONCE = 256


def _left_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from each slice on; 0 after the last."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], SLICE), axis=1)
    return np.sqrt(np.pad(squares[:, ::-1].cumsum(axis=1)[:, ::-1], ((0, 0), (0, 1))))


def products_from(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, product) for all products of at least ``least`` of their anchor."""
    order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    norms, anchor_norms = _left_norms(rows), _left_norms(anchors)
    by_need = np.argsort(least, kind="stable")
    found = []
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        chosen = by_need[start : start + ANCHORS_AT_ONCE]
        q, q_norms, limit = anchors[chosen], anchor_norms[chosen], least[chosen] - 0.5  # room for rounded norms
        covered = norms * q_norms.max(axis=0) < limit.min()
        indexed = np.where(covered.any(axis=1), covered.argmax(axis=1), norms.shape[1] - 1)
        longest = np.argsort(-indexed, kind="stable")
        longest = longest[: np.count_nonzero(indexed)]
        x, depth = rows[longest], indexed[longest]
        sums = np.zeros((len(x), len(q)))
        for part in range(norms.shape[1] - 1):
            posted = np.searchsorted(-depth, -part)  # the vectors with this slice in the index
            here = slice(part * SLICE, (part + 1) * SLICE)
            sums[:posted] += x[:posted, here] @ q[:, here].T
        rest = norms[longest, depth][:, None] * q_norms.T[depth]
        at, who = np.nonzero(sums + rest >= limit)
        for i in range(0, len(at), 50_000):
            a, b = who[i : i + 50_000], at[i : i + 50_000]
            exact = np.einsum("ij,ij->i", q[a], x[b])
            good = exact >= least[chosen[a]]
            found.append((chosen[a[good]], longest[b[good]], exact[good]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(c) for c in zip(*found))


@dataclass
class WindowSearch:
    """The best ``k`` vectors of each window of each anchor, among all blocks seen.

    ``low`` and ``high`` hold the windows' bounds, a row for each anchor; an
    unused window has a lower bound above its upper one.  ``same_label`` says
    whether vectors of the anchor's label count, or those of other labels.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int
    best: tuple[np.ndarray, ...] = field(init=False)

    def __post_init__(self) -> None:
        none = np.empty(0, np.int64)
        self.best = (none, none, np.empty(0), none)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search a block of vectors, with thresholds that sink until the windows are full."""
        if not len(ids):
            return
        bound = self._needed()
        reach = np.sqrt(np.square(self.vectors).sum(axis=1) * np.square(vectors).sum(axis=1).max())
        top = np.minimum(reach, np.where(self.low <= self.high, self.high, -np.inf).max(axis=1))
        open_ = np.flatnonzero(top >= bound)
        for share in (0.5, 0.25, 0.0, None):
            least = bound[open_] if share is None else np.maximum(bound[open_], share * top[open_])
            who, row, product = products_from(self.vectors[open_], vectors, least)
            who = open_[who]
            fits = (self.labels[who] == labels[row]) == self.same_label
            fits &= self.ids[who] != ids[row]
            merged = self._merged(who[fits], product[fits], ids[row[fits]])
            needed = self._needed(merged)[open_]
            done = needed >= least  # nothing below the threshold can still enter
            finished = np.zeros(len(self.ids), dtype=bool)
            finished[open_[done]] = True
            self.best = tuple(
                np.concatenate([old[~finished[self.best[0]]], new[finished[merged[0]]]]) for old, new in zip(self.best, merged)
            )
            open_ = open_[~done]
            if not len(open_):
                break

    def _needed(self, best: tuple[np.ndarray, ...] | None = None) -> np.ndarray:
        """The least product that can still enter a window of each anchor."""
        who, window, product, _ = self.best if best is None else best
        need = np.where(self.low <= self.high, self.low, np.inf)
        count = np.zeros(need.shape, dtype=np.int64)
        np.add.at(count, (who, window), 1)
        worst = np.full(need.shape, np.inf)
        np.minimum.at(worst, (who, window), product)
        return np.where(count == self.k, np.maximum(worst, need), need).min(axis=1)

    def _merged(self, who: np.ndarray, product: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        parts = [self.best]
        for window in range(self.low.shape[1]):
            inside = (product >= self.low[who, window]) & (product <= self.high[who, window])
            parts.append((who[inside], np.full(inside.sum(), window), product[inside], ids[inside]))
        who, window, product, ids = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((ids, -product, window, who))
        who, window, product, ids = who[order], window[order], product[order], ids[order]
        group = who * self.low.shape[1] + window
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        keep = rank < self.k
        return who[keep], window[keep], product[keep], ids[keep]
