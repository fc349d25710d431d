"""A semi-Markov conditional random field that scores whole spans of tokens.

A labelling divides a token sequence into segments: single tokens outside any
entity, and entities of bounded length with a type.  Its score is the sum of
its entities' scores, each a weighted sum of features of the whole span.
Training maximises the likelihood of labelled sequences, and decoding finds
the best division by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

Segment = tuple[int, int, Sequence[Hashable]]  # start, end (exclusive), features


@dataclass
class SemiMarkovField:
    """Weights of span features by entity type; unknown features weigh nothing."""

    types: Sequence[str]
    weights: dict[Hashable, np.ndarray] = field(default_factory=dict)

    def score(self, features: Sequence[Hashable]) -> np.ndarray:
        """Score of a span for each type, against leaving its tokens outside."""
        total = np.zeros(len(self.types))
        for name in features:
            if (w := self.weights.get(name)) is not None:
                total += w
        return total

    def best(self, length: int, segments: Iterable[Segment]) -> list[tuple[int, int, str]]:
        """The highest-scoring set of disjoint typed segments of a sequence of ``length`` tokens.

        ``segments`` come in order of their start and are read once, so a long
        sequence never needs all of them in memory.
        """
        value, choice = [0.0] * (length + 1), [None] * (length + 1)
        settled = 0  # the best division up to here is known

        def settle(place: int) -> None:
            nonlocal settled
            while settled < place:
                settled += 1
                if value[settled - 1] >= value[settled]:
                    value[settled], choice[settled] = value[settled - 1], None

        for start, end, features in segments:
            settle(start)
            scores = self.score(features)
            kind = int(scores.argmax())
            if scores[kind] > 0 and value[start] + scores[kind] > value[end]:
                value[end], choice[end] = value[start] + float(scores[kind]), (start, end, kind)
        settle(length)
        found, at = [], length
        while at > 0:
            if choice[at]:
                start, end, kind = choice[at]
                found.append((start, end, self.types[kind]))
                at = start
            else:
                at -= 1
        return found[::-1]

    def marginals(self, length: int, scores: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of each segment and type, by the forward and backward sums over all divisions."""
        by_end: list[list[int]] = [[] for _ in range(length + 1)]
        by_start: list[list[int]] = [[] for _ in range(length + 1)]
        for i, (start, end) in enumerate(zip(starts, ends)):
            by_end[end].append(i)
            by_start[start].append(i)
        whole = np.logaddexp.reduce(scores, axis=1)
        forward, backward = np.zeros(length + 1), np.zeros(length + 1)
        for at in range(1, length + 1):
            i = by_end[at]
            forward[at] = np.logaddexp.reduce([forward[at - 1], *(forward[starts[i]] + whole[i])])
        for at in range(length - 1, -1, -1):
            i = by_start[at]
            backward[at] = np.logaddexp.reduce([backward[at + 1], *(backward[ends[i]] + whole[i])])
        return np.exp((forward[starts] + backward[ends] - forward[length])[:, None] + scores)

    def fit(self, examples: Sequence[tuple[int, Sequence[Segment], set[tuple[int, int, str]]]],
            passes: int = 5, rate: float = 0.5, decay: float = 1e-3) -> None:
        """Raise the likelihood of the examples (length, segments, true entities) by gradient steps."""
        number = {kind: i for i, kind in enumerate(self.types)}
        for step in range(passes):
            for length, segments, truth in examples:
                if not segments:
                    continue
                scores = np.stack([self.score(features) for _, _, features in segments])
                starts, ends = np.array([s[0] for s in segments]), np.array([s[1] for s in segments])
                slope = -self.marginals(length, scores, starts, ends)
                places = {(s[0], s[1]): i for i, s in enumerate(segments)}
                for start, end, kind in truth:
                    if (start, end) in places:
                        slope[places[start, end], number[kind]] += 1
                for i in np.flatnonzero(np.abs(slope).max(axis=1) > 1e-3):
                    for name in segments[i][2]:
                        old = self.weights.get(name, 0.0)
                        self.weights[name] = old * (1 - decay) + slope[i] * rate / (1 + step)
