"""Find high-scoring segments in a score sequence and estimate their statistical significance."""

from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order, in linear time (Ruzzo and Tompa, 1999)."""
    prefix_sums = np.append(0.0, np.cumsum(scores, dtype=float))
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry is (start, end, prefix sum at start, prefix sum at end, predecessor), where
    # predecessor is the index of the last entry with a lower prefix sum at its start.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, predecessor = start + 1, len(stack) - 1
        while True:
            while predecessor >= 0 and stack[predecessor][2] >= start_sum:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= end_sum:
                break
            start, _, start_sum, _, next_predecessor = stack[predecessor]
            del stack[predecessor:]
            predecessor = next_predecessor
        stack.append((start, end, start_sum, end_sum, predecessor))
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Null model for segment scores (Karlin and Altschul, 1990).

    In n tokens, the expected number of segments scoring at least s by chance is
    n * exp(`log_density` - `decay` * s), so the maximum score follows a Gumbel distribution.
    """

    decay: float = 1.0
    log_density: float = 0.0

    @classmethod
    def fit(
        cls, background_scores: np.ndarray, num_tokens: int, tail: int
    ) -> "ExtremeValues":
        """Fit the model to the `tail` highest segment scores in `num_tokens` background tokens.

        With few segments, one pseudo-observation keeps the decay near 1, its value for true
        log-odds scores.
        """
        threshold, *top_scores = np.sort(np.append(background_scores, 0.0))[-tail - 1 :]
        count = len(top_scores) + 1
        decay = count / (1 + sum(score - threshold for score in top_scores))
        return cls(
            float(decay), float(np.log(count / (num_tokens + 1)) + decay * threshold)
        )

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the negative log E-value of `score` for a text of `num_tokens` tokens."""
        return self.decay * score - self.log_density - log(num_tokens)
