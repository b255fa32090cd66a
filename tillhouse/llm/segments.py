"""Find all maximal scoring segments of a sequence and estimate their statistical significance."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, sum) of the top-scoring segment and, recursively, those on either side, in text order.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999). Each candidate's `lower` points to the nearest earlier
    candidate that starts at a lower prefix sum, so no candidate is scanned twice.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    starts = np.flatnonzero(scores > 0)
    stack: list[_Candidate] = []
    for start, sum_before, sum_after in zip(
        starts.tolist(), prefix_sums[starts].tolist(), prefix_sums[starts + 1].tolist()
    ):
        end, lower_idx = start + 1, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].total_before >= sum_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].total_after >= sum_after:
                break
            predecessor = stack[lower_idx]
            del stack[lower_idx:]
            start = predecessor.start
            sum_before = predecessor.total_before
            lower_idx = predecessor.lower
        stack.append(_Candidate(start, end, sum_before, sum_after, lower_idx))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ChanceSegments:
    """Null model for segment scores, using the extreme-value distribution of Karlin and Altschul (1990).

    In n non-toxic words, segments scoring at least s occur at the rate `per_word * n * exp(-decay * s)`, so the
    maximum score follows a Gumbel distribution whose location shifts with the logarithm of the length.
    """

    per_word: float
    decay: float

    @classmethod
    def fitted(
        cls, num_words: int, num_segments: int, total_score: float
    ) -> "ChanceSegments":
        """Fit to segments of non-toxic texts. A pseudocount of one smooths towards the theoretical decay of 1."""
        return cls(
            (num_segments + 1) / (num_words + 1), (num_segments + 1) / (total_score + 1)
        )

    def surprise(self, score: float, num_words: int) -> float:
        """Return the negative log of the expected number of segments scoring at least `score` (the E-value)."""
        return self.decay * score - math.log(self.per_word * num_words)

    def p_value(self, score: float, num_words: int) -> float:
        return -math.expm1(-math.exp(-self.surprise(score, num_words)))
