"""Collinear chaining of matches between two texts, with gap costs, in O(n log n) using a Fenwick tree."""

import math
from typing import NamedTuple

# Penalty per word between consecutive matches, in either text. Two isolated five-word seeds chain across 40 words.
GAP_COST = 1 / 16


class Match(NamedTuple):
    """A match of length `words`, beginning at `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    words: int


class _PrefixMaximum:
    """A Fenwick tree for prefix maximum queries over (value, match index) pairs. Entries can only increase."""

    def __init__(self, size: int):
        self._size, self._cells = size, {}

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        position += 1
        while position <= self._size:
            self._cells[position] = max(self._cells.get(position, entry), entry)
            position += position & -position

    def up_to(self, position: int) -> tuple[float, int]:
        best, position = (-math.inf, -1), position + 1
        while position:
            best = max(best, self._cells.get(position, best))
            position -= position & -position
        return best


def score_chains(
    matches: list[Match], gap_cost: float = GAP_COST
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor (-1 if none).

    A chain advances in both texts, and its score is the matched word count minus the gap costs. Each gap cost
    decomposes into one term per adjacent match, so a sweep over the text finds the best predecessor as a prefix
    maximum over the source end positions of earlier matches.
    """
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    prefix_max = _PrefixMaximum(
        max(match.source_start + match.words for match in matches) + 1
    )
    start_events = [(match.start, True, index) for index, match in enumerate(matches)]
    end_events = [
        (match.start + match.words, False, index) for index, match in enumerate(matches)
    ]
    for position, is_start, index in sorted(start_events + end_events):
        _, source_start, length = matches[index]
        if is_start:
            value, predecessor = prefix_max.up_to(source_start)
            prefix_score = value - gap_cost * (position + source_start)
            scores[index], predecessors[index] = (
                (length + prefix_score, predecessor)
                if prefix_score > 0
                else (length, -1)
            )
        else:
            source_end = source_start + length
            prefix_max.offer(
                source_end, (scores[index] + gap_cost * (position + source_end), index)
            )
    return scores, predecessors


def build_chains(matches: list[Match]) -> list[list[Match]]:
    """Partition all matches into chains, highest score first, so that reordered passages are each detected."""
    if len(matches) == 1:
        return [matches]
    scores, predecessors = score_chains(matches)
    visited, chains = {-1}, []
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains
