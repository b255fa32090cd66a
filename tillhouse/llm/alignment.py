"""Word-level alignment along a chain of matches: fill gaps using edit distance, then extend both ends."""

from collections.abc import Iterator, Sequence
from itertools import islice
from operator import ne
from typing import NamedTuple

from tillhouse.llm.chaining import Match

# A gap that needs more edits than this is treated as unrelated text and ends the passage.
MAX_GAP_EDITS = 24
# Extension must gain more than WORDS_PER_EDIT words per edit, and stops after MAX_EDITS_WITHOUT_GAIN edits with no gain.
WORDS_PER_EDIT = 3
MAX_EDITS_WITHOUT_GAIN = 6


class Alignment(NamedTuple):
    """Two aligned word spans and the number of insertions, deletions and substitutions between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


def align(
    chain: list[Match], text: Sequence, source: Sequence, min_identity: float
) -> Iterator[Alignment]:
    """Yield alignments whose identity is at least `min_identity`, in chain order."""
    anchors = (_align_match(match, text, source) for match in chain)
    covered_end = 0
    for core in _merge_across_gaps(
        (anchor for anchor in anchors if anchor.identity >= min_identity),
        text,
        source,
        min_identity,
    ):
        if core.end > covered_end:
            extended = _extend_alignment(core, text, source, MAX_EDITS_WITHOUT_GAIN)
            passage = (
                extended
                if extended.identity >= min_identity
                else _extend_alignment(core, text, source, 0)
            )
            covered_end = passage.end
            yield passage


def _align_match(match: Match, text: Sequence, source: Sequence) -> Alignment:
    start, source_start, length = match
    edits = sum(
        map(
            ne,
            text[start : start + length],
            source[source_start : source_start + length],
        )
    )
    return Alignment(start, start + length, source_start, source_start + length, edits)


def _merge_across_gaps(
    anchors: Iterator[Alignment], text: Sequence, source: Sequence, min_identity: float
) -> Iterator[Alignment]:
    current = next(anchors, None)
    for anchor in anchors:
        gap_edits = edit_distance(
            text[current.end : anchor.start],
            source[current.source_end : anchor.source_start],
        )
        merged = current._replace(
            end=anchor.end,
            source_end=anchor.source_end,
            edits=current.edits + gap_edits + anchor.edits,
        )
        if gap_edits <= MAX_GAP_EDITS and merged.identity >= min_identity:
            current = merged
        else:
            yield current
            current = anchor
    if current:
        yield current


def _extend_alignment(
    core: Alignment, text: Sequence, source: Sequence, max_edits_without_gain: int
) -> Alignment:
    left = _align_prefixes(
        text[: core.start][::-1],
        source[: core.source_start][::-1],
        max_edits_without_gain,
    )
    right = _align_prefixes(
        text[core.end :], source[core.source_end :], max_edits_without_gain
    )
    return Alignment(
        core.start - left.end,
        core.end + right.end,
        core.source_start - left.source_end,
        core.source_end + right.source_end,
        core.edits + left.edits + right.edits,
    )


def edit_distance(text: Sequence, source: Sequence, limit: int = MAX_GAP_EDITS) -> int:
    """Return the Levenshtein distance, or `limit + 1` if it exceeds `limit`."""
    target_diagonal = len(source) - len(text)
    if abs(target_diagonal) <= limit:
        for edits, wavefront in enumerate(islice(_wavefronts(text, source), limit + 1)):
            if wavefront.get(target_diagonal) == len(text):
                return edits
    return limit + 1


def _align_prefixes(
    text: Sequence, source: Sequence, max_edits_without_gain: int
) -> Alignment:
    """Return the best prefix alignment, scored as aligned words minus `WORDS_PER_EDIT` per edit."""
    best, best_gain = Alignment(0, 0, 0, 0, 0), 0
    for edits, wavefront in enumerate(_wavefronts(text, source)):
        for diagonal, offset in wavefront.items():
            gain = offset + min(diagonal, 0) - WORDS_PER_EDIT * edits
            if gain > best_gain:
                best = Alignment(0, offset, 0, offset + diagonal, edits)
                best_gain = gain
        if edits >= best.edits + max_edits_without_gain:
            return best


def _wavefronts(text: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest text offset per diagonal (source minus text offset) for 0, 1, 2, ... edits (Ukkonen)."""
    text_length = len(text)
    source_length = len(source)
    wavefront = {0: -1}
    low = high = 0
    while True:
        get_previous, wavefront = wavefront.get, {}
        for diagonal in range(low, high + 1):
            limit = min(text_length, source_length - diagonal)
            offset = min(
                max(
                    get_previous(diagonal, -2) + 1,
                    get_previous(diagonal + 1, -2) + 1,
                    get_previous(diagonal - 1, -2),
                ),
                limit,
            )
            while offset < limit and text[offset] == source[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        low = max(low - 1, -text_length)
        high = min(high + 1, source_length)
