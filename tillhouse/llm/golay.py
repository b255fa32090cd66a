"""Generate join keys such that any two 64-bit fingerprints within Hamming distance 3 share at least one.

The binary Golay code is perfect: each 23-bit word is within distance 3 of exactly one of its 4,096 codewords.
Decoding a word and its one-bit neighbors gives at most six codeword indices. Two words that differ in up to two bits
share a neighbor, and therefore an index.

Each fingerprint is split into three segments. With three differing bits, there are two cases:

* One segment is identical and the next (wrapping around) differs in at most two bits. The keys for this case combine
  a segment's value with each index of the next segment.
* Each segment differs in one bit. Its two values have opposite parity, and the even value's own index is among the odd
  value's indices. The keys combine the indices of all segments, with even-parity segments contributing only their own
  index. They also encode which parities match, since that is invariant when all parities flip.

This produces about 47 keys of at least 33 bits. About one in seven million unrelated pairs shares a key.
"""

from itertools import combinations

import numpy as np

from tillhouse.llm.arrays import lengths_to_bounds, concat_ranges

MAX_DISTANCE = 3
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# Bit offset and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (GENERATOR << shift)
    return words


def _errors_by_syndrome() -> np.ndarray:
    patterns = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    return errors[np.argsort(_syndromes(errors))]


_ERRORS = _errors_by_syndrome()


def nearby_indices(words: np.ndarray, width: int = WORD_BITS) -> np.ndarray:
    """Return one row per word: its codeword index, followed by those of its `width` one-bit neighbors."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))])
    errors = _ERRORS[_syndromes(words)[:, None] ^ _syndromes(flip_masks)]
    return (words[:, None] ^ flip_masks ^ errors) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all join keys and their source fingerprints."""
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    indices = [
        nearby_indices(segment, width)
        for segment, (_, width) in zip(segments, SEGMENTS)
    ]
    row_ids = np.arange(len(fingerprints))
    key_tables = [
        _extend_keys(segment, row_ids, indices[(i + 1) % 3])
        for i, segment in enumerate(segments)
    ]

    parities = [np.bitwise_count(segment).astype(np.int64) % 2 for segment in segments]
    parity_table = (parities[0] ^ parities[1]) * 2 + (
        parities[0] ^ parities[2]
    ), row_ids
    for is_odd, segment_indices in zip(parities, indices):
        parity_table = _extend_keys(
            *parity_table,
            np.where(is_odd[:, None], segment_indices, segment_indices[:, :1])
        )
    key_tables.append(parity_table)
    keys = np.concatenate(
        [
            keys * len(key_tables) + table_idx
            for table_idx, (keys, _) in enumerate(key_tables)
        ]
    )
    return keys, fingerprints[np.concatenate([row_ids for _, row_ids in key_tables])]


def _extend_keys(
    keys: np.ndarray, row_ids: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each key once per distinct codeword index in its row, appending that index as the low bits."""
    indices = np.sort(indices, axis=1)
    is_distinct = np.diff(indices, axis=1, prepend=-1) != 0
    counts = is_distinct.sum(axis=1)
    suffixes = indices[is_distinct][
        concat_ranges(lengths_to_bounds(counts)[row_ids], counts[row_ids])
    ]
    return np.repeat(keys, counts[row_ids]) << INDEX_BITS | suffixes, np.repeat(
        row_ids, counts[row_ids]
    )
