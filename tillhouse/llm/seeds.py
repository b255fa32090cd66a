"""Minimizer seeds for detecting shared text: the word k-mers with the smallest hash in a sliding window."""

import numpy as np

from tillhouse.llm.arrays import sequence_indices
from tillhouse.llm.words import shingle_hashes

_INT64_MIN = np.iinfo(np.int64).min


def minimizers(
    words: np.ndarray, bounds: np.ndarray, seed_words: int, run_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return seed positions and hashes. Texts that share a run of `run_words` always share a seed within that run."""
    if len(words) < run_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = shingle_hashes(words, seed_words)
    window = run_words - seed_words + 1
    minima = _sliding_extreme(np.minimum, hashes, window)
    text_idx = sequence_indices(bounds)
    minima = np.where(
        text_idx[: len(minima)] == text_idx[run_words - 1 :], minima, _INT64_MIN
    )
    # A window's minimum never exceeds the hash of a k-mer it contains, and equals it only for the window's minimizer.
    max_of_minima = _sliding_extreme(
        np.maximum, np.pad(minima, window - 1, constant_values=_INT64_MIN), window
    )
    positions = np.flatnonzero(hashes == max_of_minima)
    return positions, hashes[positions]


def minimizers_per_window(
    words: np.ndarray, seed_words: int, run_words: int
) -> np.ndarray:
    """Return the seed that `minimizers` selects for each run of `run_words` in one text, indexed by start position."""
    return _sliding_extreme(
        np.minimum, shingle_hashes(words, seed_words), run_words - seed_words + 1
    )


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum by repeatedly doubling the window width."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = ufunc(values[:-step], values[step:])
        width += step
    return values
