"""Choose how many documents of each length to select to meet a word budget."""

import numpy as np

# Approximate number of words in a budget that are allocated by dynamic programming.
EXACT_WORDS = 1 << 16


def fit_budget(
    lengths: np.ndarray,
    available: np.ndarray,
    budget: int,
    rng: np.random.Generator,
    exact_words: int = EXACT_WORDS,
) -> np.ndarray:
    """Return the number of documents to select for each length.

    All but the last `exact_words` words are allocated proportionally, which preserves the length distribution.
    A bounded knapsack then gets as close to the remaining budget as the remaining documents allow.
    """
    order = rng.permutation(np.flatnonzero(lengths > 0))
    selected = np.zeros_like(available)
    if budget > exact_words:
        selected[order] = _allocate_proportionally(
            lengths[order], available[order], budget - exact_words
        )
    selected[order] += closest_subset(
        lengths[order], (available - selected)[order], budget - int(lengths @ selected)
    )
    return selected


def _allocate_proportionally(
    lengths: np.ndarray, available: np.ndarray, budget: int
) -> list[int]:
    """Allocate counts proportionally without exceeding the budget, carrying rounding remainders to the next length."""
    total_words = int(lengths @ available)
    cumulative_words = 0
    allocated_words = 0
    selected = []
    for length, num_docs in zip(lengths.tolist(), available.tolist()):
        cumulative_words += length * num_docs
        selected.append(
            min(
                num_docs,
                (cumulative_words * budget // total_words - allocated_words) // length,
            )
        )
        allocated_words += selected[-1] * length
    return selected


def closest_subset(
    lengths: np.ndarray, available: np.ndarray, budget: int
) -> np.ndarray:
    """Return counts whose total length is closest to the budget (the smaller on ties). Lengths must be positive."""
    # Binary splitting reduces this to a 0/1 knapsack: bundles of 1, 2, 4, ... documents can form any count.
    bundles = []
    for length_idx, num_docs in enumerate(
        np.minimum(available, 2 * budget // lengths).tolist()
    ):
        bundles += [
            (length_idx, min(1 << bit, num_docs - (1 << bit) + 1))
            for bit in range(num_docs.bit_length())
        ]

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_idx, (length_idx, num_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_words = lengths[length_idx] * num_docs
        new_totals = (
            np.flatnonzero(reachable[:-bundle_words] & ~reachable[bundle_words:])
            + bundle_words
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros_like(available)
    while total:
        length_idx, num_docs = bundles[last_bundle[total]]
        selected[length_idx] += num_docs
        total -= lengths[length_idx] * num_docs
    return selected
