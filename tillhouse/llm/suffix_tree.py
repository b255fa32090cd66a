"""A probabilistic suffix tree over words (Ron, Singer and Tishby, 1996), stored as one table per n-gram length.

Each n-gram is both a context and a continuation of its (n-1)-word prefix. Its key is a hash of its prefix and suffix
keys. This module implements the top levels of the tree, which every task holds in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

from tillhouse.llm.words import WHITESPACE_TOKENIZER

# End-of-text sentinel: the hash of the empty word, which no text can contain. Also the context of the first word.
END_TOKEN = np.uint64(xxh3_64_intdigest(b"")).view(np.int64).item()
# Smoothing subtracts DISCOUNT from each count and adds PRIOR_TOKENS pseudo-counts from the lower-order distribution.
DISCOUNT = 0.75
PRIOR_TOKENS = 4.0
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and text offsets. Each text is wrapped in `END_TOKEN`s; the leading one is context only."""
    word_hashes, bounds = WHITESPACE_TOKENIZER.encode(texts)
    return np.insert(
        word_hashes, np.repeat(bounds, 2)[1:-1], END_TOKEN
    ), bounds + 2 * np.arange(len(bounds))


def extend_ngram_keys(prefix_keys: np.ndarray, suffix_keys: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of their (n-1)-word prefixes and suffixes."""

    def mix_hash(keys: np.ndarray) -> np.ndarray:
        product = keys.view(np.uint64) * _HASH_MULTIPLIER
        return (product ^ product >> 32).view(np.int64)

    return mix_hash(mix_hash(prefix_keys) + suffix_keys)


def iter_ngram_keys(
    tokens: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield the key of the n-gram ending at each token and whether it lies within a single text."""
    keys = tokens
    position_in_text = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    for context_length in count():
        yield keys, position_in_text >= context_length
        keys = extend_ngram_keys(np.roll(keys, 1), keys)


@dataclass(frozen=True)
class NgramLevel:
    """The frequent n-grams of one length.

    `probability` is the conditional probability of the last word given its context. `retained` and `escape` are indexed
    by context, i.e. by row of the previous level. `escape` is the backoff weight: a word with no entry for a context
    gets `escape` times its probability given the context's suffix.
    """

    keys: pd.Index
    counts: np.ndarray
    probability: np.ndarray
    retained: np.ndarray
    escape: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    levels: tuple[NgramLevel, ...]

    @classmethod
    def root(
        cls, word_hashes: np.ndarray, counts: np.ndarray, probability: np.ndarray
    ) -> "SuffixTree":
        return cls(
            (
                NgramLevel(
                    pd.Index(word_hashes),
                    counts,
                    probability,
                    np.ones(1, bool),
                    np.ones(1),
                ),
            )
        )

    def grown(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        probability: np.ndarray,
        contexts: np.ndarray,
        escapes: np.ndarray,
    ) -> "SuffixTree":
        """Return a tree with one more n-gram level. `contexts` holds the retained keys of the current deepest level."""
        prev_keys = self.levels[-1].keys
        escape = np.ones(len(prev_keys))
        escape[prev_keys.get_indexer(contexts)] = escapes
        return SuffixTree(
            (
                *self.levels,
                NgramLevel(
                    pd.Index(keys),
                    counts,
                    probability,
                    prev_keys.isin(contexts),
                    escape,
                ),
            )
        )

    def walk(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level, yield the output of `iter_ngram_keys` plus each n-gram's row index, or -1 if not found."""
        has_prefix_and_suffix = True
        for level, (keys, is_within_text) in zip(
            self.levels, iter_ngram_keys(tokens, bounds)
        ):
            positions = np.flatnonzero(is_within_text & has_prefix_and_suffix)
            rows = np.full(len(tokens), -1)
            rows[positions] = level.keys.get_indexer(keys[positions])
            has_prefix_and_suffix = (rows >= 0) & (np.roll(rows, 1) >= 0)
            yield keys, is_within_text, rows

    def lift(
        self, rows_by_level: Sequence[np.ndarray], bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's lift (the ratio of its conditional to its unigram probability) and context length.

        Each token uses the longest retained context preceding it. `rows_by_level` holds the row indices from `walk`.
        """
        unigram_rows = prev_rows = rows_by_level[0]
        lift = np.ones(len(unigram_rows))
        depth = np.zeros(len(unigram_rows), np.int64)
        for context_length, (level, rows) in enumerate(
            zip(self.levels[1:], rows_by_level[1:]), start=1
        ):
            context_rows = np.roll(prev_rows, 1)
            context_rows[bounds[:-1]] = -1
            positions = np.flatnonzero(context_rows >= 0)
            positions = positions[level.retained[context_rows[positions]]]
            matched = positions[rows[positions] >= 0]
            depth[positions] = context_length
            lift[positions] *= level.escape[context_rows[positions]]
            lift[matched] = (
                level.probability[rows[matched]]
                / self.levels[0].probability[unigram_rows[matched]]
            )
            prev_rows = rows
        return lift, depth
