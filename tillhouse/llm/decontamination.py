"""Detect and remove benchmark contamination by looking up document n-grams in a broadcast hash index."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_bounds, sequence_indices, concat_ranges
from tillhouse.llm.columns import unique_column_names, with_struct_fields, with_text
from tillhouse.llm.tasks import broadcast, map_texts, encode_utf8
from tillhouse.llm.words import PUNCTUATION_TOKENIZER, SPANS_SCHEMA, merge_spans
from tillhouse.sources.scratch import materialize

WINDOW_WORDS = 10
# An index uses about ten times as much memory as the items it covers.
MAX_BLOCK_BYTES = 16 << 20
_FINDINGS_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, items: array<string>>"
)


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        return 0


class _WindowSet:
    """Hash index of the distinct n-grams in a block of benchmark items. Matches are verified exactly by token id."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        word_to_id = defaultdict(count(1).__next__)
        token_ids, bounds = PUNCTUATION_TOKENIZER.encode(
            [text for _, text in items], word_to_id.__getitem__
        )
        self._item_ids = [item_id for item_id, _ in items]
        self._vocabulary = _Vocabulary(word_to_id)
        self._words = np.pad(token_ids, (0, window_words)).astype(np.int32)

        item_lengths = np.diff(bounds)
        windows_per_item = np.where(
            item_lengths > 0, np.maximum(item_lengths - window_words + 1, 1), 0
        )
        starts = concat_ranges(bounds[:-1], windows_per_item)
        item_indices = sequence_indices(lengths_to_bounds(windows_per_item))
        lengths = np.minimum(item_lengths, window_words)[item_indices]
        hashes, first_idx, window_ids = self._hash_without_collisions(
            starts, lengths, window_words
        )
        self._hashes = pd.Index(hashes)
        self._starts = starts[first_idx].astype(np.int32)
        self._lengths = lengths[first_idx].astype(np.int32)
        self._lengths_in_use = set(np.unique(lengths).tolist())
        self._items = item_indices[np.argsort(window_ids)].astype(np.int32)
        self._item_bounds = lengths_to_bounds(np.bincount(window_ids))

    def _hash_without_collisions(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Try random hash functions until one has no collisions, and return the `np.unique` result for its hashes."""
        columns = [
            np.where(offset < lengths, self._words[starts + offset], 0)
            for offset in range(width)
        ]
        rng = np.random.default_rng(0)
        while True:
            self._factors = rng.integers(1 << 63, size=width) | 1
            hashes = sum(
                column * factor for column, factor in zip(columns, self._factors)
            )
            hashes, first_idx, window_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            if all(
                np.array_equal(column, column[first_idx][window_ids])
                for column in columns
            ):
                return hashes, first_idx, window_ids

    def scan(
        self, texts: list[bytes], previous_findings: list[dict | None]
    ) -> list[tuple]:
        """Return the findings for each text, merged with those from previous benchmark blocks."""
        token_ids, bounds = PUNCTUATION_TOKENIZER.encode(
            texts, self._vocabulary.__getitem__
        )
        positions, window_ids = self._occurrences(token_ids, bounds)
        match_bounds = np.searchsorted(positions, bounds).tolist()
        findings = []
        for text_idx, previous in enumerate(previous_findings):
            spans = (
                [(span["start"], span["end"]) for span in previous["spans"]]
                if previous
                else []
            )
            item_ids = set(previous["items"] if previous else ())
            if match_bounds[text_idx] < match_bounds[text_idx + 1]:
                match_slice = slice(match_bounds[text_idx], match_bounds[text_idx + 1])
                starts = positions[match_slice] - bounds[text_idx]
                spans += zip(
                    starts.tolist(),
                    (starts + self._lengths[window_ids[match_slice]]).tolist(),
                )
                item_ids |= self._items_with(np.unique(window_ids[match_slice]))
            findings.append(
                (
                    bounds[text_idx + 1] - bounds[text_idx],
                    merge_spans(spans),
                    sorted(item_ids),
                )
            )
        return findings

    def _occurrences(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the start positions and window ids of all matches, sorted by position."""
        hashes = np.zeros(len(token_ids), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        for length, factor in enumerate(self._factors[: len(token_ids)], start=1):
            hashes = (
                hashes[: len(token_ids) - length + 1] + token_ids[length - 1 :] * factor
            )
            if length not in self._lengths_in_use:
                continue
            hash_indices = self._hashes.get_indexer(hashes)
            positions = np.flatnonzero(hash_indices >= 0)
            window_ids = hash_indices[positions]
            text_ends = bounds[np.searchsorted(bounds, positions, side="right")]
            is_match = (self._lengths[window_ids] == length) & (
                positions + length <= text_ends
            )
            for offset in range(length):
                is_match &= (
                    token_ids[positions + offset]
                    == self._words[self._starts[window_ids] + offset]
                )
            matches.append(np.stack([positions[is_match], window_ids[is_match]]))
        occurrences = np.concatenate(matches, axis=1)
        return occurrences[:, np.argsort(occurrences[0])]

    def _items_with(self, window_ids: np.ndarray) -> set[str]:
        starts = self._item_bounds[window_ids]
        item_indices = np.unique(
            self._items[
                concat_ranges(starts, self._item_bounds[window_ids + 1] - starts)
            ]
        )
        return {self._item_ids[item_idx] for item_idx in item_indices} - {None}


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `spans` (word ranges that match a benchmark window) and `items` (sorted ids of matched items).

    `benchmark_df` must have `item_id` and `text` columns. Words are runs of letters, digits and non-ASCII characters.
    A window is an n-gram of `window_words` words, or the whole item if it is shorter. The corpus is never shuffled.
    Each broadcast covers at most `max_block_bytes` of items (or a single oversized item); a larger benchmark requires
    one scan per block.

    Null and empty texts have no words in either input. An item with a null id contributes to `spans` but not `items`,
    and duplicate items count once. Each row is checked independently, regardless of its id or length. An empty
    benchmark matches nothing, and an empty corpus returns no rows. The three output columns overwrite input columns
    with the same names.
    """
    scanned_df, findings_col = _scan(
        docs_df, benchmark_df, window_words, max_block_bytes
    )
    return with_struct_fields(
        scanned_df, F.col(findings_col), "n_words", "spans", "items"
    ).drop(findings_col)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Drop contaminated documents, or replace contaminated spans with an ellipsis (see `find_contamination`).

    The input columns are preserved. Clean rows are returned unchanged, including null texts and duplicate rows.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}; choose 'documents' or 'spans'")
    scanned_df, findings_col = _scan(
        docs_df, benchmark_df, window_words, max_block_bytes
    )
    spans = F.col(findings_col)["spans"]
    if remove == "documents":
        return scanned_df.where(F.size(spans) == 0).drop(findings_col)
    return with_text(scanned_df, PUNCTUATION_TOKENIZER.cut(F.col("text"), spans)).drop(
        findings_col
    )


def _scan(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, max_block_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with a findings column added, and the name of that column."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    [findings_col] = unique_column_names(docs_df, "findings")

    def scan_block(items: list[tuple[str | None, bytes]]) -> Column:
        index_bc = broadcast(docs_df.sparkSession, _WindowSet(items, window_words))
        return map_texts(
            lambda *args: index_bc.value.scan(*args),
            _FINDINGS_SCHEMA,
            "text",
            F.col(findings_col),
        )

    scanned_df = docs_df.withColumn(findings_col, F.lit(None).cast(_FINDINGS_SCHEMA))
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, max_block_bytes)
    ):
        # Materialize between blocks so that no task needs more than one broadcast index.
        scanned_df = (materialize(scanned_df) if block_idx else scanned_df).withColumn(
            findings_col, scan_block(items)
        )
    return scanned_df, findings_col


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in blocks, fetching one partition at a time. Always yields at least one block."""
    block, block_bytes = [], 0
    for item_id, text in benchmark_df.select(
        F.col("item_id").cast("string"), encode_utf8()
    ).toLocalIterator():
        item_bytes = len(text) + len(item_id or "") + 1
        if block and block_bytes + item_bytes > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append((item_id, bytes(text)))
        block_bytes += item_bytes
    yield block
