"""Word tokenization for UTF-8 text. Only A-Z is lowercased, so results are independent of locale and Unicode version."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import lengths_to_bounds
from tillhouse.llm.tasks import CHUNK_BYTES, map_texts

# Spans of zero-based word offsets; `end` is exclusive.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
# Placeholder for removed words. It is a token itself, so the words on either side never form a new phrase.
ELLIPSIS = "…"
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class Tokenizer:
    """Splits text on a regex character class of ASCII separators, which must include whitespace and exclude letters."""

    def __init__(self, separators: bytes):
        self._word = re.compile(b"[^%s]+" % separators)
        self._normal = re.sub(b"[%s]" % separators, b" ", bytes(range(256)).lower())

    def _pieces(self, text: bytes) -> Iterator[list[bytes]]:
        """Tokenize in chunks to avoid holding all words of a long text in memory as Python objects."""
        text, start = text.translate(self._normal), 0
        while (stop := text.find(b" ", start + CHUNK_BYTES)) >= 0:
            yield text[start:stop].split()
            start = stop
        yield text[start:].split()

    def words(self, text: bytes) -> Iterator[bytes]:
        return chain.from_iterable(self._pieces(text))

    def count(self, text: bytes) -> int:
        return sum(map(len, self._pieces(text)))

    def encode(
        self, texts: list[bytes], word_to_id: Callable[[bytes], int] = xxh3_64_intdigest
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit token ids (hashes by default) for all texts, and the offsets of each text."""
        ids_per_text = [
            np.fromiter(map(word_to_id, self.words(text)), np.uint64) for text in texts
        ]
        token_ids = np.concatenate([np.empty(0, np.uint64), *ids_per_text]).view(
            np.int64
        )
        return token_ids, lengths_to_bounds([len(ids) for ids in ids_per_text])

    def cut(self, text: Column, spans: Column) -> Column:
        """Replace each word span in the text with `ELLIPSIS`. Spans may overlap and need not be sorted."""

        def redact_texts(
            texts: list[bytes], spans_per_text: list[list[dict] | None]
        ) -> list[str]:
            merged = (
                merge_spans((span["start"], span["end"]) for span in text_spans or ())
                for text_spans in spans_per_text
            )
            return [
                self._cut(text, text_spans).decode(errors="replace")
                for text, text_spans in zip(texts, merged)
            ]

        has_spans = spans.isNotNull() & (F.size(spans) > 0)
        return F.when(
            has_spans, map_texts(redact_texts, "string", F.when(has_spans, text), spans)
        ).otherwise(text)

    def _cut(self, text: bytes, spans: list[tuple[int, int]]) -> bytes:
        matches = self._word.finditer(text)
        fragments = []
        next_word = 0
        next_byte = 0
        for start, end in spans:
            first_match = last_match = next(islice(matches, start - next_word, None))
            if end - start > 1:
                last_match = next(islice(matches, end - start - 2, None))
            fragments.append(text[next_byte : first_match.start()])
            next_word, next_byte = end, last_match.end()
        return ELLIPSIS.encode().join([*fragments, text[next_byte:]])


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each shingle of `width` words, indexed by start position."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.int64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


WHITESPACE_TOKENIZER = Tokenizer(rb"\x20\x09-\x0D")
# Splits on every non-alphanumeric ASCII character.
PUNCTUATION_TOKENIZER = Tokenizer(rb"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F")
