"""Test seeding, chaining and alignment against reference implementations, and passage detection end to end."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    tokenize,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.alignment import edit_distance
from tillhouse.llm.arrays import lengths_to_bounds
from tillhouse.llm.chaining import GAP_COST, Match, score_chains, build_chains
from tillhouse.llm.passages import find_repeated_passages, remove_repeated_passages
from tillhouse.llm.queries import read_table, repeated_passages
from tillhouse.llm.seeds import minimizers, minimizers_per_window

POSITION_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
)


def levenshtein(text: list, source: list) -> int:
    row = list(range(len(source) + 1))
    for i, word in enumerate(text, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (word != source_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, edit_rate: float) -> str:
    """Apply a deletion, substitution or insertion at each word with probability `edit_rate`."""
    edited_words = (
        rng.choice(["", "new", f"{word} new"]) if rng.random() < edit_rate else word
        for word in text.split()
    )
    return " ".join(edited_words)


def test_minimizers_are_the_smallest_seeds_in_each_window():
    words = np.random.default_rng(0).integers(1 << 62, size=300)
    bounds = lengths_to_bounds([0, 11, 12, 177, 100])
    seed_hashes = dict(zip(*minimizers(words, bounds, 5, 5)))
    window_starts = (
        start
        for low, high in zip(bounds, bounds[1:])
        for start in range(low, high - 11)
    )
    assert set(minimizers(words, bounds, 5, 12)[0]) == {
        min(range(start, start + 8), key=seed_hashes.get) for start in window_starts
    }


def test_every_window_has_a_minimizer():
    words = np.random.default_rng(1).integers(1 << 62, size=300)
    window_minimizers = minimizers_per_window(words, 20, 50)
    assert len(window_minimizers) == 251 and set(window_minimizers) == set(
        minimizers(words, lengths_to_bounds([300]), 20, 50)[1]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    some.lists(
        some.builds(
            Match, some.integers(0, 150), some.integers(0, 150), some.integers(1, 12)
        ),
        min_size=1,
    )
)
def test_fenwick_chain_scores_match_quadratic_recurrence(matches):
    matches, best_scores = sorted(matches), []
    for match in matches:
        gaps = [
            (match.start - x - words, match.source_start - y - words)
            for x, y, words in matches
        ]
        predecessor_scores = [
            score - GAP_COST * sum(gap)
            for score, gap in zip(best_scores, gaps)
            if min(gap) >= 0
        ]
        best_scores.append(match.words + max([0, *predecessor_scores]))
    assert score_chains(matches)[0] == best_scores
    assert (
        sorted(match for chain in build_chains(matches) for match in chain) == matches
    )


@settings(max_examples=300, deadline=None, database=None)
@given(some.text("abc", max_size=14), some.text("abc", max_size=14))
def test_edit_distance(text, source):
    assert edit_distance(text, source, limit=8) == min(levenshtein(text, source), 9)


def test_verbatim_passages_have_exact_word_offsets(spark):
    rng = random.Random(1)
    first = prose(rng, 50)
    second = prose(rng, 400)
    too_short = prose(rng, 49)
    texts = [
        f"a {first} b {second} c {too_short} d",
        f"e f {second.replace('a', 'A')} g {first} h {too_short} i {first}",
        *(f"own{i} {first}" for i in range(100)),
    ]
    docs = make_documents_df(spark, enumerate(texts))
    expected = [
        (1, 2, 402, 0, 52, 452),
        (1, 403, 453, 0, 1, 51),
        (1, 504, 554, 0, 1, 51),
    ]
    assert collect_sorted_rows(
        find_repeated_passages(docs), *POSITION_COLUMNS
    ) == expected + [(n, 1, 51, 0, 1, 51) for n in range(2, 102)]
    expected_texts = [texts[0], f"e f … g … h {too_short} i …", "own0 …"]
    cleaned_rows = collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "text", "n_chars"
    )
    assert cleaned_rows[:3] == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)
    ]


def test_finds_source_when_its_short_phrases_all_appear_in_earlier_documents(spark):
    words = prose(random.Random(2), 60).split()
    texts = [" ".join(words[start : start + 16]) for start in range(45)] + [
        " ".join(words)
    ] * 2
    assert collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, enumerate(texts))),
        *POSITION_COLUMNS,
    ) == [(46, 0, 60, 45, 0, 60)]


def test_finds_passage_covered_by_earlier_overlapping_excerpts(spark, no_broadcasts):
    words = prose(random.Random(4), 80).split()
    excerpts = [
        f"left{start} {' '.join(words[start : start + 49])} right{start}"
        for start in range(32)
    ]
    texts = excerpts + [f"before{i} {' '.join(words)} after{i}" for i in range(3)]
    passages_df = find_repeated_passages(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(passages_df, *POSITION_COLUMNS) == [
        (33, 1, 81, 32, 1, 81),
        (34, 1, 81, 32, 1, 81),
    ]


def test_repetitive_text_with_short_source_is_covered_by_few_passages(spark):
    texts = ["ba ke li " * 12, "ba ke li " * 20, "ba ke li " * 200]
    passages = find_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    covered = {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start, row.end)
    }
    assert (
        covered == {(2, position) for position in range(600)}
        and len(passages) <= 2 * 600 / 50
    )


def test_edited_passages_are_found_and_meet_similarity_threshold(spark, no_broadcasts):
    rng = random.Random(3)
    originals = [prose(rng, 100) for _ in range(100)]
    bodies = (
        originals
        + [apply_random_edits(rng, text, 0.1) for text in originals]
        + [apply_random_edits(rng, originals[0], 0.6)]
    )
    texts = [f"{prose(rng, 80)} {body} {prose(rng, 80)}" for body in bodies]
    passages = find_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert len({row.doc_id for row in passages}) >= 95
    for row in passages:
        doc_words = texts[row.doc_id].split()
        source_words = texts[row.source_doc_id].split()
        assert (
            levenshtein(
                doc_words[row.start : row.end],
                source_words[row.source_start : row.source_end],
            )
            <= row.edits
        )
        assert (
            row.doc_id - row.source_doc_id == 100
            and row.identity >= 0.8
            and row.end - row.start >= 50
        )


def test_edge_case_rows(spark):
    long_text = make_edge_case_rows()[3][1]
    repetitive_text = "la " * 700
    extra_rows = [
        (1, long_text[-5000:].partition(" ")[2]),
        (2, repetitive_text),
        (3, repetitive_text),
        (None, repetitive_text),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows() + extra_rows)
    )
    assert set(
        collect_sorted_rows(find_repeated_passages(docs), "doc_id", "source_doc_id")
    ) == {(1, -4), (3, 2)}
    cleaned_df = remove_repeated_passages(docs)
    texts = collect_sorted_rows(cleaned_df, "doc_id", "text")
    assert cleaned_df.columns == docs.columns and len(texts) == 12
    assert set(texts) - set(collect_sorted_rows(docs, "doc_id", "text")) == {
        (1, "…"),
        (3, "… "),
    }


def test_empty_tables(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_passages_cover_every_repeated_window_in_sample_data(spark, test_data):
    location = str(test_data / "sf0.01")
    first_doc_by_hash, repeated_positions = {}, set()
    for doc_id, text in collect_sorted_rows(
        read_table(spark, location, "documents"), "doc_id", "text"
    ):
        words = tokenize(text)
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                repeated_positions.update({(doc_id, start), (doc_id, start + 49)})
    passages = repeated_passages(spark, location).collect()
    assert repeated_positions and repeated_positions <= {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start, row.end)
    }
