"""Test benchmark n-gram decontamination against a brute-force reference implementation."""

import hashlib
import random

import pytest

from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
    tokenize,
)
from tests.support import get_query_plan, collect_sorted_rows
from tillhouse.llm.decontamination import decontaminate, find_contamination
from tillhouse.llm.queries import benchmark_contamination, read_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(
    texts: list, items: list, window_words: int
) -> list[tuple]:
    """Return the word count, contaminated word positions and matched benchmark item ids for each text."""
    windows = {}
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
            windows.setdefault(tuple(words[start : start + window_words]), set()).add(
                item_id
            )
    findings = []
    for text in texts:
        words = tokenize(text, WORD_PATTERN)
        positions = set()
        matched_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if item_ids := windows.get(tuple(words[start : start + length])):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids
        findings.append(
            (len(words), sorted(positions), sorted(map(str, matched_ids - {None})))
        )
    return findings


def normalize_findings(rows: list) -> list[tuple]:
    return [
        (row.n_words, [pos for span in row.spans for pos in range(*span)], row["items"])
        for row in rows
    ]


@pytest.mark.parametrize("max_block_bytes", [1 << 20, 300])
def test_matches_brute_force(spark, max_block_bytes):
    rng = random.Random(2)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "c7", "É", "é"]) + rng.choice(" ,\n_-")
            for _ in range(n_words)
        )

    items = [(i % 35, random_text(rng.randint(3, 12))) for i in range(40)] + [
        (50, "?!"),
        (51, None),
    ]
    docs = make_documents_df(
        spark, enumerate(random_text(rng.randrange(40)) for _ in range(300))
    )
    rows = find_contamination(
        docs, make_benchmark_df(spark, items), 5, max_block_bytes
    ).collect()
    assert normalize_findings(rows) == brute_force_contamination(
        [row.text for row in rows], items, 5
    )


def test_removes_contaminated_documents_or_spans(spark):
    benchmark = make_benchmark_df(spark, [(1, "one two three four"), (2, "left right")])
    docs = make_documents_df(
        spark, [(1, "Left: One, two THREE four; right é."), (2, "one two"), (3, None)]
    )
    assert collect_sorted_rows(
        decontaminate(docs, benchmark, window_words=3), "doc_id"
    ) == [(2,), (3,)]
    cleaned_df = decontaminate(docs, benchmark, "spans", window_words=3)
    assert collect_sorted_rows(cleaned_df, "text", "n_chars") == [
        (None, None),
        ("Left: …; right é.", 17),
        ("one two", 7),
    ]
    assert decontaminate(cleaned_df, benchmark, window_words=3).count() == 3
    assert "Exchange" not in get_query_plan(cleaned_df)


def test_handles_edge_case_rows(spark):
    items = [
        (1, make_edge_case_rows()[3][1][-200:]),
        (None, make_edge_case_rows()[4][1]),
    ]
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    benchmark = make_benchmark_df(spark, items)
    findings_df = find_contamination(docs, benchmark)
    rows = findings_df.collect()
    assert normalize_findings(rows) == brute_force_contamination(
        [row.text for row in rows], items, 10
    )
    assert_clashing_columns_kept(findings_df, "spans", "items")
    for mode, expected_count in (("documents", 7), ("spans", 10)):
        cleaned_df = decontaminate(docs, benchmark, mode)
        assert (cleaned_df.columns, cleaned_df.count()) == (
            docs.columns,
            expected_count,
        )


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_contamination_summary_matches_brute_force_on_sample_data(spark, test_data):
    sf_dir = str(test_data / "sf0.001")
    ids, texts = zip(
        *collect_sorted_rows(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    )
    findings = brute_force_contamination(
        texts, collect_sorted_rows(read_table(spark, sf_dir, "benchmark")), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, (n_words, positions, item_ids) in zip(ids, findings)
    ]
    assert collect_sorted_rows(benchmark_contamination(spark, sf_dir)) == expected
    assert any(row[-1] for row in expected)
