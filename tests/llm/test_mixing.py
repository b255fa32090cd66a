"""Test source mixing against hand-computed targets and the knapsack solver against brute force."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
    tokenize,
)
from tests.support import get_query_plan, collect_sorted_rows
from tillhouse.llm.knapsack import closest_subset, fit_budget
from tillhouse.llm.mixing import assign_cyclic_weights, mix, plan_mix
from tillhouse.llm.queries import source_mix


def summarize_by_source(plan_df) -> list[tuple]:
    return collect_sorted_rows(
        plan_df.groupBy("source", "source_size", "target").agg(
            F.sum(F.col("size") * F.col("copies"))
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    some.dictionaries(
        some.integers(1, 40), some.integers(0, 5), min_size=1, max_size=4
    ),
    some.integers(0, 200),
)
def test_closest_subset_matches_brute_force(counts_by_length, budget):
    lengths, available = np.array(list(counts_by_length.items())).T
    totals = {
        lengths @ counts
        for counts in product(*(range(max_count + 1) for max_count in available))
    }
    selected = closest_subset(lengths, available, budget)
    assert (selected <= available).all()
    assert lengths @ selected == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_meets_large_budget_exactly_and_samples_lengths_proportionally():
    lengths = np.arange(2000)
    available = np.random.default_rng(0).integers(10**6, 10**7, size=2000)
    budget = int(lengths @ available) // 3
    selected = fit_budget(lengths, available, budget, np.random.default_rng(0))
    assert lengths @ selected == budget
    assert (selected / available)[1:] == pytest.approx(1 / 3, abs=0.01)


def test_mix_redistributes_excess_budget_and_meets_targets(spark, configure):
    rng = random.Random(1)
    rows = (
        [("w " * 10, "B")] * 640
        + [("w " * 10, "a")] * 10
        + [("w " * 9, "é")] * 10
        + [("w " * 20, "é")] * 62
    )
    rows += [("w " * size, None) for size in range(20, 51)] * 2
    docs = make_documents_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rng.sample(rows, len(rows)))],
    )
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    assert collect_sorted_rows(weights_df) == [(None, 1), ("B", 1), ("a", 2), ("é", 3)]
    plan_df = plan_mix(docs, weights_df)
    # Of the 10,000-word budget, "a" and "é" are capped at 300 and 3,990, leaving 2,855 for each other source.
    expected = [
        (None, 2170, 2855, 2855),
        ("B", 6400, 2855, 2850),
        ("a", 100, 300, 300),
        ("é", 1330, 3990, 3990),
    ]
    assert summarize_by_source(plan_df) == expected

    planned_ids = [
        (doc_id,)
        for doc_id, copies in collect_sorted_rows(plan_df, "doc_id", "copies")
        for _ in range(copies)
    ]
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_rows(mix(docs.repartition(5), weights_df), "doc_id")
        == planned_ids
    )
    assert collect_sorted_rows(mix(docs, weights_df, seed=1), "doc_id") != planned_ids


def test_custom_budget_allocates_nothing_to_unweighted_sources(spark):
    docs = make_documents_df(
        spark, [(doc_id, "one two", "abc"[doc_id % 3]) for doc_id in range(30)]
    )
    weights_df = spark.createDataFrame(
        pa.table({"source": ["a", "b", "x"], "weight": [2.0, None, 5.0]})
    )
    assert summarize_by_source(plan_mix(docs, weights_df, budget=26)) == [
        ("a", 20, 26, 26),
        ("b", 20, 0, 0),
        ("c", 20, 0, 0),
    ]


def test_edge_case_rows(spark, no_broadcasts):
    docs = with_clashing_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (9, "", "wordless")])
    )
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    plan_df = plan_mix(docs, weights_df)
    rows = plan_df.collect()
    assert len(rows) == 11 and all(
        row["size"] == len(tokenize(row.text)) for row in rows
    )
    assert {row.copies for row in rows if row.source in ("web", "", None)} == {3}
    assert_clashing_columns_kept(plan_df, "size")
    mixed_df = mix(docs, weights_df)
    assert get_query_plan(mixed_df).count("hashpartitioning") == 2
    assert (mixed_df.columns, mixed_df.count()) == (
        docs.columns,
        sum(row.copies for row in rows),
    )


def test_empty_tables(spark):
    docs = make_documents_df(spark, [])
    assert mix(docs, assign_cyclic_weights(docs, (1, 2))).collect() == []


def test_source_mix_meets_targets_on_sample_data(spark, test_data):
    _, sizes, targets, selected_sizes = zip(
        *summarize_by_source(source_mix(spark, str(test_data / "sf0.01")))
    )
    assert sum(targets) == pytest.approx(
        sum(sizes)
    ) and selected_sizes == pytest.approx(targets, abs=1)
