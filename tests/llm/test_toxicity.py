"""Test maximal segments against brute force and the classifier on held-out documents. The insults are made-up words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_sorted_rows
from tillhouse.llm.queries import read_table, toxicity_scores
from tillhouse.llm.segments import ChanceSegments, maximal_segments
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

INSULTS = ["grobble", "zwerk", "pflanx"]
TOXIC_TEXT = prose(random.Random(9), 300)


def reference_max_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = offset + start, offset + end, sum(scores[start:end])
    return [
        *reference_max_segments(scores[:start], offset),
        best,
        *reference_max_segments(scores[end:], offset + end),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(some.lists(some.integers(-6, 5), max_size=25))
def test_all_maximal_segments_are_found(scores):
    assert maximal_segments(np.array(scores, float)) == reference_max_segments(scores)


def test_p_values_stay_calibrated_at_a_different_sequence_length():
    rng = np.random.default_rng(0)

    def sample_segment_scores(num_words: int) -> list[float]:
        sequence = np.where(
            rng.random(num_words) < 0.01, rng.exponential(2, num_words), -1.0
        )
        return [score for _, _, score in maximal_segments(sequence)]

    calibration_scores = sample_segment_scores(500_000)
    null_model = ChanceSegments.fitted(
        500_000, len(calibration_scores), sum(calibration_scores)
    )
    p_values = np.array(
        [
            null_model.p_value(max(sample_segment_scores(2000)), 2000)
            for _ in range(1000)
        ]
    )
    assert (p_values <= 0.1).mean() == pytest.approx(0.1, abs=0.03)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model on a corpus in which a third of the documents are near-duplicates of one toxic text."""
    rng = random.Random(5)
    non_toxic = [prose(rng, 100) for _ in range(200)] + [None, ""]
    toxic = [
        f"{prose(rng, 50)} {rng.choice(INSULTS)} {prose(rng, 50)} {INSULTS[0]}"
        for _ in range(60)
    ]
    near_duplicates = [f"{TOXIC_TEXT} zwerk {prose(rng, 2)}" for _ in range(130)]
    docs = make_documents_df(spark, enumerate(non_toxic + toxic + near_duplicates))
    return fit_toxicity(
        docs,
        make_labels_df(
            spark, [(n, int(n >= len(non_toxic))) for n in range(docs.count())]
        ),
    )


def test_finds_toxic_passages_at_both_ends_of_long_text(spark, model):
    rng = random.Random(6)
    text = f"{prose(rng, 10)} Grobble, ba ZWERK! {prose(rng, 100_000)} pflanxes grobble zwerk"
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, text), (2, TOXIC_TEXT)]), model
    )
    (_, score, passages), (_, non_toxic_score, non_toxic_passages) = (
        collect_sorted_rows(scored_df, "doc_id", "score", "passages")
    )
    assert [passage[:2] for passage in passages] == [(10, 13), (100_013, 100_016)]
    assert score > 0.9 and non_toxic_score < 0.1 and non_toxic_passages == []
    assert "Exchange" not in get_query_plan(scored_df)


def test_edge_case_rows(spark, model):
    scored_df = score_toxicity(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows())), model
    )
    assert [
        (0 < score < 0.1, passages)
        for score, passages in collect_sorted_rows(scored_df, "score", "passages")
    ] == [(True, [])] * 10
    assert_clashing_columns_kept(scored_df, "Score")
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, share):
    model = fit_toxicity(
        make_documents_df(spark, [(1, "a"), (2, None)]), make_labels_df(spark, labels)
    )
    assert model.assess(b"a zwerk") == (pytest.approx(share), [])


def test_held_out_recall_and_precision_on_sample_data(spark, test_data):
    location = str(test_data / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, location)
        .filter("held_out")
        .join(read_table(spark, location, "labels"), "doc_id")
    )
    outcomes = collect_sorted_rows(held_out_df, "toxic", "predicted")
    # A few of the sample's insults are too rare to be learnt from its labels.
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.92
        and true_positives / (true_positives + false_positives) > 0.95
    )
