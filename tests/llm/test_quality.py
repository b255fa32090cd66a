"""Test the quality classifier's gradients, text coverage and accuracy on held-out documents."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import get_query_plan, collect_sorted_rows
from tillhouse.llm.convnet import FILTER_BYTES, PADDING, Chunks, ConvNet
from tillhouse.llm.examples import sample_labelled_docs
from tillhouse.llm.quality import fit_quality, filter_by_quality, score_quality
from tillhouse.llm.queries import quality_scores, read_table


def junk(chance: random.Random, words: int) -> str:
    """Generate synthetic low-quality text."""
    return prose(chance, words).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def net(spark) -> ConvNet:
    rng = random.Random(3)
    docs = make_documents_df(
        spark, [(n, (junk, prose)[n % 2](rng, rng.randint(5, 200))) for n in range(60)]
    )
    return fit_quality(
        with_clashing_columns(docs),
        make_labels_df(spark, [(n, n % 2) for n in range(60)]),
        steps=80,
    )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 496, 497, 3000])
def test_chunks_cover_every_convolution_window(size):
    text = random.Random(size).randbytes(size)
    chunks = Chunks([b"before", text, b"after"])
    text_chunks = [
        bytes(row[row != PADDING].tolist())
        for row in chunks.symbols(slice(*chunks.bounds[1:3]))
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)
        for start in range(size)
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    net = ConvNet(
        *(
            rng.normal(0, 0.2, param.shape)
            for param in vars(ConvNet.untrained(rng)).values()
        )
    )
    texts = [rng.bytes(400) for _ in range(4)]
    labels = np.array([0, 1, 1, 0])

    def loss() -> float:
        return -np.log(np.abs(1 - labels - net.probabilities(texts))).mean()

    for name, gradient in vars(
        net.gradient(Chunks(texts).symbols(slice(None)), labels)
    ).items():
        step = rng.normal(0, 1e-8, gradient.shape)
        loss_before = loss()
        weights = getattr(net, name)
        weights += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_end_of_long_text_affects_score(spark, net):
    rng = random.Random(4)
    prefix = prose(rng, 3000)
    docs = make_documents_df(
        spark, [(1, prefix + junk(rng, 30_000)), (2, prefix + prose(rng, 30_000))]
    )
    filtered_df = filter_by_quality(docs, net)
    assert (
        collect_sorted_rows(filtered_df, "doc_id") == [(2,)]
        and filtered_df.columns == docs.columns
    )
    assert "Exchange" not in get_query_plan(filtered_df)


def test_edge_case_rows(spark, net):
    scored_df = score_quality(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows())), net
    )
    rows = collect_sorted_rows(scored_df, "text", "score")
    assert [score for _, score in rows] == pytest.approx(
        net.probabilities([(text or "").encode() for text, _ in rows])
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert_clashing_columns_kept(scored_df, "Score")
    assert score_quality(make_documents_df(spark, []), net).collect() == []


def test_only_valid_labels_are_sampled(spark):
    docs = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    labels_df = make_labels_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 7), (4, 0), (None, 1), (9, 1)],
    )
    assert collect_sorted_rows(
        sample_labelled_docs(docs, labels_df, 10, 0), "doc_id", "text", "label"
    ) == [(1, "a", 1), (4, "", 0)]
    assert sample_labelled_docs(docs, labels_df, 1, 0).count() == 1


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, share):
    net = fit_quality(
        make_documents_df(spark, [(1, "a"), (2, None)]), make_labels_df(spark, labels)
    )
    assert net.probabilities([b"", b"anything"]) == pytest.approx([share] * 2)


def test_held_out_accuracy_on_sample_data(spark, test_data):
    location = str(test_data / "sf0.01")
    held_out_df = (
        quality_scores(spark, location)
        .filter("held_out")
        .join(read_table(spark, location, "labels"), "doc_id")
    )
    outcomes = collect_sorted_rows(held_out_df, "quality", "predicted")
    assert (1, 0) not in outcomes
    assert outcomes.count((0, 0)) >= 4 * outcomes.count((0, 1))
