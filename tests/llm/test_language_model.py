"""Test the distributed language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter
from functools import cache

import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
    tokenize,
)
from tests.support import collect_sorted_rows
from tests.test_data_movement import traffic
from tillhouse.llm import bloom, language_model
from tillhouse.llm.language_model import fit_language_model, score_texts
from tillhouse.llm.queries import language_model_scores
from tillhouse.llm.suffix_tree import DISCOUNT, PRIOR_TOKENS

END, UNKNOWN = "", None


def reference_scores(
    train_texts: list, texts: list, depth: int, min_count: int, min_divergence: float
) -> list[tuple]:
    """Return the token count, in-vocabulary token count, base score, score and mean context length for each text."""
    counts = Counter()
    for text in train_texts:
        tokens = (END, *tokenize(text), END)
        for end in range(2, len(tokens) + 1):
            counts.update(
                tokens[start:end] for start in range(max(end - depth - 1, 0), end)
            )
    vocab = {ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1}

    @cache
    def next_token_probs(context: tuple) -> dict:
        if not context:
            total = sum(vocab.values()) + (len(vocab) + 1) / 2
            return {
                word: (count + 0.5) / total
                for word, count in (vocab | {UNKNOWN: 0}).items()
            }
        parent = next_token_probs(context[1:])
        explicit_probs = {
            word: (counts[*context, word] - DISCOUNT + PRIOR_TOKENS * parent[word])
            / (counts[context] + PRIOR_TOKENS)
            for word in parent
            if counts[*context, word] >= min_count
        }
        backoff_weight = (1 - sum(explicit_probs.values())) / (
            1 - sum(map(parent.get, explicit_probs))
        )
        probs = {
            word: explicit_probs.get(word, backoff_weight * parent_prob)
            for word, parent_prob in parent.items()
        }
        assert sum(probs.values()) == pytest.approx(1)
        divergence = sum(
            prob * math.log(prob / parent[word]) for word, prob in probs.items()
        )
        return (
            probs
            if counts[context] * divergence > min_divergence * len(explicit_probs)
            else parent
        )

    def effective_context_length(context: tuple) -> int:
        while context and next_token_probs(context) is next_token_probs(context[1:]):
            context = context[1:]
        return len(context)

    def score_text(text: str | None) -> tuple:
        tokens = (
            END,
            *(word if word in vocab else UNKNOWN for word in [*tokenize(text), END]),
        )
        positions = range(1, len(tokens))
        token_probs = (
            [next_token_probs(tokens[max(i - n, 0) : i])[tokens[i]] for i in positions]
            for n in (0, depth)
        )
        log_probs = (sum(map(math.log10, probs)) for probs in token_probs)
        mean_context = sum(
            effective_context_length(tokens[max(i - depth, 0) : i]) for i in positions
        ) / len(positions)
        return (
            len(positions),
            len(positions) - tokens.count(UNKNOWN),
            *map(pytest.approx, (*log_probs, mean_context)),
        )

    return list(map(score_text, texts))


def random_phrases(rng: random.Random) -> str:
    phrases = [
        "a b c",
        "X b d",
        "a b c e f",
        "y b c g",
        "b",
        "e",
        f"rare{rng.randrange(200)}",
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(12)))


@pytest.mark.parametrize("threshold", [10 << 20, -1])
def test_matches_reference_model(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(7)
    texts = [random_phrases(rng) for _ in range(260)]
    model = fit_language_model(
        make_documents_df(spark, enumerate(texts[:200])),
        max_depth=3,
        min_count=3,
        min_divergence=4,
    )
    scored = collect_sorted_rows(
        score_texts(make_documents_df(spark, enumerate(texts)), model)
    )
    assert [row[1:] for row in scored] == reference_scores(texts[:200], texts, 3, 3, 4)
    retained_masks = [level.retained for level in model.tree.levels[1:]]
    assert len(retained_masks) == 3 and all(
        0 < mask.sum() < len(mask) for mask in retained_masks
    )


def test_min_share_limits_tree_size_but_not_vocabulary(spark):
    rng = random.Random(8)
    docs = make_documents_df(spark, enumerate(random_phrases(rng) for _ in range(200)))
    model = fit_language_model(docs, min_share=0.1)
    assert all(len(level.keys) <= 10 for level in model.tree.levels)
    assert score_texts(docs, model).filter("n_known < n_tokens").isEmpty()


@pytest.mark.parametrize(
    ("min_share", "threshold", "blocks"),
    [(0.02, -1, bloom.MAX_BLOCKS), (1, 10 << 20, 1)],
)
def test_ngrams_below_min_share_still_contribute_to_scores(
    spark, configure, monkeypatch, min_share, threshold, blocks
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", blocks)
    rng = random.Random(7)
    texts = [random_phrases(rng) for _ in range(260)]
    model = fit_language_model(
        make_documents_df(spark, enumerate(texts[:200])), min_share=min_share
    )
    scored = collect_sorted_rows(
        score_texts(make_documents_df(spark, enumerate(texts)), model)
    )
    assert [row[1:] for row in scored] == reference_scores(texts[:200], texts, 3, 3, 4)


def test_singleton_ngrams_are_not_shuffled_as_individual_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "NGRAMS_PER_BUCKET", 4000, raising=False)
    rng = random.Random(9)
    texts = [[f"w{rng.randrange(300)}" for _ in range(5000)] for _ in range(8)]
    with traffic(spark) as metrics:
        model = fit_language_model(
            make_documents_df(spark, enumerate(map(" ".join, texts))), max_depth=1
        )
    bigram_counts = Counter(
        bigram for words in texts for bigram in zip([END, *words], [*words, END])
    )
    assert sorted(model.tree.levels[1].counts) == sorted(
        count for count in bigram_counts.values() if count >= 3
    )
    assert 0 < metrics["shuffled_rows"] < len(bigram_counts) / 2


def test_rare_ngram_joins_are_batched_despite_key_skew(spark, configure, monkeypatch):
    monkeypatch.setattr(language_model, "KEYS_PER_JOIN", 10_000, raising=False)
    rng = random.Random(10)
    train_texts = [random_phrases(rng) for _ in range(200)]
    texts = [f"{random_phrases(rng)} {'e ' * 2000}" for _ in range(20)]
    model = fit_language_model(
        make_documents_df(spark, enumerate(train_texts)), max_depth=1, min_share=1
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with traffic(spark) as metrics:
        scored = collect_sorted_rows(
            score_texts(make_documents_df(spark, enumerate(texts)), model)
        )
    assert [row[1:] for row in scored] == reference_scores(train_texts, texts, 1, 3, 4)
    assert 0 < metrics["shuffled_rows"] < sum(row[1] for row in scored) / 10


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    texts = [row[1] for row in make_edge_case_rows()]
    scored = collect_sorted_rows(
        score_texts(docs, fit_language_model(docs)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    expected = sorted(reference_scores(texts, texts, 0, 3, 4), key=lambda row: row[0])
    assert [row[:3] for row in scored] == [row[:3] for row in expected]
    assert all(-math.inf < row[3] < 0 for row in scored)


def test_handles_empty_tables(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, *[pytest.approx(0)] * 3)]
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_context_improves_held_out_scores_on_sample_data(spark, test_data):
    rows = language_model_scores(spark, str(test_data / "sf0.01")).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    gains = sorted(row.score - row.base_score for row in rows if row.held_out)
    assert sum(gains) > 0 and gains[len(gains) // 4] > 0
