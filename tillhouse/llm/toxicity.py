"""Detect toxic passages as maximal scoring segments of word log-odds and compute a calibrated score per document."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sigmoid
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.examples import sample_labelled_docs
from tillhouse.llm.segments import ChanceSegments, maximal_segments
from tillhouse.llm.tasks import broadcast, map_texts, iter_chunks, encode_utf8
from tillhouse.llm.words import PUNCTUATION_TOKENIZER, shingle_hashes
from tillhouse.sources.scratch import materialize

MIN_SCORE = 0.5
# A rare word falls back to the log-odds of its longest discriminative stem, which its inflections share.
STEM_BYTES = (7, 6, 5, 4)
# Terms with lower log-odds indicate a language or topic rather than abuse.
MIN_LOG_ODDS = 2.0
# Longer words are matched by their stems only, which bounds the size of a lexicon entry.
MAX_TERM_BYTES = 64
# Odd multipliers, each defining a different MinHash permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = np.random.default_rng(0).integers(1 << 63, size=4) | 1
_PREDICTION_SCHEMA = "struct<score: double, passages: array<struct<start: bigint, end: bigint, score: double, p_value: double>>>"


class Lexicon:
    """Toxic vs. non-toxic log-odds of discriminative terms, with one pooled value for all `other` words.

    A term is a stem, or a whole word followed by a space.
    """

    def __init__(self, terms: dict[bytes, float], other: float):
        self.terms, self.other = terms, other
        self._beginnings = {term[: STEM_BYTES[-1]].rstrip() for term in terms}

    def log_odds(self, word: bytes) -> float:
        matches = (term for term in (word + b" ", *_stems(word)) if term in self.terms)
        return self.terms.get(next(matches, None), self.other)

    def segments(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """Return the text's word count and maximal scoring segments."""
        prefixes = self._beginnings
        prefix_len = STEM_BYTES[-1]
        other = self.other
        log_odds = (
            self.log_odds(word) if word[:prefix_len] in prefixes else other
            for word in PUNCTUATION_TOKENIZER.words(text)
        )
        scores = np.fromiter(log_odds, float)
        return len(scores), maximal_segments(scores)


def _stems(word: bytes) -> list[bytes]:
    return [word[:size] for size in STEM_BYTES if size <= len(word)]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the log total surprisal of passages with a p-value of at most `significance`."""

    lexicon: Lexicon
    chance: ChanceSegments
    significance: float
    intercept: float
    slope: float

    def assess(self, text: bytes) -> tuple[float, list[tuple[int, int, float, float]]]:
        num_words, segments = self.lexicon.segments(text)
        candidates = (
            (start, end, score, self.chance.p_value(score, num_words))
            for start, end, score in segments
        )
        passages = [
            passage for passage in candidates if passage[-1] <= self.significance
        ]
        raw_score = _log_total_surprisal(
            [score for _, _, score in segments],
            num_words,
            self.chance,
            self.significance,
        )
        return float(sigmoid(self.intercept + self.slope * raw_score)), passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 100_000,
    prior_words: float = 2000.0,
    significance: float = 0.01,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on `labels` (`doc_id` and `label`: 1 for toxic, 0 for non-toxic). Text is the only feature.

    Trains on a seeded sample of at most `max_examples` whole documents; invalid labels are ignored (see
    `sample_labelled_docs`). Both classes get a Dirichlet prior of `prior_words` pseudo-counts from the pooled
    distribution. The lexicon holds at most `max_terms` terms. Calibration uses leave-one-out scores of the examples.
    If either class is missing, the model finds no passages and scores every text at the smoothed toxic base rate.
    """
    examples = _drop_near_duplicates(
        materialize(sample_labelled_docs(docs, labels, max_examples, seed))
    )
    lexicon, *leave_one_out_lexicons = _build_lexicons(
        materialize(_word_counts(examples)), max_terms, prior_words
    )
    broadcast_lexicons = broadcast(docs.sparkSession, leave_one_out_lexicons)

    def score_leave_one_out(
        texts: list[bytes], chunk_labels: list[int]
    ) -> list[tuple[int, list[float]]]:
        segmented = (
            broadcast_lexicons.value[label].segments(text)
            for text, label in zip(texts, chunk_labels)
        )
        return [
            (num_words, [score for _, _, score in segments])
            for num_words, segments in segmented
        ]

    result_col = map_texts(
        score_leave_one_out,
        "struct<words: bigint, scores: array<double>>",
        "text",
        F.col("label"),
    )
    scored_rows = sorted(
        examples.select("label", result_col.alias("trial"))
        .select("label", "trial.*")
        .collect()
    )
    non_toxic_rows = [row for row in scored_rows if row.label == 0]
    null_scores = [score for row in non_toxic_rows for score in row.scores]
    null_model = ChanceSegments.fitted(
        sum(row.words for row in non_toxic_rows), len(null_scores), sum(null_scores)
    )
    raw_scores = np.array(
        [
            _log_total_surprisal(row.scores, row.words, null_model, significance)
            for row in scored_rows
        ]
    )
    coefficients = _fit_platt_scaling(
        raw_scores, np.array([row.label for row in scored_rows])
    )
    return ToxicityModel(lexicon, null_model, significance, *coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the document is toxic, and all its significant `passages`.

    Each passage has `start` and `end` word offsets (words are runs of letters and digits), its summed log-odds and a
    p-value adjusted for document length. Full texts are scanned in linear time with no shuffle. Null and empty texts
    have no passages and get the same baseline score as any text without passages. Rows are scored independently,
    regardless of id, and empty input gives empty output. Existing columns with these two names are overwritten.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: [broadcast_model.value.assess(text) for text in texts],
        _PREDICTION_SCHEMA,
    )
    return with_struct_fields(docs, prediction, "score", "passages")


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate within each label, keeping examples that have the lowest `doc_id` in all their MinHash buckets.

    Otherwise every word of a heavily duplicated toxic document would look toxic.
    """

    def compute_minhashes(texts: list[bytes]) -> list[list[int]]:
        word_hashes, bounds = PUNCTUATION_TOKENIZER.encode(texts)
        shingles = (
            shingle_hashes(tokens, min(len(tokens), 5))
            for tokens in np.split(word_hashes, bounds[1:-1])
        )
        return [
            [(hashes * multiplier).min() for multiplier in _MINHASH_MULTIPLIERS]
            for hashes in shingles
        ]

    signatures = examples.select(
        "doc_id", "label", F.posexplode(map_texts(compute_minhashes, "array<bigint>"))
    )
    min_ids = signatures.groupBy("label", "pos", "col").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        min_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") == len(_MINHASH_MULTIPLIERS))
        .select("doc_id")
    )
    return examples.join(F.broadcast(materialize(canonical_ids)), "doc_id", "left_semi")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each `word` in the `toxic` and `harmless` classes."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in (
            chunk for batch in batches for chunk in iter_chunks(*batch.columns)
        ):
            counts_by_label = Counter(), Counter()
            for text, label in zip(texts, labels):
                counts_by_label[label].update(set(PUNCTUATION_TOKENIZER.words(text)))
            for label, counts in enumerate(counts_by_label):
                if counts:
                    yield pa.record_batch(
                        {
                            "word": [*counts],
                            "label": [label] * len(counts),
                            "n": [*counts.values()],
                        }
                    )

    partial_counts = examples.select(encode_utf8(), "label").mapInArrow(
        count_words, "word binary, label bigint, n bigint"
    )
    toxic_count = F.sum(F.col("n") * F.col("label"))
    return partial_counts.groupBy("word").agg(
        toxic_count.alias("toxic"), (F.sum("n") - toxic_count).alias("harmless")
    )


def _build_lexicons(
    word_counts: DataFrame, max_terms: int, prior_words: float
) -> list[Lexicon]:
    """Return the full lexicon, followed by the leave-one-out lexicons for non-toxic and toxic examples."""
    word = F.col("word")
    toxic = F.col("toxic")
    non_toxic = F.col("harmless")
    *totals, num_tests = word_counts.agg(
        F.sum(toxic), F.sum(non_toxic), F.count_if(toxic + non_toxic > 2)
    ).first()
    if not all(totals):
        return [Lexicon({}, 0.0)] * 3
    stems = (
        F.when(F.length(word) >= size, F.substring(word, 1, size))
        for size in STEM_BYTES
    )
    term_counts = materialize(
        word_counts.withColumn(
            "term", F.explode(F.array(F.concat(word, F.lit(b" ")), *stems))
        )
        .filter(F.length("term") <= MAX_TERM_BYTES)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(non_toxic).alias("harmless"))
        .filter(toxic > 1)
    )

    def build_lexicon(toxic: Column, non_toxic: Column) -> Lexicon:
        pooled_rate = (toxic + non_toxic) / sum(totals)
        parts = (
            count * F.log(count / (total * pooled_rate))
            for count, total in zip((toxic, non_toxic), totals)
        )
        log_likelihood_ratio = sum(F.coalesce(part, F.lit(0)) for part in parts)
        # Multiple-testing correction: the threshold grows with the number of words tested to limit false positives.
        significant = term_counts.filter(
            (log_likelihood_ratio > math.log1p(num_tests))
            & (toxic > totals[0] * pooled_rate)
        )
        rows = (
            significant.orderBy(log_likelihood_ratio.desc(), "term")
            .select("term", toxic, non_toxic)
            .take(max_terms)
        )
        return _fit_lexicon(
            {bytes(term): np.array(counts) for term, *counts in rows},
            np.array(totals),
            prior_words,
        )

    return [
        build_lexicon(toxic, non_toxic),
        build_lexicon(toxic, F.greatest(non_toxic - 1, F.lit(0))),
        build_lexicon(toxic - 1, non_toxic),
    ]


def _fit_lexicon(
    counts: dict[bytes, np.ndarray], totals: np.ndarray, prior_words: float
) -> Lexicon:
    """Fit a lexicon from (toxic, non-toxic) counts, dropping stems that are non-toxic once longer terms are excluded."""

    def log_odds(class_counts: np.ndarray) -> float:
        p_toxic, p_non_toxic = (
            class_counts + prior_words * class_counts.sum() / totals.sum()
        ) / (totals + prior_words)
        return math.log(p_toxic / p_non_toxic)

    residual_counts, other_counts, term_log_odds = dict(counts), totals + 1, {}
    for term in sorted(counts, key=len, reverse=True):
        residual = residual_counts[term]
        if log_odds(counts[term]) > MIN_LOG_ODDS and (
            not residual.any() or log_odds(residual) > MIN_LOG_ODDS
        ):
            term_log_odds[term], other_counts = (
                log_odds(counts[term]),
                other_counts - residual,
            )
            residual_counts |= {
                stem: residual_counts[stem] - residual
                for stem in _stems(term[:-1])
                if stem in counts
            }
    return Lexicon(term_log_odds, log_odds(other_counts))


def _log_total_surprisal(
    scores: list[float], num_words: int, null_model: ChanceSegments, significance: float
) -> float:
    """Return `log1p` of the total surprisal of the significant segments."""
    significant_scores = (
        score
        for score in scores
        if null_model.p_value(score, num_words) <= significance
    )
    return math.log1p(
        sum(
            max(null_model.surprise(score, num_words), 0)
            for score in significant_scores
        )
    )


def _fit_platt_scaling(
    raw_scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. Platt's label smoothing keeps them finite on separable data."""
    num_toxic = labels.sum()
    targets = np.where(
        labels == 1,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(labels) - num_toxic + 2),
    )
    features = np.stack([np.ones_like(raw_scores), raw_scores])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = sigmoid(coefficients @ features)
        hessian = (features * predicted * (1 - predicted)) @ features.T + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, features @ (targets - predicted))
        coefficients += step / max(1, np.abs(step).max())
    return coefficients[0].item(), coefficients[1].item()
