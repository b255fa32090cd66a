"""Fit a probabilistic suffix tree language model on a corpus and score texts by their log probability."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.suffix_tree import (
    DISCOUNT,
    PRIOR_TOKENS,
    SuffixTree,
    extend_ngram_keys,
    iter_ngram_keys,
    tokenize,
)
from tillhouse.llm.tasks import broadcast, map_texts, iter_chunks, encode_utf8
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Additive smoothing applied to every word count, including that of the unknown word.
PSEUDO_COUNT = 0.5
# Number of n-grams aggregated in memory at a time, both before and after the shuffle.
NGRAMS_PER_BUCKET = 1 << 19
# Number of slices in the rare n-gram join. They run sequentially, so only one slice's shuffle files are on disk.
JOIN_SLICES = 2
# Approximate number of keys joined in memory at a time, counting both the text side and the model side.
KEYS_PER_JOIN = 1 << 21
_COUNTED = ["context", "suffix", "count"]
_SUMS = {
    "n_known": "bigint",
    "context_words": "bigint",
    "log_counts": "double",
    "log_lift": "double",
}
_PARTIAL = f"struct<n_tokens: bigint, {', '.join(map(': '.join, _SUMS.items()))}, rare: array<bigint>>"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with frequent n-grams in `tree` and rare n-grams, including unigrams, in `rare`.

    `rare` grows with the corpus, so it stays a DataFrame. For each `key`, it stores what one occurrence adds to the
    partial sums computed from `tree` alone: `n_known`, `context_words`, `log_counts` and `log_lift`. N-grams that
    contribute nothing are omitted.
    """

    tree: SuffixTree
    rare: DataFrame
    tokens: int
    vocabulary: int


def fit_language_model(
    docs: DataFrame,
    max_depth: int = 3,
    min_share: float = 5e-7,
    min_count: int = 3,
    min_divergence: float = 4.0,
) -> LanguageModel:
    """Count the words and n-grams in the texts and build a suffix tree with contexts of up to `max_depth` words.

    Tokens are whitespace-separated words plus one end token per text; null is treated as an empty text. Words and
    n-grams are identified by 64-bit hashes. A context stores each successor that follows it at least `min_count` times,
    regardless of corpus size. The context is retained if its count times the Kullback-Leibler divergence of its
    successor distribution from that of its suffix exceeds `min_divergence` nats per stored successor. Otherwise it
    backs off to its suffix.

    `min_share` does not affect scores. N-grams that reach that share of all tokens (at most 1 / `min_share` of each
    length) are broadcast, and the rest are joined. Duplicate rows are counted each time. If the input is empty, every
    token is unknown.
    """
    with _manage_intermediate_tables(docs.sparkSession) as persist:
        word_counts = materialize(_count_words(docs))
        num_tokens, vocabulary = word_counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        is_frequent = F.col("count") >= max(min_count, min_share * num_tokens)

        def collect_frequent(df: DataFrame, *columns: str) -> list[np.ndarray]:
            collected = df.where(is_frequent).select("key", *columns).toArrow()
            return [column.to_numpy() for column in collected.sort_by("key").columns]

        smoothed = F.col("count") + PSEUDO_COUNT
        probability = smoothed / _smoothed_total(num_tokens, vocabulary)
        ngrams = word_counts.withColumns(
            {"probability": probability, "backoff_words": F.lit(0)}
        )
        tree = SuffixTree.root(*collect_frequent(ngrams, "count", "probability"))
        parts = [
            word_counts.withColumns(
                {"n_known": F.lit(1), "log_counts": F.log10(smoothed / PSEUDO_COUNT)}
            )
        ]
        for depth in range(1, max_depth + 1):
            if ngrams.where(F.col("count") >= min_count).isEmpty():
                break
            contexts, ngrams = _build_next_level(
                docs, ngrams, depth, min_count, min_divergence
            )
            tree = tree.grown(
                *collect_frequent(ngrams, "count", "probability"),
                *collect_frequent(contexts, "escape"),
            )
            parts += [contexts, ngrams.dropna(subset="log_lift")]
        rare = persist(
            _sum_score_terms(
                union_by_name(
                    [_select_score_terms(part.where(~is_frequent)) for part in parts]
                ),
                "key",
            )
        )
    return LanguageModel(tree, rare, num_tokens, vocabulary)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, regardless of its id, with the log10 probability of its text in `score`.

    The output also has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (the unigram log10
    probability) and `mean_context` (the average context length used, in words). Null and empty texts count as a single
    end token. Other input columns are ignored, and empty input gives empty output.

    Texts are not shuffled: each rare n-gram adds a fixed amount to a text's sums, so it can be joined afterwards. A
    Bloom filter drops most non-matching n-grams before the join.
    """
    with _manage_intermediate_tables(docs.sparkSession):
        broadcast_model = broadcast(
            docs.sparkSession, (model.tree, BloomFilter.of(model.rare))
        )
    partial_scores = map_texts(
        lambda texts: _compute_partial_scores(*broadcast_model.value, texts), _PARTIAL
    )
    scored = docs.select("doc_id", partial_scores.alias("partial")).select(
        "doc_id", "partial.*"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_scores = _sum_rare_ngram_scores(
        scored.select("row", "rare"), model.rare
    ).select("row", F.struct(*_SUMS).alias("added"))
    totals = {
        name: F.col(name) + F.coalesce(F.col("added")[name], F.lit(0)) for name in _SUMS
    }
    log_total = np.log10(_smoothed_total(model.tokens, model.vocabulary)).item()
    base_score = totals["log_counts"] - F.col("n_tokens") * log_total
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        totals["n_known"].alias("n_known"),
        base_score.alias("base_score"),
        (base_score + totals["log_lift"]).alias("score"),
        (totals["context_words"] / F.col("n_tokens")).alias("mean_context"),
    )


@contextmanager
def _manage_intermediate_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the block's shuffle files as they are finished with, and its scratch tables on exit.

    Yields a function that persists a DataFrame to Parquet so that it outlives the block.
    """
    folder = create_scratch_folder(spark)
    previous_setting = spark.conf.get(_FREE_SHUFFLES)

    def persist(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        with scratch_scope():
            yield persist
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_setting)


def _smoothed_total(num_tokens: int, vocabulary: int) -> float:
    return num_tokens + PSEUDO_COUNT * (vocabulary + 1)


def _select_score_terms(df: DataFrame) -> DataFrame:
    filled = df.withColumns(
        {name: F.lit(0) for name in _SUMS if name not in df.columns}
    )
    return filled.select(
        "key", *(F.col(name).cast(dtype) for name, dtype in _SUMS.items())
    )


def _sum_score_terms(score_terms: DataFrame, group_col: str) -> DataFrame:
    return score_terms.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )


def _sum_rare_ngram_scores(texts: DataFrame, rare_ngrams: DataFrame) -> DataFrame:
    """Sum the score terms of the keys in the `rare` array for each `row` of the materialized texts.

    The keys are shuffled as arrays, one per hash bucket, and cogrouped with the model rows of that bucket. Skewed
    buckets are salted and their model rows replicated for each salt, so a hot key cannot overload a single task.
    """
    [num_keys] = texts.agg(F.coalesce(F.sum(F.size("rare")), F.lit(0))).first()
    buckets = (num_keys + rare_ngrams.count()) // KEYS_PER_JOIN + 1
    bucket = F.pmod("key", F.lit(buckets)).alias("bucket")
    num_salts = F.col("shares")
    group_cols = ["bucket", "share"]
    output_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in ({"row": "bigint"} | _SUMS).items()
    )
    with _manage_intermediate_tables(texts.sparkSession) as persist:
        keys_by_bucket = texts.select(F.explode("rare").alias("key")).groupBy(bucket)
        salt_counts = F.broadcast(
            materialize(
                keys_by_bucket.agg(F.ceil(F.count("*") / KEYS_PER_JOIN).alias("shares"))
            )
        )
        salt = F.pmod(F.xxhash64(F.col("rows")[0]), num_salts).alias("share")
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("share")
        replicated = (
            rare_ngrams.select("*", bucket)
            .join(salt_counts, "bucket")
            .select("bucket", all_salts, "key", *_SUMS)
        )
        parts = []
        for slice_number in range(min(JOIN_SLICES, buckets)):
            pack = partial(_pack_keys_by_bucket, buckets, slice_number)
            packed = texts.mapInArrow(
                pack, "bucket bigint, keys array<bigint>, rows array<bigint>"
            )
            join_sides = (
                packed.join(salt_counts, "bucket").select(
                    "bucket", salt, "keys", "rows"
                ),
                replicated.where(F.col("bucket") % JOIN_SLICES == slice_number),
            )
            text_side, model_side = (
                side.repartition(buckets, *group_cols).groupBy(*group_cols)
                for side in join_sides
            )
            parts.append(
                persist(
                    _sum_score_terms(
                        text_side.cogroup(model_side).applyInArrow(
                            _lookup_rare_ngrams, output_schema
                        ),
                        "row",
                    )
                )
            )
    return _sum_score_terms(union_by_name(parts), "row")


def _pack_keys_by_bucket(
    buckets: int, slice_number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the texts' rare `keys` and their source `rows` into arrays, grouped by bucket, for one join slice."""
    for batch in batches:
        all_keys = pc.list_flatten(batch["rare"]).to_numpy()
        all_row_ids = np.repeat(
            batch["row"].to_numpy(), pc.list_value_length(batch["rare"]).to_numpy()
        )
        for start in range(0, len(all_keys), NGRAMS_PER_BUCKET):
            keys, row_ids = (
                column[start : start + NGRAMS_PER_BUCKET]
                for column in (all_keys, all_row_ids)
            )
            bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
            indices = np.flatnonzero(bucket_ids % JOIN_SLICES == slice_number)
            order = indices[np.argsort(bucket_ids[indices], kind="stable")]
            bucket_ids = bucket_ids[order].astype(np.int64)
            starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            arrays = (
                pa.ListArray.from_arrays(offsets, column[order])
                for column in (keys, row_ids)
            )
            yield pa.record_batch(
                [bucket_ids[starts], *arrays], ["bucket", "keys", "rows"]
            )


def _lookup_rare_ngrams(asked: pa.Table, listed: pa.Table) -> pa.Table:
    """Look up the text keys (`asked`) in the model rows (`listed`) and sum the score terms per run of equal row ids."""
    keys, row_ids = (
        pc.list_flatten(asked[name]).to_numpy() for name in ("keys", "rows")
    )
    indices = pd.Index(listed["key"].to_numpy()).get_indexer(keys)
    row_ids, indices = row_ids[indices >= 0], indices[indices >= 0]
    starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
    sums = (
        np.add.reduceat(listed[name].fill_null(0).to_numpy()[indices], starts)
        for name in _SUMS
    )
    return pa.table([row_ids[starts], *sums], ["row", *_SUMS])


def _map_tokens(
    docs: DataFrame, func: Callable[..., Sequence[np.ndarray]], *columns: str
) -> DataFrame:
    """Apply `func(tokens, bounds)` to each tokenized chunk of texts and return the results as bigint columns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for [texts] in iter_chunks(batch["text"]):
                yield pa.record_batch(list(func(*tokenize(texts))), list(columns))

    return docs.select(encode_utf8().alias("text")).mapInArrow(
        map_batches, ", ".join(f"{name} bigint" for name in columns)
    )


def _count_words(docs: DataFrame) -> DataFrame:
    """Return the `count` of each word `key` across all texts. Each task pre-aggregates before the shuffle."""
    partial_counts = _map_tokens(
        docs,
        lambda tokens, bounds: np.unique_counts(np.delete(tokens, bounds[:-1])),
        "key",
        "count",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_successors(
    docs: DataFrame, prev_ngrams: DataFrame, depth: int, min_count: int
) -> DataFrame:
    """Return `context`, `suffix` and `count` for the n-grams that occur at least `min_count` times.

    Both the context and the suffix of such an n-gram are in `prev_ngrams`. Most n-grams occur only once, so they are
    shuffled as arrays, one per hash bucket, to avoid per-row overhead. Each task pre-aggregates its counts, and the
    number of buckets scales with the number of n-grams, so bucket size does not grow with the corpus.
    """
    broadcast_filter = broadcast(docs.sparkSession, BloomFilter.of(prev_ngrams))
    buckets = prev_ngrams.agg(F.sum("count")).first()[0] // NGRAMS_PER_BUCKET + 1

    def find_candidates(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        keys, is_complete = next(
            islice(iter_ngram_keys(tokens, bounds), depth - 1, None)
        )
        passes_filter = is_complete & broadcast_filter.value.may_hold(keys)
        is_candidate = passes_filter & np.roll(passes_filter, 1)
        is_candidate[bounds[:-1]] = False
        positions = np.flatnonzero(is_candidate)
        return np.stack([keys[positions - 1], keys[positions]])

    def bucket_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for [texts] in iter_chunks(batch["text"]):
                buffer.append(find_candidates(*tokenize(texts)))
                if sum(pairs.shape[1] for pairs in buffer) >= NGRAMS_PER_BUCKET:
                    yield _bucket_ngrams(*np.hstack(buffer), buckets)
                    buffer = []
        if buffer:
            yield _bucket_ngrams(*np.hstack(buffer), buckets)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        _, *columns = _aggregate_ngram_counts(
            *(pc.list_flatten(bucket[name]).to_numpy() for name in _COUNTED)
        )
        return pa.table(columns, _COUNTED).filter(columns[-1] >= min_count)

    array_fields = ", ".join(f"{name} array<bigint>" for name in _COUNTED)
    packed = docs.select(encode_utf8().alias("text")).mapInArrow(
        bucket_candidates, f"bucket bigint, {array_fields}"
    )
    by_bucket = packed.repartition(buckets, "bucket").groupBy("bucket")
    counts = materialize(
        by_bucket.applyInArrow(
            aggregate_bucket, ", ".join(f"{name} bigint" for name in _COUNTED)
        )
    )
    broadcast_filter.unpersist()
    return counts


def _aggregate_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct unsigned n-gram keys in ascending order, with their contexts, suffixes and total counts."""
    keys = extend_ngram_keys(contexts, suffixes).view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    first_indices = order[starts]
    return (
        keys[starts],
        contexts[first_indices],
        suffixes[first_indices],
        np.add.reduceat(counts[order], starts),
    )


def _bucket_ngrams(
    contexts: np.ndarray, suffixes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with arrays of its distinct n-grams' contexts, suffixes and counts."""
    keys, *columns = _aggregate_ngram_counts(
        contexts, suffixes, np.ones(len(contexts), np.int64)
    )
    bucket_ids = ((keys >> 32) * buckets >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    arrays = (pa.ListArray.from_arrays(offsets, column) for column in columns)
    return pa.record_batch([bucket_ids[starts], *arrays], ["bucket", *_COUNTED])


def _build_next_level(
    docs: DataFrame,
    prev_ngrams: DataFrame,
    depth: int,
    min_count: int,
    min_divergence: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the retained contexts among `prev_ngrams`, which have `depth` words, and the n-grams one word longer.

    Each n-gram has the conditional `probability` of its last word, and `backoff_words`, the length of the longest
    retained context among its proper suffixes. A context's `log_lift` applies its escape factor (backoff weight) to any
    following token. A successor's `log_lift` cancels that factor and applies its own probability; it is null if its
    context is not retained.
    """
    count, inherited, smoothed, escape = map(
        F.col, ("count", "inherited", "smoothed", "escape")
    )
    prev_ngrams = prev_ngrams.where(count >= min_count)
    key_pair = F.struct("context", "suffix")
    with _manage_intermediate_tables(docs.sparkSession) as persist:
        ngram_lookups = {
            "context": prev_ngrams.selectExpr(
                "key AS context", "count AS total", "backoff_words AS context_backoff"
            ),
            "suffix": prev_ngrams.selectExpr(
                "key AS suffix", "probability AS inherited", "backoff_words"
            ),
        }
        successors = lookup_join(
            _count_successors(docs, prev_ngrams, depth, min_count),
            ngram_lookups,
            key_pair,
            "inner",
        )
        estimate = (count - DISCOUNT + PRIOR_TOKENS * inherited) / (
            F.col("total") + PRIOR_TOKENS
        )
        successors = materialize(successors.withColumn("smoothed", estimate))

        remaining_mass = 1 - F.sum(smoothed)
        backoff_weight = remaining_mass / (1 - F.sum(inherited))
        divergence = F.sum(
            smoothed * F.log(smoothed / inherited)
        ) + remaining_mass * F.log(backoff_weight)
        context_stats = successors.groupBy(F.col("context").alias("key")).agg(
            F.max("total").alias("count"),
            backoff_weight.alias("escape"),
            (depth - F.max("context_backoff")).alias("context_words"),
            (F.max("total") * divergence > min_divergence * F.count("*")).alias(
                "retained"
            ),
        )
        contexts = persist(context_stats.where("retained").drop("retained"))

        context_lookups = {
            "suffix": contexts.select(
                F.col("key").alias("suffix"), F.lit(depth).alias("suffix_words")
            ),
            "context": contexts.select(F.col("key").alias("context"), "escape"),
        }
        ngrams = lookup_join(successors, context_lookups, key_pair).select(
            F.arrow_udf(_keys, "bigint")("context", "suffix").alias("key"),
            "count",
            F.when(escape.isNull(), inherited).otherwise(smoothed).alias("probability"),
            F.coalesce("suffix_words", "backoff_words").alias("backoff_words"),
            F.log10(smoothed / inherited / escape).alias("log_lift"),
        )
        return contexts.withColumn("log_lift", F.log10(escape)), persist(ngrams)


def _keys(contexts: pa.Array, suffixes: pa.Array) -> pa.Array:
    return pa.array(extend_ngram_keys(contexts.to_numpy(), suffixes.to_numpy()))


def _compute_partial_scores(
    tree: SuffixTree, rare_filter: BloomFilter, texts: list[bytes]
) -> list[tuple]:
    """Return each text's token count, its sums from the tree alone, and its n-gram keys that pass `rare_filter`.

    The tree treats rare words as unknown.
    """
    tokens, bounds = tokenize(texts)
    keys, is_complete, tree_rows = map(np.stack, zip(*tree.walk(tokens, bounds)))
    lift, depth = tree.lift(tree_rows, bounds)
    is_predicted = np.ones(len(tokens), bool)
    is_predicted[bounds[:-1]] = False
    is_known = is_predicted & (tree_rows[0] >= 0)
    counts = np.where(is_predicted, PSEUDO_COUNT, 1)
    counts[is_known] += tree.levels[0].counts[tree_rows[0][is_known]]
    score_terms = is_known.astype(np.int64), depth, np.log10(counts), np.log10(lift)
    sums = (np.add.reduceat(values, bounds[:-1]) for values in score_terms)

    needs_lookup = is_predicted & is_complete & (tree_rows < 0)
    for level_keys, level_mask in zip(keys, needs_lookup):
        level_mask[np.flatnonzero(level_mask)] = rare_filter.may_hold(
            level_keys[level_mask]
        )
    positions, levels = np.nonzero(needs_lookup.T)
    return list(
        zip(
            np.diff(bounds) - 1,
            *sums,
            np.split(keys[levels, positions], np.searchsorted(positions, bounds[1:-1])),
        )
    )
