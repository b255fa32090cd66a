"""Bloom filter key matching, new row detection and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.reshape import union_by_name
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.sources.scratch import materialize

# Bloom filter size in 64-bit words. Gives a false positive rate of about 1% at ten million keys.
BLOOM_FILTER_WORDS = 1 << 21


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows whose key is in `keys_df`, without shuffling `df`.

    Use this before joining a delivery to a large table, so the table is only scanned. The keys are broadcast as a
    bounded-size Bloom filter, never directly, because Spark greatly underestimates one column of a wide table.
    """
    if fits_broadcast(df):
        return df
    digest = _key_digest(df, keys_df.columns)
    might_match = (_word(digest) == F.col("_word")) & _might_contain(
        F.col("_bits"), digest
    )
    return df.join(_build_bloom_filter(keys_df.select(digest)), might_match, "semi")


def with_bloom_flag(
    df: DataFrame, flag_col: str, digest: Column, digests_df: DataFrame
) -> DataFrame:
    """Add `flag_col`, which is true if the row's 64-bit `digest` is in `digests_df`. False positives are possible.

    `df` is not shuffled, so unflagged rows can bypass a join or window that would not change them.
    """
    row_digest = F.col("_digest")
    joined_df = df.withColumn("_digest", digest).join(
        _build_bloom_filter(digests_df), _word(row_digest) == F.col("_word"), "left"
    )
    return joined_df.select(
        *df.columns,
        _might_contain(F.coalesce("_bits", F.lit(0)), row_digest).alias(flag_col)
    )


def split_by_digest(
    df: DataFrame, digest: Column, digests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into definite non-matches and possible matches against `digests_df`. Each result rescans `df`."""
    flagged_df = with_bloom_flag(df, "_listed", digest, digests_df)
    return flagged_df.filter("NOT _listed").drop("_listed"), flagged_df.filter(
        "_listed"
    ).drop("_listed")


def find_duplicate_digests(digests_df: DataFrame) -> DataFrame:
    """Materialize the `digest` and `count` of each duplicate value in a single-column DataFrame."""
    return materialize(
        digests_df.toDF("digest").groupBy("digest").count().filter(F.col("count") > 1)
    )


def _key_digest(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in key_cols)
    )


def _build_bloom_filter(digests_df: DataFrame) -> DataFrame:
    digest = F.col("digest")
    by_word = digests_df.toDF("digest").groupBy(_word(digest).alias("_word"))
    return F.broadcast(by_word.agg(F.bit_or(_bloom_mask(digest)).alias("_bits")))


def _word(digest: Column) -> Column:
    return digest.bitwiseAND(BLOOM_FILTER_WORDS - 1)


def _bloom_mask(digest: Column) -> Column:
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(digest, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)


def _might_contain(word: Column, digest: Column) -> Column:
    return _bloom_mask(digest).bitwiseAND(F.bitwise_not(word)) == 0


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in `existing_df`. Scans all existing keys but shuffles only possible matches."""
    candidate_keys = prefilter_by_keys(
        existing_df.select(*key_cols), df.select(*key_cols)
    )
    # Deduplicate keys, which can repeat without bound. Force sort-merge, or Spark underestimates and broadcasts hashes.
    return df.join(candidate_keys.distinct().hint("merge"), list(key_cols), "left_anti")


def sparse_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Left or anti join a persisted `left_df`, shuffling only possible matches and never broadcasting the join keys."""
    right_candidates = prefilter_by_keys(right_df, left_df.select(*key_cols))
    if fits_broadcast(left_df):
        return left_df.join(right_candidates.hint("merge"), list(key_cols), how)
    right_candidates = materialize(right_candidates)
    digest = _key_digest(left_df, key_cols)
    unmatched_df, left_candidates = split_by_digest(
        left_df, digest, right_candidates.select(digest)
    )
    return union_by_name(
        [
            left_candidates.join(right_candidates.hint("merge"), list(key_cols), how),
            unmatched_df,
        ]
    )


def max_key(df: DataFrame, key_col: str) -> Column:
    """Return the maximum key as a scalar subquery, with a lower bound of 0."""
    return df.agg(F.greatest(F.max(key_col), F.lit(0))).scalar()


def generate_surrogate_key(offset: Column | int) -> Column:
    """Generate unique keys greater than `offset`, increasing in row order with gaps between partitions.

    Each task numbers its own rows, which avoids a single-task bottleneck. The keys are only stable once written.
    """
    return F.monotonically_increasing_id() + offset + 1
