"""SimHash near-duplicate detection: bucket fingerprints by Golay-code keys, then verify their Hamming distance."""

from collections.abc import Iterator
from itertools import combinations, count, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.columns import unique_column_names, cast_to_stored_type
from tillhouse.llm.golay import MAX_DISTANCE, fuzzy_keys
from tillhouse.llm.groups import SpanningForest, with_component_id, with_group
from tillhouse.llm.tasks import map_texts, rebatch_by_key
from tillhouse.llm.words import WHITESPACE_TOKENIZER
from tillhouse.operators.ranking import first_per_key
from tillhouse.sources.scratch import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BUCKET = 512
SHINGLE_BATCH_SIZE = (1 << 16) - 1
# Any three of a fingerprint's 16 hex digits belong to one of the 140 quadruples whose positions XOR to zero.
_QUADRUPLES = [
    (a, b, c, d) for a, b, c, d in combinations(range(16), 4) if a ^ b ^ c ^ d == 0
]
_BLANKING_MASKS = ~np.bitwise_or.reduce(
    15 << 4 * np.array(_QUADRUPLES, np.int64), axis=1
)


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. A text shorter than `shingle_words`
    is treated as a single shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        lambda texts: [_fingerprint(text, shingle_words) for text in texts],
        "bigint",
        text,
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    shifted = [
        islice(words, i, None)
        for i, words in enumerate(tee(WHITESPACE_TOKENIZER.words(text), shingle_words))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    if not num_shingles and (
        normalized_text := b" ".join(WHITESPACE_TOKENIZER.words(text))
    ):
        return (
            np.uint64(xxh64_intdigest(normalized_text, HASH_SEED)).view(np.int64).item()
        )
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the connected component) for each row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits (0 to 3), with no false negatives.
    Texts are read once and never shuffled, and fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0 and are linked like any other. Grouping depends only on the text, so
    duplicate rows share a group and rows with a null id are grouped too. `component_id` is null only if every id in
    the group is null. Other input columns are ignored, and empty input produces empty output.
    """
    grouped = materialize(
        _assign_groups(docs, shingle_words, max_distance, max_bucket).drop("identity")
    )
    return with_component_id(grouped, "doc_id").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Keep exactly one unchanged row from each of the `near_duplicate_groups`: the smallest id, with nulls last.

    Ties are broken by a hash of the row's values.
    """
    key_col, row_col = unique_column_names(docs, "identity", "row")
    grouped = _assign_groups(docs, shingle_words, max_distance, max_bucket)
    min_keys = materialize(
        grouped.groupBy("group").agg(F.min("identity").alias(key_col)).select(key_col)
    )
    packed = docs.select(
        cast_to_stored_type(_identity(), min_keys, key_col),
        F.struct("*").alias(row_col),
    )
    tie_breaker = F.xxhash64(F.col(row_col).dropFields("text").cast("string"))
    return (
        first_per_key(packed, [key_col], [tie_breaker])
        .join(min_keys, key_col, "left_semi")
        .select(f"{row_col}.*")
    )


def _identity() -> Column:
    """Build a key that distinguishes rows by id and text, and sorts by id with nulls last."""
    digest = F.xxhash64("text", F.isnull("text"))
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", digest.alias("digest")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    node = fingerprint("text", shingle_words).alias("node")
    members = materialize(docs.select("doc_id", _identity().alias("identity"), node))
    return with_group(
        members,
        "doc_id",
        find_spanning_edges(members.select("node"), max_distance, max_bucket),
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges that form the same connected components as all fingerprint pairs within `max_distance`.

    The input has a single column. Fingerprints in a bucket are compared in one task, which emits a spanning forest
    instead of all pairs. Buckets larger than `max_bucket` are rekeyed by masking four hex digits of each fingerprint,
    using 140 masks that cover any three differing bits. A rekeyed bucket holds at most 65,536 fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys guarantee distances from 0 to {MAX_DISTANCE} only")
    # Set the partition count explicitly, or AQE would coalesce these small partitions just before they grow 47-fold.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = (
        fingerprints.toDF("fingerprint")
        .distinct()
        .repartition(num_partitions, F.xxhash64("fingerprint"))
    )
    keyed = distinct.mapInArrow(_add_bucket_keys, "key bigint, fingerprint bigint")
    hot_keys = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > max_bucket).select("key")
    )
    if not hot_keys.isEmpty():
        hot_fingerprints = (
            keyed.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
        )
        with_masks = hot_fingerprints.withColumn(
            "mask", F.explode(F.lit(_BLANKING_MASKS))
        )
        masked_fingerprint = F.col("fingerprint").bitwiseAND(F.col("mask"))
        rekeyed = with_masks.select(
            F.xxhash64(masked_fingerprint, "mask").alias("key"), "fingerprint"
        )
        keyed = keyed.join(hot_keys, "key", "left_anti").union(rekeyed)
    buckets = keyed.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node bigint, other bigint",
    )


def _add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(fuzzy_keys(batch["fingerprint"].to_numpy())), ["key", "fingerprint"]
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forest = SpanningForest()
    for batch in rebatch_by_key(batches, "key"):
        keys = batch["key"]
        fingerprints = batch["fingerprint"]
        idx = np.arange(len(keys))
        for lag in count(1):
            idx = idx[idx >= lag]
            idx = idx[keys[idx] == keys[idx - lag]]
            if not len(idx):
                break
            match_idx = idx[
                np.bitwise_count(
                    (fingerprints[idx] ^ fingerprints[idx - lag]).view(np.uint64)
                )
                <= max_distance
            ]
            forest.add(fingerprints[match_idx], fingerprints[match_idx - lag])
    yield pa.record_batch(list(forest.links()), ["node", "other"])
