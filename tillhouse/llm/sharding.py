"""Range-partition documents into size-balanced shards, using splitters from size-weighted samples of a sort key."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_bounds, change_mask
from tillhouse.llm.columns import unique_column_names
from tillhouse.llm.tasks import encode_utf8
from tillhouse.sources.scratch import materialize

SAMPLES_PER_RANGE = 16
# A key's low bits come from the id and the rest from the text, so duplicate texts sort together but stay distinct.
ID_BITS = (1 << 24) - 1


@dataclass(frozen=True)
class _RangeStats:
    """Exact statistics for the non-empty ranges, in key order."""

    first_key: np.ndarray
    last_key: np.ndarray
    size: np.ndarray
    rows: np.ndarray


def stored_size() -> Column:
    """Return the UTF-8 byte length of the text, plus one byte for a terminator."""
    return F.octet_length(encode_utf8()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    max_range_bytes: int = 512 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot`, the document's contiguous zero-based position within its shard.

    The key space is split at the quantiles of a size-weighted sample of documents. Exact range sizes are then
    computed, and oversized ranges are resampled and split again. Each shard consists of consecutive ranges, and
    deviates from the mean size by at most `tolerance` times the mean or by the largest document, whichever is greater.
    Tasks sort ranges of at most `max_range_bytes` rather than whole shards, and only a few keys per range are
    collected. Identical texts share a shard unless their range is oversized. The result is independent of partitioning.

    Null texts are treated as empty, and null ids are sharded like any other. Rows with the same id and text stay
    together like one large document, but each gets its own slot. With fewer documents than shards, some or all shards
    are empty. Existing `shard` and `slot` columns are replaced, and all other columns pass through.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    sort_key = F.xxhash64(F.lit(seed), encode_utf8()).bitwiseAND(~ID_BITS) + F.xxhash64(
        "doc_id"
    ).bitwiseAND(ID_BITS)
    key_sizes = materialize(
        docs.select(sort_key.alias("key"), stored_size().alias("size"))
    )
    total_bytes = key_sizes.agg(F.sum("size")).first()[0]
    if not total_bytes:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})

    ranges = _build_balanced_ranges(
        key_sizes, min(tolerance * total_bytes / num_shards, max_range_bytes)
    )
    midpoints = np.cumsum(ranges.size) - ranges.size / 2
    shard_ids = (midpoints / total_bytes * num_shards).astype(np.int64)
    row_offsets = lengths_to_bounds(ranges.rows)[:-1]
    slot_offsets = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    key_col, range_col, rand_col = unique_column_names(docs, "key", "range", "draw")
    range_window = Window.partitionBy(range_col)
    # Re-sort each range in pseudorandom order so that readers do not see duplicate texts consecutively.
    shuffled = (
        docs.withColumn(key_col, sort_key)
        .withColumn(range_col, _range_index(ranges.first_key[1:], F.col(key_col)))
        .withColumn(
            rand_col,
            F.xxhash64(
                key_col, F.row_number().over(range_window.orderBy(key_col, "doc_id"))
            ),
        )
    )
    slot = (
        _array_literal(slot_offsets)[F.col(range_col)]
        + F.row_number().over(range_window.orderBy(rand_col))
        - 1
    )
    shard = _array_literal(shard_ids)[F.col(range_col)].cast("int")
    return shuffled.withColumns({"shard": shard, "slot": slot}).drop(
        key_col, range_col, rand_col
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _build_balanced_ranges(key_sizes: DataFrame, max_bytes: float) -> _RangeStats:
    """Split the key space into ranges that each hold at most `max_bytes` or a single key."""
    splitters = np.unique(
        _sample_splitters(key_sizes, max_bytes / 2, attempt=0) & ~ID_BITS
    )
    attempt = 0
    while True:
        ranges = _compute_range_stats(key_sizes, splitters)
        is_oversized = (ranges.size > max_bytes) & (ranges.first_key < ranges.last_key)
        if not is_oversized.any():
            return ranges
        attempt += 1
        to_split = key_sizes.filter(
            _array_literal(is_oversized)[
                _range_index(ranges.first_key[1:], F.col("key"))
            ]
            == 1
        )
        # Splitting off the last key guarantees progress even if the sample yields no useful splitter.
        new_splitters = [
            _sample_splitters(to_split, max_bytes / 4, attempt),
            ranges.last_key[is_oversized],
        ]
        splitters = np.unique(np.concatenate([splitters, *new_splitters]))


def _sample_splitters(
    key_sizes: DataFrame, range_bytes: float, attempt: int
) -> np.ndarray:
    """Sample splitter keys that are approximately `range_bytes` apart."""
    step_bytes = range_bytes / SAMPLES_PER_RANGE
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(attempt), "key"), 11) / 2.0**53
    # A sampled document has weight `step_bytes`, or its own size if it is large enough to always be sampled.
    sampled = key_sizes.filter(uniform * step_bytes < F.col("size"))
    table = (
        sampled.groupBy("key")
        .agg(F.sum(F.greatest("size", F.lit(int(step_bytes)))).alias("weight"))
        .toArrow()
    )
    keys, weights = (column.to_numpy() for column in table.sort_by("key").columns)
    bounds = lengths_to_bounds(weights)
    return keys[change_mask(bounds[:-1] // range_bytes) | (weights > range_bytes)]


def _compute_range_stats(key_sizes: DataFrame, splitters: np.ndarray) -> _RangeStats:
    aggregations = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    table = (
        key_sizes.groupBy(_range_index(splitters, F.col("key")).alias("range"))
        .agg(*aggregations)
        .toArrow()
    )
    return _RangeStats(
        *(column.to_numpy() for column in table.sort_by("range").columns[1:])
    )


def _range_index(splitters: np.ndarray, key: Column) -> Column:
    """Count the sorted splitters that are less than or equal to `key`, using binary search."""
    boundaries = _array_literal(splitters)
    strides = _array_literal(1 << np.arange(len(splitters).bit_length())[::-1])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, (index + stride - 1).cast("int")) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0).cast("long"), advance)


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(
        F.lit(json.dumps(values.astype(np.int64).tolist())), "array<bigint>"
    )
