"""Skew-aware many-to-one lookup joins."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import estimated_bytes, fits_broadcast
from tillhouse.sources.scratch import materialize

# A key with at least this fraction of the rows is hot, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.005
# Salts are hash partitioned, so too few of them would fill the partitions unevenly.
MIN_SALTS = 256
# Lookup tables up to this on-disk size per partition use a shuffle hash join, which avoids a sort.
HASHED_BYTES = 8 << 20


def lookup_join(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to each table in `lookups`, a mapping of join key to lookup table. `how` is left or inner.

    Small lookup tables are broadcast. Larger ones use a shuffle join in which hot and null keys are salted
    across all partitions by `spread_by`, which must vary among rows with the same key.
    """
    broadcast_keys = [
        key for key, lookup_df in lookups.items() if fits_broadcast(lookup_df)
    ]
    joined_df = df
    # Run the shuffle joins first, while the rows are still narrow.
    for key, lookup_df in lookups.items():
        if key not in broadcast_keys:
            joined_df = _salted_join(
                joined_df,
                lookup_df,
                _find_hot_keys(df, key),
                F.xxhash64(spread_by),
                how,
            )
    for key in broadcast_keys:
        joined_df = joined_df.join(F.broadcast(lookups[key]), key, how)
    return joined_df


def filter_by_existing_keys(
    df: DataFrame, keys_df: DataFrame, spread_by: Column | str
) -> DataFrame:
    """Return rows whose key is in the single-column `keys_df`. Optimized for inputs where nearly all rows match.

    If `keys_df` is too large to broadcast, the few missing keys are broadcast instead, which avoids shuffling full rows.
    """
    [key] = keys_df.columns
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    missing_keys = (
        df.select(key)
        .distinct()
        .join(keys_df, key, "left_anti")
        .withColumn("_missing", F.lit(True))
    )
    flagged_df = lookup_join(
        df.dropna(subset=key), {key: materialize(missing_keys)}, spread_by
    )
    return flagged_df.filter(F.isnull("_missing")).drop("_missing")


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Find a bounded superset of the hot keys in one pass over the key column.

    False positives depend on row order, so the result is materialized: both sides of the join must see the same keys.
    """
    frequent_items = df.select(key).dropna().stat.freqItems([key], HOT_KEY_FRACTION)
    return materialize(
        frequent_items.select(F.explode(frequent_items.columns[0]).alias(key))
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame, row_hash: Column, how: str
) -> DataFrame:
    [key] = hot_keys.columns
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_factor = max(num_partitions, MIN_SALTS)
    hot_flags = F.broadcast(hot_keys.withColumn("_hot", F.lit(True)))
    num_salts = F.when(F.col("_hot") | F.col(key).isNull(), salt_factor).otherwise(1)
    salted_df = df.join(hot_flags, key, "left").withColumn(
        "_salt", F.pmod(row_hash, num_salts).cast("int")
    )
    replicated_df = lookup_df.join(hot_flags, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if estimated_bytes(lookup_df) <= num_partitions * HASHED_BYTES:
        replicated_df = replicated_df.hint("shuffle_hash")
    return (
        salted_df.drop("_hot")
        .join(replicated_df.drop("_hot"), [key, "_salt"], how)
        .drop("_salt")
    )
