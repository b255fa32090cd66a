"""Test generic operators against brute-force results and check partition balance under key skew."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import get_query_plan, collect_sorted_rows
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.keys import (
    filter_new_rows,
    generate_surrogate_key,
    max_key,
    prefilter_by_keys,
)
from tillhouse.operators.lookup import filter_by_existing_keys, lookup_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.running import running_min, running_sum, with_median_values
from tillhouse.operators.sizing import cluster_for_write, spread


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows: a third with hot key 7, a third with null keys, and the rest spread over keys below 2,000."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 2000)
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def members(spark):
    return spark.range(1500).selectExpr("id AS key", "-id AS attribute")


@pytest.fixture
def fixed_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_without_broadcast_matches_plain_join(
    no_broadcasts, skewed, members, how
):
    columns = ("id", "key", "attribute")
    joined_df = lookup_join(skewed, {"key": members}, spread_by="id", how=how)
    assert sorted(joined_df.columns) == sorted(columns)
    assert collect_sorted_rows(joined_df, *columns) == collect_sorted_rows(
        skewed.join(members, "key", how), *columns
    )


def test_lookup_without_broadcast_balances_hot_and_null_keys(
    no_broadcasts, fixed_partitions, skewed, members
):
    joined_df = lookup_join(skewed, {"key": members}, spread_by="id")
    partition_sizes = Counter(
        partition_id
        for [partition_id] in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.2 * 30_000 / 8


def test_lookup_broadcasts_only_small_tables(spark, skewed, members):
    assert "hashpartitioning" not in get_query_plan(
        lookup_join(skewed, {"key": members}, spread_by="id")
    )
    assert "SortMergeJoin" in get_query_plan(
        lookup_join(skewed, {"key": spark.range(10**10).toDF("key")}, spread_by="id")
    )


def test_filter_by_existing_keys_avoids_shuffle_with_large_lookup(spark, skewed):
    large_lookup_df = spark.range(10, 2_000_000).toDF("key")
    filtered_df = filter_by_existing_keys(skewed, large_lookup_df, spread_by="id")
    assert "hashpartitioning" not in get_query_plan(filtered_df)
    assert collect_sorted_rows(filtered_df, "id", "key") == collect_sorted_rows(
        skewed.filter("key >= 10")
    )


def test_first_per_key_drops_rows_before_the_shuffle(skewed):
    deduplicated_df = first_per_key(skewed, ["key"], ["id"])
    assert "row_number(), 1, Partial" in get_query_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df, "key", "id") == collect_sorted_rows(
        skewed.groupBy("key").agg(F.min("id"))
    )


def test_spread_repartitions_only_small_inputs(spark):
    assert "Exchange" in get_query_plan(spread(spark.range(10**6), "id"))
    assert "Exchange" not in get_query_plan(spread(spark.range(10**10), "id"))


def test_only_large_writes_are_clustered(spark, fixed_partitions, skewed):
    assert cluster_for_write(skewed, "key", source=skewed) is skewed
    key_partitions = (
        cluster_for_write(skewed, "key", source=spark.range(10**10))
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert (
        len(set(key_partitions))
        == len({key for key, _ in key_partitions})
        > len({partition_id for _, partition_id in key_partitions})
        > 1
    )


def test_filter_new_rows_uses_broadcast_semi_join_for_small_batches(spark):
    existing_df = spark.range(3_000_000).selectExpr("id % 1000 AS id")
    new_df = filter_new_rows(spark.range(998, 1002), existing_df, ["id"])
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(new_df)
    assert collect_sorted_rows(new_df) == [(1000,), (1001,)]


def test_prefilter_by_keys_avoids_shuffle_join_for_large_key_sets(spark, no_broadcasts):
    filtered_df = prefilter_by_keys(
        spark.range(1_000_000), spark.range(0, 1_000_000, 20).selectExpr("int(id)")
    )
    assert (
        filtered_df.filter("id % 20 = 0").count() == 50_000
        and filtered_df.count() < 50_500
    )
    assert "SortMergeJoin" not in get_query_plan(filtered_df)


def test_surrogate_keys_are_unique_and_increase_across_partitions(
    spark, fixed_partitions
):
    df = spark.range(5000).select(F.xxhash64("id").alias("id")).orderBy("id")
    keys = [
        key
        for _, key in collect_sorted_rows(
            df.withColumn(
                "key", generate_surrogate_key(max_key(spark.range(100), "id"))
            )
        )
    ]
    assert keys == sorted(set(keys))
    assert keys[0] == 100


@pytest.mark.parametrize(("operator", "fold"), [(running_sum, sum), (running_min, min)])
def test_running_aggregates_carry_over_between_slices(
    spark, fixed_partitions, monkeypatch, operator, fold
):
    monkeypatch.setattr("tillhouse.operators.running.ROWS_PER_SLICE", 50)
    rng = random.Random(3)
    rows = [
        {
            "group": rng.choice((None, "hot", "hot", "cold")),
            "at": position,
            "value": rng.choice((None, 900 - position, 950)),
        }
        for position in range(900)
    ]

    def aggregate_non_null(*values: int | None) -> int | None:
        non_null_values = [value for value in values if value is not None]
        return fold(non_null_values) if non_null_values else None

    expected = []
    for group in (None, "hot", "cold"):
        group_rows = [row for row in rows if row["group"] == group]
        running_values = list(
            accumulate((row["value"] for row in group_rows), aggregate_non_null)
        )
        expected += [
            (row["at"], running_value, running_values[-1])
            for row, running_value in zip(group_rows, running_values)
        ]
    result_df = operator(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        ["group"],
        ["at"],
        F.col("value"),
    )
    assert collect_sorted_rows(result_df, "at", "running", "overall") == sorted(
        expected
    )


def test_medians_are_exact(spark, fixed_partitions):
    rng = random.Random(4)
    groups = {
        size: [float(rng.randint(-size, size)) for _ in range(size)]
        for size in (*range(9), 1000, 1001)
    }
    rows = [
        {"size": size, "value": value}
        for size, values in groups.items()
        for value in (*values, None)
    ]
    counts_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .groupBy("size", "value")
        .count()
    )
    medians_df = (
        with_median_values(counts_df, ["size"], "value", "count")
        .groupBy("size")
        .agg(F.avg("middle"))
    )
    assert collect_sorted_rows(medians_df) == [
        (size, statistics.median(values) if values else None)
        for size, values in groups.items()
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark, no_broadcasts):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            find_component_roots(
                spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
            )
        )
        == expected
    )
