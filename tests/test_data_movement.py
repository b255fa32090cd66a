"""Tests for shuffle volume, broadcasts and recomputation on large inputs. All sales data is synthetic."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    with_file_lineage,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    make_staging_row,
    write_tables,
)
from tillhouse.operators.keys import prefilter_by_keys
from tillhouse.operators.packing import pack_text_columns, unpack_text_columns
from tillhouse.operators.sizing import cluster_for_write
from tillhouse.plans import queries as plans
from tillhouse.plans.run import refresh_staging_and_mart
from tillhouse.profiling.dependencies import discover_functional_dependencies
from tillhouse.quality.lineage import reconcile_delivered_records
from tillhouse.schema import HOLIDAYS, SALES_CLEAN, SALES_RAW, Table
from tillhouse.sources import raw
from tillhouse.sources.raw import land
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

NUM_SALES = 2000
TEXT_BYTES = 4096
# Lower bound on the bytes written by one shuffle of all sales.
TOTAL_SALES_BYTES = NUM_SALES * TEXT_BYTES


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's stage metrics, populated on exit: `shuffled` and `collected` bytes, and `shuffled_rows`."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), collected=stage.resultSize()
            )
            metrics.update(shuffled_rows=stage.shuffleWriteRecords())


def incompressible_text(length: int) -> Column:
    """Build a string column that is unique per `id` and compresses poorly."""
    return F.expr(
        f"array_join(transform(sequence(1, {length // 128}), part -> sha2(concat(id, ' ', part), 512)), '')"
    )


def make_wide_records(
    ids_df: DataFrame, source_file: str = "a.csv", **overrides: str | None
) -> DataFrame:
    """Build one raw record with a long promotion name for each `id`."""
    constant_cols = {
        name: F.lit(value).cast("string")
        for name, value in make_record(0, **overrides).items()
    }
    unique_cols = {
        "transaction_id": F.expr("concat('sale-', id)"),
        "promotion_name": incompressible_text(TEXT_BYTES),
    }
    lineage_cols = {
        "source_file": F.lit(source_file),
        "source_line_no": F.col("id") + 2,
        "ingested_at": F.lit(NOON),
    }
    return ids_df.select(
        *(
            value.alias(name)
            for name, value in (lineage_cols | constant_cols | unique_cols).items()
        )
    )


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    """Write raw data for three files: all sales, five duplicates, and five corrections with a product name alias."""
    folder = tmp_path_factory.mktemp("wide")
    corrections_df = make_wide_records(
        spark.range(5, 10), "c.csv", quantity="3", product_name="Tea pot"
    )
    raw_df = (
        make_wide_records(spark.range(NUM_SALES))
        .union(make_wide_records(spark.range(5), "b.csv"))
        .union(corrections_df)
    )
    raw_df.coalesce(4).write.parquet(f"{folder}/sales_raw.parquet")
    return write_tables(
        folder,
        {
            HOLIDAYS: [],
            SALES_CLEAN: [
                make_staging_row(1),
                make_staging_row(2, transaction_id="sale-7"),
            ],
        },
    )


def test_prefilter_does_not_collect_keys_with_underestimated_size(spark):
    keys_df = spark.range(5000).select(incompressible_text(1024).alias("key"))
    with traffic(spark) as metrics:
        assert (
            prefilter_by_keys(
                spark.range(2_000_000).selectExpr("string(id) AS key"), keys_df
            ).count()
            < 100
        )
    assert 0 < metrics["collected"] < 1_000_000


def test_landing_reads_each_delivered_record_once(spark, warehouse, no_broadcasts):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    warehouse.create(SALES_RAW)
    land(warehouse, make_wide_records(spark.range(10)))
    assert (
        land(
            warehouse,
            make_wide_records(
                spark.range(30, numPartitions=1).mapInArrow(count_reads, "id long")
            ),
        ).rows
        == 20
    )
    assert rows_read.value == 30


def test_three_load_attempts_avoid_full_shuffle_of_raw_or_staging(
    spark, location, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "200k")
    with traffic(spark) as metrics:
        counts = collect_sorted_rows(plans.warehouse_restart(spark, location))
    assert ("raw", NUM_SALES + 5, NUM_SALES + 5, NUM_SALES + 5, 0) in counts and (
        "fact_sales",
        0,
        NUM_SALES,
        NUM_SALES,
        0,
    ) in counts
    assert 0 < metrics["shuffled"] < TOTAL_SALES_BYTES * 1.5


def test_stored_hashes_compress_to_about_half_size(spark, warehouse, tmp_path):
    table = Table("hashes", "raw", {"hash": "string"})
    warehouse.replace(
        table,
        spark.range(NUM_SALES, numPartitions=1).select(
            incompressible_text(128).alias("hash")
        ),
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.6 * NUM_SALES * 128
    )


def test_upsert_does_not_collect_keys_or_shuffle_unchanged_rows(
    spark, warehouse, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "3m")
    table = Table("notes", "staging", {"key": "string", "text": "string"})
    warehouse.replace(
        table,
        spark.range(NUM_SALES).select(
            incompressible_text(128).alias("key"),
            incompressible_text(TEXT_BYTES).alias("text"),
        ),
    )
    incoming_df = spark.range(NUM_SALES - 5, 7 * NUM_SALES).select(
        incompressible_text(128).alias("key"), F.lit("new").alias("text")
    )
    with traffic(spark) as metrics:
        assert warehouse.upsert(table, incoming_df, ["key"]).updated == 5
    assert collect_sorted_rows(
        warehouse.read(table).groupBy(F.length("text")).count()
    ) == [
        (3, 6 * NUM_SALES + 5),
        (TEXT_BYTES, NUM_SALES - 5),
    ]
    assert (
        metrics["collected"] < 6 * NUM_SALES * 128
        and metrics["shuffled"] < TOTAL_SALES_BYTES
    )


def test_computes_merge_actions_without_shuffling_inserted_rows(
    spark, location, no_broadcasts
):
    with traffic(spark) as metrics:
        merged_rows = plans.upsert_staging(spark, location).collect()
    assert Counter(row.merge_action for row in merged_rows) == {
        "inserted": NUM_SALES - 1,
        "updated": 1,
        "kept": 1,
    }
    assert 0 < metrics["shuffled"] < TOTAL_SALES_BYTES / 2


def test_dependency_discovery_does_not_shuffle_rows_with_unique_keys(spark):
    records_df = spark.range(NUM_SALES).select(
        F.lit("a.csv").alias("source_file"),
        F.col("id").alias("source_line_no"),
        F.expr("string(greatest(id, 3))").alias("invoice"),
        F.expr(
            "CASE id WHEN 0 THEN 'X-Ray' WHEN 1 THEN ' x-ray' WHEN 2 THEN 'XX' END"
        ).alias("brand"),
        incompressible_text(TEXT_BYTES).alias("note"),
    )
    with traffic(spark) as metrics:
        actual = collect_sorted_rows(
            discover_functional_dependencies(
                records_df, ["invoice"], ["invoice", "note", "brand"]
            ).drop("confidence")
        )
    assert actual == [
        ("invoice", "brand", 3, 1, 1),
        ("invoice", "note", NUM_SALES, NUM_SALES - 3, 3),
    ]
    assert 0 < metrics["shuffled"] < TOTAL_SALES_BYTES / 2


def test_incremental_transform_does_not_shuffle_unchanged_rows(
    spark, location, no_broadcasts
):
    with traffic(spark) as metrics:
        staged_rows = plans.transform_new_files_only(spark, location).collect()
    outcomes = Counter(
        (row.merge_action, row.batch_id, row.quantity, row.product_name)
        for row in staged_rows
    )
    assert outcomes == {
        ("kept", 1, 2, "Teapot"): NUM_SALES - 5,
        ("corrected", 2, 3, "Teapot"): 5,
    }
    assert 0 < metrics["shuffled"] < TOTAL_SALES_BYTES / 2


def test_landing_deduplicates_resent_records_without_shuffling_payloads(
    spark, warehouse, no_broadcasts
):
    warehouse.create(SALES_RAW)
    land(warehouse, make_wide_records(spark.range(NUM_SALES)))
    duplicates_df = make_wide_records(spark.range(NUM_SALES, NUM_SALES + 2), "c.csv")
    resent_df = (
        make_wide_records(spark.range(NUM_SALES + 1), "b.csv")
        .union(duplicates_df)
        .union(duplicates_df)
    )
    with traffic(spark) as metrics:
        landed_df = warehouse.read(SALES_RAW, land(warehouse, resent_df).paths)
    assert collect_sorted_rows(landed_df, "source_file", "source_line_no") == [
        ("b.csv", NUM_SALES + 2),
        ("c.csv", NUM_SALES + 3),
    ]
    assert 0 < metrics["shuffled"] < TOTAL_SALES_BYTES / 10


def test_landing_writes_unpacked_columns_only_to_raw_table(
    spark, warehouse, no_broadcasts, monkeypatch
):
    column_counts = []
    monkeypatch.setattr(
        raw,
        "materialize",
        lambda df: column_counts.append(len(df.columns)) or materialize(df),
    )
    warehouse.create(SALES_RAW)
    raw_df = make_wide_records(spark.range(5), store_name="", customer_name=None)
    land(warehouse, raw_df)
    assert collect_sorted_rows(
        warehouse.read(SALES_RAW), *raw_df.columns
    ) == collect_sorted_rows(raw_df)
    assert max(column_counts) < 10


def test_pack_unpack_round_trip_preserves_bytes(spark):
    # Synthetic edge cases: null, empty string, packing markers, an emoji, and each byte of a UTF-8 umlaut.
    hex_value = F.explode(
        F.lit([None, "", "61", "1F", "1E", "611F62", "0A", "F09F8CBF", "C3", "A4"])
    )
    pairs_df = (
        spark.range(1)
        .withColumn("left_hex", hex_value)
        .withColumn("right_hex", hex_value)
    )
    text_df = pairs_df.withColumns(
        {side: F.unhex(f"{side}_hex").cast("string") for side in ("left", "right")}
    )
    unpacked_df = unpack_text_columns(
        materialize(pack_text_columns(text_df, ["left", "right"])), ["left", "right"]
    )
    assert (
        unpacked_df.filter(
            "hex(`left`) <=> left_hex AND hex(`right`) <=> right_hex"
        ).count()
        == unpacked_df.count()
        == 100
    )


def test_landing_hashes_stored_records_only_for_duplicate_candidates(
    spark, location, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    warehouse = Warehouse(spark, location).branch([SALES_RAW])
    with traffic(spark) as metrics:
        assert (
            land(
                warehouse,
                make_wide_records(spark.range(NUM_SALES - 5, NUM_SALES + 3), "d.csv"),
            ).rows
            == 3
        )
    assert 0 < metrics["shuffled_rows"] < NUM_SALES / 10


def test_landing_matches_unhashed_records_by_computed_hash_regardless_of_id(
    spark, tmp_path, no_broadcasts
):
    stored = [
        make_record(1, transaction_id=None),
        make_record(2, transaction_id="a\x1fb", invoice_number="c"),
    ]
    resent = [
        make_record(1, transaction_id=""),
        make_record(2, transaction_id="a", invoice_number="b\x1fc"),
    ]
    warehouse = Warehouse(
        spark, write_tables(tmp_path, {SALES_RAW: with_file_lineage("a.csv", *stored)})
    )
    result = land(
        warehouse,
        make_raw_df(
            spark,
            with_file_lineage("b.csv", *resent, make_record(2, transaction_id="a")),
        ),
    )
    assert collect_sorted_rows(
        warehouse.read(SALES_RAW, result.paths), "source_line_no"
    ) == [(4,)]


def test_parity_audit_compares_versions_only_for_multi_version_sales(
    spark, warehouse, configure
):
    def with_long_ids(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"transaction_id": F.col("promotion_name"), "promotion_name": F.lit("Sale")}
        )

    raw_df = with_long_ids(
        make_wide_records(spark.range(NUM_SALES)).union(
            make_wide_records(spark.range(5), "b.csv", quantity="3")
        )
    )
    warehouse.create(SALES_RAW)
    land(warehouse, raw_df)
    refresh_staging_and_mart(warehouse)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with traffic(spark) as metrics:
        actual = collect_sorted_rows(
            reconcile_delivered_records(raw_df, warehouse),
            "source_file",
            "superseded",
            "fact_rows",
            "passed",
        )
    assert actual == [("a.csv", 5, NUM_SALES - 5, True), ("b.csv", 0, 5, True)]
    # Joining the fact table to staging shuffles every transaction ID twice.
    assert 0 < metrics["shuffled"] < TOTAL_SALES_BYTES * 2.5


def test_clustering_short_strings_shuffles_fewer_bytes_than_rebalance(spark):
    text_exprs = (
        f"nullif(left(md5(concat(id, ' ', {n})), pmod(hash(id, {n}), 12)), '0') AS text_{n}"
        for n in range(20)
    )
    df = spark.range(NUM_SALES, numPartitions=1).selectExpr(
        *text_exprs, "id % 3 AS day"
    )
    with traffic(spark) as baseline_metrics:
        expected = collect_sorted_rows(df.hint("rebalance", "day"))
    with traffic(spark) as metrics:
        assert (
            collect_sorted_rows(
                cluster_for_write(df, "day", source=spark.range(10**10))
            )
            == expected
        )
    assert 0 < metrics["shuffled"] < baseline_metrics["shuffled"] * 0.75


def test_version_comparison_does_not_shuffle_rows_that_only_need_alias_resolution(
    spark, tmp_path, no_broadcasts
):
    num_alias_rows = NUM_SALES * 2 // 5
    raw_df = make_wide_records(spark.range(num_alias_rows), product_name="Tea pot")
    raw_df = raw_df.union(make_wide_records(spark.range(num_alias_rows, NUM_SALES)))
    raw_df.union(
        make_wide_records(spark.range(5), "b.csv", quantity="3")
    ).write.parquet(f"{tmp_path}/sales_raw.parquet")
    with traffic(spark) as metrics:
        staged_df = plans.transform_to_staging(spark, str(tmp_path))
    assert collect_sorted_rows(
        staged_df.groupBy("product_name", "quantity").count()
    ) == [("Teapot", 2, NUM_SALES - 5), ("Teapot", 3, 5)]
    # Without broadcast joins, resolving store, supplier and product names takes one shuffle each.
    assert 0 < metrics["shuffled"] < num_alias_rows * TEXT_BYTES * 3.6
