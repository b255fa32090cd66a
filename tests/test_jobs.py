"""Integration tests for the jobs, covering repeated runs on one warehouse and failure handling."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, to_csv_text, to_feed_lines
from tests.support import (
    make_df,
    with_file_lineage,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    make_sale_id,
    write_tables,
)
from tillhouse import Settings, Warehouse
from tillhouse.cleansing import quarantine, staging
from tillhouse.mart.dates import build_calendar, easter_sunday, public_holidays
from tillhouse.mart.dimensions import ALL_DIMENSIONS, CUSTOMER
from tillhouse.mart.views import enriched
from tillhouse.operators import sizing
from tillhouse.plans import extract, load
from tillhouse.plans.extract import run_extract
from tillhouse.plans.ledger import open_batch
from tillhouse.plans.load import load_dimensions, load_fact, run_load
from tillhouse.plans.repair import KEY_REPAIRS, run_repair
from tillhouse.plans.replay import run_replay
from tillhouse.plans.run import (
    RejectedDeliveryError,
    refresh_staging_and_mart,
    load_delivery,
    load_folder,
)
from tillhouse.plans.setup import prepare
from tillhouse.plans.stored_settings import stop_pseudonymizing, read_stored_settings
from tillhouse.plans.transform import run_transform
from tillhouse.quality.constraints import check_declared_constraints
from tillhouse.quality.orphans import find_mart_orphans
from tillhouse.quality.validation import validate_mart
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_STORE,
    DIMENSIONS,
    DQ_RESULT,
    FACT_SALES,
    FEED_LINES,
    LOAD_BATCH,
    RAW_REJECTS,
    SALES_CLEAN,
    SALES_RAW,
    WAREHOUSE_TABLES,
)
from tillhouse.settings import SettingsError
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.raw import land
from tillhouse.sources.warehouse import EmptyLayerError


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Return all persisted sales data, including surrogate keys but excluding audit timestamps and batch IDs."""
    reopened = Warehouse(warehouse.spark, warehouse.location)
    audit_columns = ("batch_id", "ingested_at", "rejected_at", "loaded_at")
    tables = (SALES_RAW, RAW_REJECTS, SALES_CLEAN, *DIMENSIONS, FACT_SALES)
    return {
        table.name: collect_sorted_rows(reopened.read(table).drop(*audit_columns))
        for table in tables
    }


def make_delivery(spark, files: dict[str, str]) -> Delivery:
    return Delivery.from_lines(
        make_df(spark, FEED_LINES, to_feed_lines(files)), "delivery"
    )


@pytest.fixture
def taken_over(spark, tmp_path) -> Warehouse:
    """Return a warehouse branched from externally written edge-case tables."""
    return Warehouse(
        spark, write_tables(tmp_path / "given", generate_edge_case_tables(seed=1))
    ).branch()


def test_load_folder_builds_valid_star_schema_idempotently(spark, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    location = tmp_path / "warehouse"
    input_dir.mkdir()
    sales = [
        make_record(1),
        make_record(1),
        make_record(2, customer_id=None),
        make_record(3, transaction_date="never"),
    ]
    (input_dir / "a.csv").write_text(to_csv_text(sales, [*sales[0], "remark"]))
    (input_dir / "b.csv").touch()

    first_run = load_folder(spark, input_dir, location)
    warehouse = Warehouse(spark, location)
    assert collect_sorted_rows(
        warehouse.read(LOAD_BATCH).drop("started_at", "finished_at")
    ) == [(1, "inbox", 4, 2, 1, "succeeded")]
    assert (
        first_run.rows_landed,
        first_run.refused_files,
        first_run.unknown_member_rows["customer_key"],
    ) == (3, ["b.csv"], 1)
    assert first_run.mart_rows == {"dim_date": 1097, "fact_sales": 2} | {
        table.name: 2 for table in DIMENSIONS
    }
    assert "ignoring the columns remark" in caplog.text

    results_df = validate_mart(warehouse).union(
        check_declared_constraints(warehouse, WAREHOUSE_TABLES)
    )
    assert collect_sorted_rows(results_df.filter("NOT passed")) == []
    assert (
        warehouse.read(DQ_RESULT).select("dq_result_id").distinct().count()
        == results_df.count()
    )

    snapshot = snapshot_warehouse(warehouse)
    (input_dir / "resent.csv").write_text(to_csv_text(sales, list(reversed(sales[0]))))
    assert load_folder(spark, input_dir, location).rows_landed == 0
    assert snapshot_warehouse(warehouse) == snapshot


def test_incremental_loads_match_full_rebuild(spark, warehouse):
    def land_and_stage(*files: list[dict]) -> int:
        land(warehouse, make_raw_df(spark, *files))
        return run_transform(warehouse).staged

    prepare(warehouse)
    other_store_sales = [
        make_record(number, store_id="2", store_name="Hill Store")
        for number in range(10, 20)
    ]
    unnamed_product_sale = make_record(3, product_id="41", product_name=None)
    assert (
        land_and_stage(
            with_file_lineage(
                "b.csv",
                make_record(1),
                make_record(2),
                unnamed_product_sale,
                *other_store_sales,
            )
        )
        == 13
    )
    refresh_staging_and_mart(warehouse)

    # Only the correction is restaged; the unchanged duplicate is skipped.
    assert (
        land_and_stage(
            with_file_lineage("d.csv", make_record(1, quantity="5"), make_record(2))
        )
        == 1
    )
    # Five new sales update the store name on its three existing sales and backfill a missing product name.
    renamed_store_sales = [
        make_record(number, store_name="Dock Store", product_id="41")
        for number in range(4, 9)
    ]
    assert land_and_stage(with_file_lineage("e.csv", *renamed_store_sales)) == 8
    # A late-arriving file must not revert a correction, and a file resent with extra records must not reuse an ID.
    late_records = with_file_lineage(
        "c.csv", make_record(1, quantity="4", store_name=None)
    )
    land_and_stage(
        late_records,
        with_file_lineage(
            "d.csv", make_record(1, quantity="6", store_name=None), first_line=9
        ),
    )
    refresh_staging_and_mart(warehouse)

    assert collect_sorted_rows(
        warehouse.read(RAW_REJECTS), "source_line_no", "reason_code"
    ) == [(9, "DUPLICATE_KEY")]
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "transaction_id", "quantity"
    )[0] == (make_sale_id(1), 5)
    assert collect_sorted_rows(warehouse.read(DIM_STORE), "store_name") == [
        ("Dock Store",),
        ("Hill Store",),
        ("Unknown",),
    ]
    incremental_snapshot = snapshot_warehouse(warehouse)
    assert refresh_staging_and_mart(warehouse, rebuild=True).rows_staged == 18
    assert snapshot_warehouse(warehouse) == incremental_snapshot


def test_many_new_files_do_not_restage_existing_rows(spark, warehouse):
    def land_and_stage(numbers: range, batch_id: int) -> int:
        land(
            warehouse,
            make_raw_df(
                spark,
                *(
                    with_file_lineage(f"{number:05}.csv", make_record(number))
                    for number in numbers
                ),
            ),
        )
        return run_transform(warehouse, batch_id=batch_id).staged

    warehouse.create(SALES_RAW)
    assert (
        land_and_stage(range(1, 20, 2), 7),
        land_and_stage(range(0, 2002, 2), 8),
        land_and_stage(range(0), 9),
    ) == (10, 1001, 0)
    assert collect_sorted_rows(
        warehouse.read(SALES_CLEAN).groupBy("batch_id").count()
    ) == [(7, 10), (8, 1001)]


def test_incremental_load_upserts_only_affected_members_and_matches_rebuild(
    spark, warehouse, no_broadcasts
):
    def load_file(file_name: str, *records: dict) -> dict[str, tuple]:
        land(warehouse, make_raw_df(spark, with_file_lineage(file_name, *records)))
        run_transform(warehouse)
        return {
            row[0]: row[1:]
            for row in collect_sorted_rows(
                run_load(warehouse), "table_name", "rows_inserted", "rows_updated"
            )
        }

    warehouse.create(SALES_RAW)
    unrelated_sales = [
        make_record(number, customer_id=str(number), product_id=str(number))
        for number in range(100, 120)
    ]
    load_file(
        "a.csv",
        make_record(1),
        make_record(2, customer_loyalty_status="Silber"),
        *unrelated_sales,
    )
    # Reassign the sale that gave customer 30 Gold status to another customer.
    upsert_counts = load_file("b.csv", make_record(1, customer_id="31"))
    assert (
        upsert_counts["dim_customer"],
        upsert_counts["dim_product"],
        upsert_counts["fact_sales"],
    ) == ((1, 1), (0, 1), (0, 1))
    assert collect_sorted_rows(
        warehouse.read(DIM_CUSTOMER), "customer_id", "loyalty_status"
    )[1:3] == [(30, "Silber"), (31, "Gold")]
    incremental_snapshot = snapshot_warehouse(warehouse)
    run_load(warehouse, rebuild=True)
    assert snapshot_warehouse(warehouse) == incremental_snapshot


def test_source_ids_of_minus_one_do_not_overwrite_unknown_members(spark, warehouse):
    sentinel_id_sale = make_record(1, customer_id="-1", supplier_id="-1", store_id="-1")
    walk_in_sale = make_record(
        2, customer_id=None, product_id="41", supplier_id=None, store_id="-1"
    )
    load_delivery(
        warehouse,
        make_delivery(spark, {"a.csv": to_csv_text([sentinel_id_sale, walk_in_sale])}),
    )
    enriched_df = enriched(
        warehouse, ["customer_name", "loyalty_status", "supplier_name", "store_name"]
    )
    assert (
        collect_sorted_rows(enriched_df)
        == [("Walk-in", "Unknown", "Unknown", "Unknown")] * 2
    )


def test_batch_is_marked_failed_when_all_files_are_rejected(spark, warehouse):
    with pytest.raises(RejectedDeliveryError):
        load_delivery(
            warehouse, make_delivery(spark, {"a.csv": "", "b.csv": "only,this\n1,2"})
        )
    batches = collect_sorted_rows(
        warehouse.read(LOAD_BATCH), "status", "rows_extracted"
    )
    assert batches == [("failed: every file was refused: a.csv, b.csv", None)]


def test_settings_persist_and_pseudonymization_must_be_disabled_explicitly(
    spark, warehouse
):
    # The salt is synthetic test data.
    privacy_settings = Settings(
        quantity_outlier_threshold=1,
        pseudonymize_customers=True,
        pseudonym_salt="pepper",
    )
    warehouse.replace(
        SALES_RAW, make_raw_df(spark, with_file_lineage("a.csv", make_record(1)))
    )
    run_transform(warehouse, privacy_settings)
    assert read_stored_settings(Warehouse(spark, warehouse.location)) == replace(
        privacy_settings, pseudonym_salt=None
    )
    for incomplete_settings in (None, Settings()):
        with pytest.raises(SettingsError):
            run_transform(warehouse, incomplete_settings)
    assert collect_sorted_rows(
        warehouse.read(SALES_CLEAN).selectExpr("left(customer_name, 5)")
    ) == [("CUST-",)]
    stop_pseudonymizing(warehouse)
    run_transform(warehouse)
    assert collect_sorted_rows(
        warehouse.read(SALES_CLEAN), "customer_name", "dq_flags"
    ) == [("Ada Testperson", 2)]


def test_changed_settings_apply_to_existing_rows(spark, warehouse):
    prepare(warehouse)
    land(
        warehouse,
        make_raw_df(
            spark,
            with_file_lineage("a.csv", make_record(1, transaction_date="2027-01-02")),
        ),
    )
    refresh_staging_and_mart(warehouse)
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "date_key", "dq_flags") == [
        (-1, 0)
    ]

    new_settings = Settings(
        quantity_outlier_threshold=1,
        pseudonymize_customers=True,
        calendar_end=date(2027, 1, 2),
    )
    refresh_staging_and_mart(warehouse, new_settings)
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "date_key", "dq_flags") == [
        (20270102, 2)
    ]
    assert [
        name[:5]
        for [name] in collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "customer_name")
    ] == ["CUST-", "Walk-"]
    assert warehouse.read(DIM_DATE).count() == 1099


def test_surrogate_keys_are_stable_and_new_keys_exceed_existing_max(
    taken_over, configure, monkeypatch
):
    monkeypatch.setattr(sizing, "CLUSTER_FROM_BYTES", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_columns = {dim.table: (dim.id, dim.key) for dim in ALL_DIMENSIONS} | {
        FACT_SALES: ("transaction_id", "sale_key")
    }

    def read_key_mappings() -> dict:
        return {
            table: dict(collect_sorted_rows(taken_over.read(table), *columns))
            for table, columns in key_columns.items()
        }

    def find_fact_orphans() -> list[tuple]:
        return collect_sorted_rows(
            find_mart_orphans(taken_over).filter("reference LIKE 'fact%'"),
            "reference",
            "missing_key",
        )

    keys_before = read_key_mappings()
    orphans_before = find_fact_orphans()
    run_load(taken_over)
    keys_after = read_key_mappings()
    for table in key_columns:
        new_keys = [
            key
            for natural_key, key in keys_after[table].items()
            if natural_key not in keys_before[table]
        ]
        assert keys_before[table].items() < keys_after[table].items()
        assert min(new_keys) > max(keys_before[table].values()) and len(
            set(new_keys)
        ) == len(new_keys)
        assert table is FACT_SALES or new_keys == sorted(new_keys)
    assert (
        set(find_fact_orphans()) <= set(orphans_before)
        and ("fact_sales.store_key", 7) in find_fact_orphans()
    )

    rows_per_load = [
        row_count
        for _, row_count in collect_sorted_rows(
            taken_over.read(FACT_SALES).groupBy("loaded_at").count()
        )
    ]
    assert sorted(rows_per_load) == [400, 900]
    rebuild_stats_df = run_load(taken_over, rebuild=True)
    assert {
        inserted
        for [inserted] in collect_sorted_rows(rebuild_stats_df, "rows_inserted")
    } == {0}
    assert read_key_mappings() == keys_after


def test_dimensions_are_committed_atomically(taken_over, monkeypatch):
    original_load_dimension = load.load_dimension

    def fail_on_customers(warehouse, dimension, *args):
        if dimension is CUSTOMER:
            raise OSError("disk full")
        return original_load_dimension(warehouse, dimension, *args)

    snapshot = snapshot_warehouse(taken_over)
    monkeypatch.setattr(load, "load_dimension", fail_on_customers)
    with pytest.raises(OSError, match="disk full"):
        load_dimensions(taken_over)
    assert snapshot_warehouse(taken_over) == snapshot


def test_duplicate_dimension_rows_do_not_fan_out_facts(taken_over):
    taken_over.append(DIM_STORE, taken_over.read(DIM_STORE))
    assert load_fact(taken_over).rows == taken_over.read(SALES_CLEAN).count()


def test_open_batch_records_running_and_failed_status(spark, warehouse):
    def read_batches() -> list[tuple]:
        batches_df = Warehouse(spark, warehouse.location).read(LOAD_BATCH)
        return collect_sorted_rows(
            batches_df.selectExpr(
                "status", "rows_extracted", "finished_at >= started_at"
            )
        )

    with pytest.raises(OSError), open_batch(warehouse, "a.csv"):
        assert read_batches() == [("running", None, None)]
        raise OSError("x" * 300)
    assert read_batches() == [("failed: " + "x" * 200, None, True)]


def test_extract_records_one_batch_per_file(spark, warehouse, monkeypatch):
    delivery = make_delivery(
        spark,
        {
            "a.csv": to_csv_text([make_record(1), make_record(1)]),
            "b.csv": "only,this\n1,2",
        },
    )
    assert run_extract(warehouse, delivery).landed.count() == 1
    assert collect_sorted_rows(
        run_extract(warehouse, delivery).files, "batch_id", "is_noop"
    ) == [(3, True), (4, None)]
    monkeypatch.setattr(extract, "land", Mock(side_effect=OSError("disk full")))
    with pytest.raises(OSError):
        run_extract(warehouse, delivery)

    batches = collect_sorted_rows(
        warehouse.read(LOAD_BATCH), "batch_id", "rows_extracted", "status"
    )
    rejected_batch = (None, "failed: MISSING_COLUMNS transa")
    expected = [(2, "succeeded"), rejected_batch] * 2 + [
        (None, "failed: disk full")
    ] * 2
    assert [(row_count, status[:30]) for _, row_count, status in batches] == expected
    assert max(len(status) for *_, status in batches) == len("failed: ") + 200


@pytest.mark.parametrize("job", [run_transform, run_load])
def test_jobs_raise_on_empty_input_layer(warehouse, job):
    warehouse.create(*WAREHOUSE_TABLES)
    with pytest.raises(EmptyLayerError):
        job(warehouse)


def test_replayed_records_are_staged_without_reverting_corrections(spark, warehouse):
    rejected_records = [
        make_record(1),
        make_record(1),
        make_record(2),
        make_record(3, product_id="?"),
    ]
    quarantine_rows = [
        {
            "reject_id": reject_id,
            "row_hash": record["transaction_id"],
            "reason_code": "OLD",
            "payload": json.dumps(record),
        }
        for reject_id, record in enumerate(rejected_records)
    ]
    warehouse.replace(RAW_REJECTS, make_df(spark, RAW_REJECTS, quarantine_rows))
    warehouse.replace(
        SALES_RAW,
        make_raw_df(spark, with_file_lineage("a.csv", make_record(2, quantity="3"))),
    )
    run_replay(warehouse)
    run_transform(warehouse)
    assert collect_sorted_rows(warehouse.read(RAW_REJECTS), "reject_id") == [(3,)]
    assert collect_sorted_rows(warehouse.read(SALES_CLEAN), "total_amount") == [
        (Decimal(18),),
        (Decimal(27),),
    ]


def test_replayed_record_already_in_raw_is_loaded_into_fact_table(
    spark, warehouse, monkeypatch
):
    warehouse.create(SALES_RAW)
    land(
        warehouse,
        make_raw_df(
            spark,
            with_file_lineage(
                "a.csv", make_record(1), make_record(2), make_record(3, store_id="9")
            ),
        ),
    )
    with monkeypatch.context() as rule_patch:
        for module in (quarantine, staging):
            rule_patch.setattr(
                module, "defect", lambda: F.when(F.col("store_id") == 9, "CLOSED_STORE")
            )
        refresh_staging_and_mart(warehouse)
    assert collect_sorted_rows(run_replay(warehouse), "outcome") == [("RECOVERED",)]
    refresh_staging_and_mart(Warehouse(spark, warehouse.location))
    warehouse.refresh()
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "batch_id") == [
        (1,),
        (1,),
        (2,),
    ]
    snapshot = snapshot_warehouse(warehouse)
    assert (
        run_replay(warehouse).isEmpty()
        and refresh_staging_and_mart(warehouse).rows_staged == 0
    )
    assert snapshot_warehouse(warehouse) == snapshot


def test_repair_resolves_orphans_and_records_replaced_keys(taken_over):
    orphan_count = sum(
        row_count
        for [row_count] in collect_sorted_rows(
            find_mart_orphans(taken_over), "orphan_rows"
        )
    )
    assert run_repair(taken_over).count() == orphan_count > 0
    assert ("fact_sales", "store_key", 7) in collect_sorted_rows(
        taken_over.read(KEY_REPAIRS).drop("row_key", "repaired_at")
    )
    assert enriched(taken_over).count() == taken_over.read(FACT_SALES).count()
    version = taken_over.version
    assert run_repair(taken_over).isEmpty() and taken_over.version == version


def test_duplicates_are_counted_in_raw_layer_without_hashes(spark, warehouse):
    warehouse.replace(
        SALES_RAW,
        make_raw_df(
            spark,
            with_file_lineage("a.csv", make_record(1), make_record(2), make_record(1)),
        ),
    )
    failed_checks = collect_sorted_rows(
        check_declared_constraints(warehouse, [SALES_RAW]).filter("NOT passed"),
        "check_name",
        "observed",
    )
    assert failed_checks == [
        ("sales_raw.row_hash_not_null", 3),
        ("sales_raw.row_hash_unique", 1),
    ]


def test_constraint_violations_are_counted(spark, warehouse):
    stores = [
        {"store_key": 1, "store_id": store_id, "is_placeholder": False}
        for store_id in range(3)
    ]
    warehouse.replace(DIM_STORE, make_df(spark, DIM_STORE, stores))
    failed_checks = collect_sorted_rows(
        check_declared_constraints(warehouse, [DIM_STORE]).filter("NOT passed"),
        "check_name",
        "observed",
    )
    assert failed_checks == [
        ("dim_store.store_key_unique", 2),
        ("dim_store.store_name_not_null", 3),
    ]


def test_public_holidays_match_known_dates(spark):
    holidays = [day for day, _ in collect_sorted_rows(public_holidays(spark))]
    expected_2025 = (
        "01-01 01-06 04-18 04-21 05-01 05-29 06-09 06-19 08-15 10-03 11-01 12-25 12-26"
    )
    assert (
        len(holidays),
        [f"{day:%m-%d}" for day in holidays if day.year == 2025],
    ) == (39, expected_2025.split())
    easter_dates = [
        date(1954, 4, 18),
        date(1981, 4, 19),
        date(2008, 3, 23),
        date(2038, 4, 25),
        date(2285, 3, 22),
    ]
    assert [easter_sunday(day.year) for day in easter_dates] == easter_dates


def test_calendar_deduplicates_holidays_on_same_date(spark):
    may_day_settings = Settings(
        calendar_start=date(2008, 5, 1), calendar_end=date(2008, 5, 1)
    )
    calendar_df = build_calendar(
        public_holidays(spark, may_day_settings), may_day_settings
    )
    assert collect_sorted_rows(calendar_df, "date_key", "is_holiday") == [
        (-1, False),
        (20080501, True),
    ]
