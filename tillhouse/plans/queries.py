"""Dry runs of the jobs. Each takes a session and a warehouse location, and returns what the job would write.

Each job executes on a branch (a zero-copy clone of the tables it needs), so the source warehouse is not modified.
"""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.staging import cleanse
from tillhouse.functions.measures import sum_amount_where
from tillhouse.functions.rules import is_net_revenue
from tillhouse.mart import history
from tillhouse.mart.dates import get_calendar_dates, extend_calendar
from tillhouse.mart.dimensions import (
    CUSTOMER,
    FACT_DIMENSIONS,
    PRODUCT,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillhouse.mart.history import CUSTOMER_HISTORY, SALES_BY_VERSION
from tillhouse.mart.views import enriched
from tillhouse.operators.keys import max_key, sparse_join
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.drill import run_recovery_drill
from tillhouse.plans.extract import run_extract
from tillhouse.plans.ledger import latest_batches, open_batch
from tillhouse.plans.load import (
    get_max_keys,
    load_dimension,
    load_dimensions,
    load_fact,
    run_load,
)
from tillhouse.plans.repair import run_repair
from tillhouse.plans.replay import run_replay
from tillhouse.plans.run import RejectedDeliveryError, load_delivery
from tillhouse.plans.setup import prepare
from tillhouse.plans.transform import run_transform, store_rejects
from tillhouse.schema import (
    DELIVERED_FIELDS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_SALES,
    FEED_LINES,
    HOLIDAYS,
    LINEAGE_FIELDS,
    LOAD_BATCH,
    RAW_REJECTS,
    SALES_CLEAN,
    SALES_RAW,
    UNKNOWN,
    Table,
)
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.delivery import Delivery, read_pending_delivery
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.raw import key_by_content, land
from tillhouse.sources.warehouse import Warehouse

_LOADED_SALE = (
    *(
        "transaction_id",
        "date_key",
        "store_id",
        "store_name",
        "product_id",
        "product_name",
        "supplier_name",
    ),
    *(
        "customer_id",
        "customer_name",
        "loyalty_status",
        "transaction_status",
        "payment_method",
    ),
    *("quantity", "unit_price", "tax_amount", "total_amount", "dq_flags"),
)


def _branch_warehouse(spark: SparkSession, location: str, *tables: Table) -> Warehouse:
    return Warehouse(spark, location).branch(tables)


def warehouse_run(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the pending CSV files into a new star schema, and return the sales joined to their dimensions."""
    warehouse = _branch_warehouse(spark, location, FEED_LINES, HOLIDAYS)
    load_delivery(warehouse, read_pending_delivery(warehouse), settings)
    return enriched(warehouse, _LOADED_SALE)


def warehouse_incremental_run(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the pending CSV files incrementally, and aggregate the resulting fact table by day and store."""
    existing_tables = (
        SALES_RAW,
        RAW_REJECTS,
        SALES_CLEAN,
        *DIMENSIONS,
        FACT_SALES,
        LOAD_BATCH,
    )
    warehouse = _branch_warehouse(spark, location, FEED_LINES, *existing_tables)
    is_new = F.col("sale_key") > max_key(warehouse.read(FACT_SALES), "sale_key")
    load_delivery(warehouse, read_pending_delivery(warehouse), settings)
    sales = _with_member_ids(
        warehouse, warehouse.read(FACT_SALES).withColumn("is_new", is_new), STORE
    )
    return sales.groupBy("date_key", "store_id").agg(
        F.count("*").alias("fact_rows"),
        F.count_if("is_new").alias("new_rows"),
        F.count_if(F.col("dq_flags") != 0).alias("flagged_rows"),
        F.count_if(is_net_revenue()).alias("net_lines"),
        sum_amount_where(is_net_revenue()).alias("net_revenue"),
    )


def warehouse_restart(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interrupt an initial load from the raw layer, then restart and rerun it to show that it is idempotent."""
    return run_recovery_drill(
        _branch_warehouse(spark, location, SALES_RAW, HOLIDAYS), settings
    )


def warehouse_refused_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Load all pending files, then only the rejected ones, then only the accepted ones, and return each batch status.

    A load with no valid input fails, a load with only previously loaded records succeeds, and neither changes the data.
    """
    warehouse = _branch_warehouse(spark, location, FEED_LINES, HOLIDAYS, LOAD_BATCH)
    delivery = read_pending_delivery(warehouse)
    files, runs = delivery.files(), []
    for run_no, run_files in enumerate(
        [files, files.filter("NOT accepted"), files.filter("accepted")], start=1
    ):
        if run_files.isEmpty():
            continue
        lines = lookup_join(
            warehouse.read(FEED_LINES),
            {"source_file": run_files.select("source_file")},
            "line_no",
            "inner",
        )
        with suppress(RejectedDeliveryError):
            load_delivery(
                warehouse,
                (
                    delivery
                    if run_files is files
                    else Delivery.from_lines(lines, delivery.name)
                ),
            )
        fact = warehouse.read(FACT_SALES)
        runs.append(
            {
                "run_no": run_no,
                **warehouse.read(LOAD_BATCH)
                .orderBy(F.desc("batch_id"))
                .first()
                .asDict(),
                "files_refused": run_files.filter("NOT accepted").count(),
                "raw_rows": warehouse.read(SALES_RAW).count(),
                "quarantine_rows": warehouse.read(RAW_REJECTS).count(),
                "fact_rows": fact.count(),
                "walk_in_rows": fact.filter(F.col(CUSTOMER.key) == UNKNOWN).count(),
            }
        )
    count_columns = (
        "files_refused",
        "rows_extracted",
        "raw_rows",
        "quarantine_rows",
        "fact_rows",
        "walk_in_rows",
    )
    schema = {
        "run_no": "int",
        "batch_id": "bigint",
        "status": "string",
    } | dict.fromkeys(count_columns, "bigint")
    return create_literal_df(spark, schema, runs).withColumn(
        "status", F.substring_index("status", ":", 1)
    )


def extract_to_raw(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the pending CSV files, and return the records that are new to the raw layer."""
    warehouse = _branch_warehouse(spark, location, FEED_LINES, SALES_RAW)
    return run_extract(warehouse, read_pending_delivery(warehouse)).landed.drop(
        "ingested_at"
    )


def extract_batch_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the pending CSV files, and return each file's ledger batch with its row counts or failure reason."""
    warehouse = _branch_warehouse(spark, location, FEED_LINES, SALES_RAW, LOAD_BATCH)
    return run_extract(warehouse, read_pending_delivery(warehouse)).files


def transform_to_staging(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Transform the raw layer into a new staging table of typed, cleansed rows with data quality flags."""
    warehouse = _branch_warehouse(spark, location, SALES_RAW)
    run_transform(warehouse, settings)
    return warehouse.read(SALES_CLEAN).drop("batch_id", *LINEAGE_FIELDS)


def transform_new_files_only(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Transform the earlier raw files, then the latest one, and return each staged row with its merge action."""
    source = Warehouse(spark, location)
    records = source.read(SALES_RAW)
    warehouse = source.branch([])
    is_latest_file = (
        F.col("source_file") == records.agg(F.max("source_file")).first()[0]
    )
    warehouse.create(SALES_RAW, SALES_CLEAN)

    def stage_batch(batch_records: DataFrame, batch_id: int) -> DataFrame:
        if land(warehouse, batch_records).rows:
            run_transform(warehouse, settings, batch_id=batch_id)
        return warehouse.read(SALES_CLEAN)

    before = stage_batch(records.filter(~is_latest_file), batch_id=1).select(
        "transaction_id", F.lit(True).alias("was_staged")
    )
    staged = stage_batch(records.filter(is_latest_file), batch_id=2)
    upserted = sparse_join(
        staged.filter("batch_id = 2"), before, ["transaction_id"], "left"
    )
    after = upserted.unionByName(
        staged.filter("batch_id = 1").withColumn("was_staged", F.lit(True))
    )
    action = (
        F.when(F.isnull("was_staged"), "inserted")
        .when(is_latest_file, "corrected")
        .when(F.col("batch_id") == 2, "renamed")
        .otherwise("kept")
    )
    return after.select(
        *SALES_CLEAN.columns_except("batch_id", *LINEAGE_FIELDS),
        "batch_id",
        action.alias("merge_action"),
    )


def transform_pseudonymized(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Transform with pseudonymization, and return the customer data from staging, the dimension and replayed rejects."""
    settings = replace(settings, pseudonymize_customers=True)
    warehouse = _branch_warehouse(spark, location, SALES_RAW)
    prepare(warehouse, settings)
    run_transform(warehouse, settings)
    payloads = warehouse.read(RAW_REJECTS).select(
        *LINEAGE_FIELDS,
        "row_hash",
        "reason_code",
        F.json_tuple("payload", *DELIVERED_FIELDS).alias(*DELIVERED_FIELDS),
    )
    rejected = cleanse(payloads, settings).join(
        payloads.select(*LINEAGE_FIELDS, "row_hash", "reason_code"),
        list(LINEAGE_FIELDS),
    )

    def select_customer_columns(
        table_name: str, df: DataFrame, id_column: str, *extra_columns: str
    ) -> DataFrame:
        identifiers = F.lit(table_name).alias("table_name"), F.col(id_column).cast(
            "string"
        ).alias("row_id")
        return df.select(
            *identifiers, CUSTOMER.id, *CUSTOMER.attributes, *extra_columns
        )

    return union_by_name(
        [
            select_customer_columns(
                "staging",
                warehouse.read(SALES_CLEAN),
                "transaction_id",
                "total_amount",
                "dq_flags",
            ),
            select_customer_columns(
                DIM_CUSTOMER.name,
                _upsert_and_read_dimension(warehouse, CUSTOMER),
                CUSTOMER.id,
            ),
            select_customer_columns("quarantine", rejected, "row_hash", "reason_code"),
        ]
    )


def upsert_staging(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the transformed raw layer into staging, and label each row as inserted, updated or kept."""
    warehouse = _branch_warehouse(spark, location, SALES_RAW, SALES_CLEAN)
    existing_ids = warehouse.read(SALES_CLEAN).select(
        "transaction_id", F.lit("updated").alias("merge_action")
    )
    upserted, unchanged = warehouse.split(
        SALES_CLEAN, run_transform(warehouse, settings).staged_paths
    )
    merged = sparse_join(upserted, existing_ids, ["transaction_id"], "left").fillna(
        {"merge_action": "inserted"}
    )
    return merged.unionByName(unchanged.withColumn("merge_action", F.lit("kept"))).drop(
        "batch_id", *LINEAGE_FIELDS
    )


def quarantine_records(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine the raw records that fail validation, each with its reason code and full payload."""
    warehouse = _branch_warehouse(spark, location, SALES_RAW)
    with open_batch(warehouse, SALES_RAW.name) as batch:
        key_by_content(warehouse)
        warehouse.create(RAW_REJECTS)
        batch.rows_rejected = store_rejects(
            warehouse, warehouse.read(SALES_RAW), batch.batch_id
        ).rows
    return warehouse.read(RAW_REJECTS).drop("reject_id", "batch_id", "rejected_at")


def replay_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Revalidate the quarantined records against the current rules, and recover those that now pass."""
    return run_replay(_branch_warehouse(spark, location, RAW_REJECTS))


def load_mart(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load staging into the dimension and fact tables, and return each table's row counts before and after."""
    return run_load(
        _branch_warehouse(
            spark, location, SALES_CLEAN, *DIMENSIONS, FACT_SALES, HOLIDAYS
        ),
        settings,
    )


def build_dim_date(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the date dimension: a contiguous date range with weekends, holidays and an Unknown member."""
    warehouse = _branch_warehouse(spark, location, HOLIDAYS)
    extend_calendar(warehouse, warehouse.read(HOLIDAYS), settings)
    return warehouse.read(DIM_DATE)


def upsert_dim_supplier(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the staged suppliers into the supplier dimension."""
    return _upsert_and_read_dimension(
        _branch_warehouse(spark, location, SALES_CLEAN, DIM_SUPPLIER), SUPPLIER
    )


def upsert_dim_product(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the staged products into the product dimension, each linked to its supplier."""
    warehouse = _branch_warehouse(
        spark, location, SALES_CLEAN, DIM_SUPPLIER, DIM_PRODUCT
    )
    suppliers = _upsert_and_read_dimension(warehouse, SUPPLIER).select(
        SUPPLIER.key, SUPPLIER.id
    )
    products = lookup_join(
        _upsert_and_read_dimension(warehouse, PRODUCT),
        {SUPPLIER.key: suppliers},
        spread_by=PRODUCT.key,
    )
    return products.select(
        PRODUCT.id, PRODUCT.key, *PRODUCT.attributes, SUPPLIER.id, "is_new"
    )


def upsert_dim_store(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the staged stores into the store dimension, flagging placeholder stores."""
    return _upsert_and_read_dimension(
        _branch_warehouse(spark, location, SALES_CLEAN, STORE.table), STORE
    )


def upsert_dim_customer(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the staged customers into the customer dimension, overwriting existing attributes (SCD Type 1)."""
    return _upsert_and_read_dimension(
        _branch_warehouse(spark, location, SALES_CLEAN, DIM_CUSTOMER), CUSTOMER
    )


def upsert_fact_sales(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the staged sales into the fact table, and label each row as inserted, updated or kept."""
    warehouse = _branch_warehouse(spark, location, SALES_CLEAN, *DIMENSIONS, FACT_SALES)
    is_new = F.col("sale_key") > max_key(warehouse.read(FACT_SALES), "sale_key")
    load_dimensions(warehouse)
    upserted, unchanged = warehouse.split(FACT_SALES, load_fact(warehouse).paths)
    upserted = upserted.withColumn(
        "merge_action", F.when(is_new, "inserted").otherwise("updated")
    )
    merged = upserted.unionByName(unchanged.withColumn("merge_action", F.lit("kept")))
    keys = (
        "transaction_id",
        "sale_key",
        "invoice_number",
        "date_key",
        "store_key",
        "product_key",
        "customer_key",
    )
    values = FACT_SALES.columns_except(*keys, "loaded_at", "awaits_member")
    natural_keys = [dimension.id for dimension in FACT_DIMENSIONS]
    return _with_member_ids(warehouse, merged, *FACT_DIMENSIONS).select(
        *keys, *natural_keys, *values, "merge_action"
    )


def customer_history_scd2(spark: SparkSession, location: str) -> DataFrame:
    """Build the SCD Type 2 history of customer loyalty tiers from the staged sales."""
    return _read_customer_history(
        _branch_warehouse(spark, location, SALES_CLEAN, DIM_CUSTOMER)
    )


def link_sales_to_customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Join each sale to the customer version valid on the sale date, attributing revenue to the tier at that time."""
    warehouse = _branch_warehouse(
        spark, location, SALES_CLEAN, FACT_SALES, DIM_CUSTOMER
    )
    sales = history.combine_staged_and_loaded_sales(
        *map(warehouse.read, (SALES_CLEAN, FACT_SALES, DIM_CUSTOMER)),
        get_calendar_dates(warehouse),
    )
    warehouse.replace(
        SALES_BY_VERSION,
        history.with_customer_version(sales, _read_customer_history(warehouse)),
    )
    return warehouse.read(SALES_BY_VERSION)


def repair_orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Remap orphaned foreign keys to the Unknown member, and flag the sales that the serving views had dropped."""
    warehouse = _branch_warehouse(spark, location, *DIMENSIONS, FACT_SALES)
    repairs = (
        run_repair(warehouse)
        .groupBy("table_name", "row_key")
        .agg(F.collect_set("column_name").alias("columns"))
    )

    def get_repairs(table: Table, key: str, output_column: str) -> DataFrame:
        return (
            repairs.filter(F.col("table_name") == table.name)
            .drop("table_name")
            .toDF(key, output_column)
        )

    products = warehouse.read(DIM_PRODUCT).select(PRODUCT.key, SUPPLIER.key)
    products = products.join(
        get_repairs(DIM_PRODUCT, PRODUCT.key, "of_product"), PRODUCT.key, "left"
    )
    lookups = {
        "sale_key": get_repairs(FACT_SALES, "sale_key", "own"),
        PRODUCT.key: products,
    }
    foreign_keys = ("date_key", "store_key", "product_key", "customer_key")
    return lookup_join(
        warehouse.read(FACT_SALES), lookups, spread_by="sale_key"
    ).select(
        *(
            "sale_key",
            "transaction_id",
            *foreign_keys,
            SUPPLIER.key,
            "total_amount",
            "dq_flags",
            "batch_id",
        ),
        F.concat_ws(
            ",", *(F.when(F.array_contains("own", key), key) for key in foreign_keys)
        ).alias("repaired_keys"),
        F.coalesce("own", "of_product").isNotNull().alias("was_hidden"),
    )


def recent_batches(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """Return the latest ledger batches with their source, start time, row count and status."""
    return latest_batches(Warehouse(spark, location).read(LOAD_BATCH), limit)


def _read_customer_history(warehouse: Warehouse) -> DataFrame:
    warehouse.replace(
        CUSTOMER_HISTORY,
        history.build_tier_history(
            warehouse.read(DIM_CUSTOMER), warehouse.read(SALES_CLEAN)
        ),
    )
    return warehouse.read(CUSTOMER_HISTORY)


def _upsert_and_read_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    previous_max_key = get_max_keys(warehouse, [dimension])[dimension]
    load_dimension(warehouse, dimension, previous_max_key)
    is_new = F.col(dimension.key) > previous_max_key
    other_columns = dimension.table.columns_except(dimension.id)
    return warehouse.read(dimension.table).select(
        dimension.id, *other_columns, is_new.alias("is_new")
    )


def _with_member_ids(
    warehouse: Warehouse, sales: DataFrame, *dimensions: Dimension
) -> DataFrame:
    lookups = {
        dim.key: warehouse.read(dim.table).select(dim.key, dim.id) for dim in dimensions
    }
    return lookup_join(sales, lookups, spread_by="sale_key")
