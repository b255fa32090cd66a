"""Backfill entry points. Each replays a stored table through a stream in micro-batches and returns the target table.

Each takes a SparkSession and a warehouse location, and writes to a branch, leaving the source warehouse unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    LINEAGE_FIELDS,
    SALES_CLEAN,
    SALES_RAW,
)
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loads, monitors
from tillhouse.streaming.inbox import (
    backfill,
    assign_chunks_by_key,
    assign_chunks_by_source_file,
)


def stream_land_raw(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the raw records in delivery order, deduplicating by content."""
    source = Warehouse(spark, location)
    raw_df = source.read(SALES_RAW)
    target = source.branch([])
    backfill(
        raw_df,
        SALES_RAW,
        assign_chunks_by_source_file(raw_df),
        partial(loads.landing_stream, target),
    )
    return target.read(SALES_RAW).drop("ingested_at")


def stream_staging_upsert(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cleanse the raw files in delivery order, upserting the latest version of each sale into staging."""
    source = Warehouse(spark, location)
    raw_df = source.read(SALES_RAW)
    target = source.branch([])
    build_writer = partial(loads.staging_stream, target, settings=settings)
    backfill(raw_df, SALES_RAW, assign_chunks_by_source_file(raw_df), build_writer)
    sale_cols = (
        "transaction_date",
        "transaction_status",
        "store_id",
        "product_id",
        "customer_id",
    )
    amount_cols = ("quantity", "unit_price", "tax_amount", "total_amount")
    return target.read(SALES_CLEAN).select(
        "transaction_id", *LINEAGE_FIELDS, *sale_cols, *amount_cols, "dq_flags"
    )


def stream_fact_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream the staged sales into an empty fact table, flagging those with late-arriving dimension members."""
    source = Warehouse(spark, location)
    staged_df = source.read(SALES_CLEAN)
    target = source.branch([DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER])
    backfill(
        staged_df,
        SALES_CLEAN,
        assign_chunks_by_key("transaction_id"),
        partial(loads.fact_stream, target),
    )
    key_cols = ("date_key", "store_key", "product_key", "customer_key")
    value_cols = ("transaction_status", "quantity", "total_amount", "dq_flags")
    return target.read(FACT_SALES).select(
        "transaction_id", *key_cols, "awaits_member", *value_cols
    )


def stream_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Stream the staged sales and aggregate daily net revenue and returns per store."""
    source = Warehouse(spark, location)
    staged_df = source.read(SALES_CLEAN)
    target = source.branch([])
    build_writer = partial(monitors.daily_revenue_stream, target)
    backfill(
        staged_df,
        SALES_CLEAN,
        assign_chunks_by_key("transaction_id"),
        build_writer,
        monitors.STATE_PARTITIONS,
    )
    return target.read(monitors.DAILY_REVENUE)


def stream_delivery_quality(
    spark: SparkSession, location: str, late_after_days: int = 7
) -> DataFrame:
    """Stream the raw records and count invalid dates, missing keys, walk-ins and late sales per ingestion date."""
    source = Warehouse(spark, location)
    raw_df = source.read(SALES_RAW)
    target = source.branch([])
    build_writer = partial(
        monitors.delivery_quality_stream, target, late_after_days=late_after_days
    )
    backfill(
        raw_df,
        SALES_RAW,
        assign_chunks_by_key(*LINEAGE_FIELDS),
        build_writer,
        monitors.STATE_PARTITIONS,
    )
    return target.read(monitors.DELIVERY_QUALITY)
