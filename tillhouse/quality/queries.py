"""Entry points for the data quality checks. Each takes a SparkSession and a warehouse location.

Checks that persist their results write to a branch, leaving the original warehouse unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mart.dates import get_calendar, get_calendar_dates
from tillhouse.plans.run import refresh_staging_and_mart
from tillhouse.plans.stored_settings import read_stored_settings
from tillhouse.quality import (
    activity,
    constraints,
    flags,
    history,
    lineage,
    orphans,
    preview,
    reconciliation,
    unknown_members,
)
from tillhouse.quality.validation import validate_mart
from tillhouse.schema import (
    DQ_RESULT,
    FACT_SALES,
    SALES_CLEAN,
    SALES_RAW,
    WAREHOUSE_TABLES,
)
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.warehouse import Warehouse


def validate_warehouse(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the mart's keys, calculated totals, value ranges, calendar and reporting view."""
    return validate_mart(Warehouse(spark, location).branch(), settings)


def check_source_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Check the raw records against the warehouse's not-null, uniqueness and range constraints."""
    warehouse = Warehouse(spark, location).branch()
    return constraints.check_delivery_constraints(warehouse, warehouse.read(SALES_RAW))


def check_table_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Check the stored tables against their declared key and not-null constraints."""
    warehouse = Warehouse(spark, location).branch()
    return constraints.check_declared_constraints(
        warehouse, [table for table in WAREHOUSE_TABLES if table in warehouse]
    )


def check_load_parity(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the raw layer into an empty warehouse and reconcile record counts for each source file."""
    source_warehouse = Warehouse(spark, location)
    target_warehouse = source_warehouse.branch([SALES_RAW])
    refresh_staging_and_mart(target_warehouse, settings)
    return lineage.reconcile_delivered_records(
        source_warehouse.read(SALES_RAW), target_warehouse
    )


def check_orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """List orphaned foreign keys with the affected row count and total amount."""
    warehouse = Warehouse(spark, location)
    return orphans.find_mart_orphans(warehouse).union(
        orphans.find_ledger_orphans(warehouse)
    )


def trace_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Trace each transaction from its source files and record numbers through staging to the mart."""
    return lineage.trace_sales_lineage(Warehouse(spark, location))


def reconcile_batches(spark: SparkSession, location: str) -> DataFrame:
    """Compare each batch's recorded and actual row counts, and identify unfinished runs."""
    return reconciliation.audit_ledger(Warehouse(spark, location))


def reconcile_delivered_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compare source and recomputed totals by store and month."""
    warehouse = Warehouse(spark, location)
    return reconciliation.reconcile_source_totals(
        warehouse.read(FACT_SALES), get_calendar_dates(warehouse)
    )


def exclusion_cost(spark: SparkSession, location: str) -> DataFrame:
    """Return the line count and amount that each quality rule excludes from net revenue."""
    return reconciliation.revenue_bridge(Warehouse(spark, location).read(FACT_SALES))


def check_history_trend(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each check's history: failure count, latest result and failure streaks."""
    return history.summarize_check_history(Warehouse(spark, location).read(DQ_RESULT))


def staging_flag_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the frequency of each quality flag found in staging, before the data is loaded."""
    return flags.summarize_flags(Warehouse(spark, location).read(SALES_CLEAN))


def flagged_sales(spark: SparkSession, location: str) -> DataFrame:
    """List the staged sales that have a quality flag, with the decoded flag names."""
    return flags.flagged(Warehouse(spark, location).read(SALES_CLEAN))


def outlier_threshold_sensitivity(
    spark: SparkSession,
    location: str,
    thresholds: Sequence[int] = (5, 10, 20, 50, 100, 1000),
) -> DataFrame:
    """Show how net revenue varies with the quantity outlier threshold."""
    warehouse = Warehouse(spark, location)
    stored_threshold = read_stored_settings(warehouse).quantity_outlier_threshold
    return flags.threshold_sensitivity(
        warehouse.read(FACT_SALES), thresholds, stored_threshold
    )


def unknown_member_usage(spark: SparkSession, location: str) -> DataFrame:
    """Count the fact rows that fell back to each dimension's Unknown member."""
    return unknown_members.count_unknown_member_usage(
        Warehouse(spark, location).read(FACT_SALES)
    )


def unknown_member_spikes(
    spark: SparkSession, location: str, min_rows: int = 5, factor: float = 2
) -> DataFrame:
    """Flag batches with a spike in Unknown member usage, a sign of a silently failing dimension lookup."""
    return unknown_members.detect_unknown_member_spikes(
        Warehouse(spark, location).read(FACT_SALES), min_rows, factor
    )


def trading_day_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a store reported no sales."""
    warehouse = Warehouse(spark, location)
    return activity.find_sales_gaps(warehouse.read(FACT_SALES), get_calendar(warehouse))


def daily_sales_anomalies(
    spark: SparkSession, location: str, tolerance: float = 5
) -> DataFrame:
    """Flag the trading days on which a store's sales line count is unusually high or low for the weekday."""
    warehouse = Warehouse(spark, location)
    return activity.find_anomalous_days(
        warehouse.read(FACT_SALES), get_calendar(warehouse), tolerance
    )


def correction_impact(spark: SparkSession, location: str) -> DataFrame:
    """Show how pending corrections in staging would restate monthly net revenue."""
    return preview.preview_restatements(Warehouse(spark, location))


def late_arriving_members(spark: SparkSession, location: str) -> DataFrame:
    """List the staged stores, products, suppliers and customers that are not yet in the dimension tables."""
    return preview.find_missing_members(Warehouse(spark, location))


def dimension_change_preview(spark: SparkSession, location: str) -> DataFrame:
    """Count the dimension attribute values that the next load would overwrite or set to null."""
    return preview.preview_attribute_changes(Warehouse(spark, location))
