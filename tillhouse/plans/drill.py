"""Recovery drill: interrupt a load, restart it, rerun it, and compare the warehouse state after each attempt."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.mart.dimensions import ALL_DIMENSIONS
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.run import refresh_staging_and_mart
from tillhouse.schema import (
    DIM_DATE,
    FACT_SALES,
    MART_TABLES,
    RAW_REJECTS,
    SALES_CLEAN,
    SALES_RAW,
    Table,
)
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.warehouse import Warehouse

ATTEMPTS = ("rows_at_stop", "rows_after_restart", "rows_after_rerun")

_MONITORED_TABLES = {
    "raw": SALES_RAW,
    "rejects": RAW_REJECTS,
    "staging": SALES_CLEAN,
    **{table.name: table for table in MART_TABLES},
}
# (natural key, surrogate key) for each table that has both.
_TABLE_KEYS = {
    RAW_REJECTS: ("row_hash", "reject_id"),
    FACT_SALES: ("transaction_id", "sale_key"),
    DIM_DATE: ("full_date", "date_key"),
    **{dimension.table: (dimension.id, dimension.key) for dimension in ALL_DIMENSIONS},
}


class InjectedFailure(Exception):
    """Raised deliberately to interrupt the drill's first attempt."""


def _inject_failure() -> None:
    raise InjectedFailure("stopped by the recovery drill before the fact was stored")


def run_recovery_drill(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the drill and return each table's row count per attempt and number of changed surrogate keys, which must be 0.

    Each attempt reopens the warehouse, so it sees only persisted state. The last attempt is a full rebuild.
    """

    def reopen_warehouse() -> Warehouse:
        return Warehouse(warehouse.spark, warehouse.location)

    with suppress(InjectedFailure):
        refresh_staging_and_mart(
            reopen_warehouse(), settings, before_fact=_inject_failure
        )
    after_failure = reopen_warehouse()
    refresh_staging_and_mart(reopen_warehouse(), settings)
    after_restart = reopen_warehouse()
    refresh_staging_and_mart(reopen_warehouse(), settings, rebuild=True)
    snapshots = dict(zip(ATTEMPTS, (after_failure, after_restart, reopen_warehouse())))
    comparisons = {
        name: _compare_attempts(snapshots, table)
        for name, table in _MONITORED_TABLES.items()
    }
    return union_by_name(
        counts.select(F.lit(name).alias("table_name"), "*")
        for name, counts in comparisons.items()
    )


def _compare_attempts(snapshots: dict[str, Warehouse], table: Table) -> DataFrame:
    keys = _TABLE_KEYS.get(table, ())
    df = union_by_name(
        snapshot.read(table).select(F.lit(attempt).alias("attempt"), *keys)
        for attempt, snapshot in snapshots.items()
    )
    counts = [
        F.count_if(F.col("attempt") == attempt).alias(attempt) for attempt in ATTEMPTS
    ]
    if not keys:
        return df.agg(*counts, F.lit(0).cast("bigint").alias("keys_changed"))
    natural_key, surrogate_key = keys
    per_key_df = df.groupBy(natural_key).agg(
        *counts, (F.min(surrogate_key) != F.max(surrogate_key)).alias("changed")
    )
    return per_key_df.agg(
        *(sum_or_zero(name).alias(name) for name in ATTEMPTS),
        F.count_if("changed").alias("keys_changed")
    )
