"""Referential integrity checks that find orphaned foreign keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.mart.dates import get_date_keys
from tillhouse.mart.dimensions import ALL_DIMENSIONS
from tillhouse.operators.reshape import explode_measures, union_by_name
from tillhouse.schema import DIM_PRODUCT, FACT_SALES, LOAD_BATCH, MONEY_TOTAL, Table
from tillhouse.sources.warehouse import Warehouse


def find_mart_orphans(warehouse: Warehouse) -> DataFrame:
    """Return the foreign key values missing from their dimension, with the affected row count and total amount."""
    return union_by_name(
        _find_orphan_keys(warehouse, child_table, parent_dfs)
        for child_table, parent_dfs in get_mart_foreign_keys(warehouse).items()
    )


def get_mart_foreign_keys(warehouse: Warehouse) -> dict[Table, dict[str, DataFrame]]:
    """Map each child table to its foreign key columns and the parent DataFrames they reference."""
    foreign_keys = {DIM_PRODUCT: {}, FACT_SALES: {"date_key": get_date_keys(warehouse)}}
    for dimension in ALL_DIMENSIONS:
        foreign_keys[dimension.referrer][dimension.key] = warehouse.read(
            dimension.table
        )
    return foreign_keys


def find_ledger_orphans(warehouse: Warehouse) -> DataFrame:
    """Return the batch ids in the fact table that are missing from the batch ledger."""
    return _find_orphan_keys(
        warehouse, FACT_SALES, {"batch_id": warehouse.read(LOAD_BATCH)}
    )


def _find_orphan_keys(
    warehouse: Warehouse, child_table: Table, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Find orphaned values in all the given foreign key columns with a single scan of the child table."""

    def unpivot_keys(*keys: str) -> Column:
        keys_by_reference = {
            f"{child_table.name}.{key}": {"missing_key": F.col(key).cast("bigint")}
            for key in keys
        }
        return explode_measures("reference", keys_by_reference)

    total_amount = (
        sum_money()
        if "total_amount" in child_table.columns
        else F.lit(None).cast(MONEY_TOTAL)
    )
    # Aggregate to one row per key first, so hot keys cannot skew the join.
    child_keys_df = (
        warehouse.read(child_table)
        .select("*", unpivot_keys(*parent_dfs))
        .dropna(subset="missing_key")
        .groupBy("reference", "missing_key")
        .agg(F.count("*").alias("orphan_rows"), total_amount.alias("total_amount"))
    )
    parent_keys_df = union_by_name(
        parent_df.select(unpivot_keys(key)) for key, parent_df in parent_dfs.items()
    )
    return child_keys_df.join(parent_keys_df, ["reference", "missing_key"], "left_anti")
