"""The repair job: remap orphaned foreign keys to the Unknown member, so that the serving views drop no sales."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.mart.dimensions import ALL_DIMENSIONS
from tillhouse.operators.keys import filter_new_rows
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import explode_measures
from tillhouse.quality.orphans import find_mart_orphans, get_mart_foreign_keys
from tillhouse.schema import UNKNOWN, Table
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse

KEY_REPAIRS = Table(
    "key_repairs",
    "meta",
    {
        "table_name": "string",
        "row_key": "bigint",
        "column_name": "string",
        "replaced_key": "bigint",
        "repaired_at": "timestamp",
    },
)


@scratch_scope()
def run_repair(warehouse: Warehouse) -> DataFrame:
    """Repair the product dimension and fact table in one transaction, and return an audit row per replaced key.

    No dimension members are inferred and no rows are deleted. Only files containing orphaned keys are rewritten.
    """
    audit_paths = []
    with warehouse.transaction() as txn:
        txn.create(KEY_REPAIRS)
        for dimension in ALL_DIMENSIONS:
            unknown_member = create_literal_df(
                txn.spark, dimension.table.columns, [dimension.unknown_member]
            )
            txn.append(
                dimension.table,
                filter_new_rows(
                    unknown_member, txn.read(dimension.table), [dimension.key]
                ),
            )
        orphans = materialize(find_mart_orphans(txn))
        for table, foreign_keys in get_mart_foreign_keys(txn).items():
            orphans_by_key = {
                key: orphans.filter(F.col("reference") == f"{table.name}.{key}")
                for key in foreign_keys
            }
            audit_paths += _repair_table(txn, table, orphans_by_key)
    return warehouse.read(KEY_REPAIRS, audit_paths)


def _repair_table(
    warehouse: Warehouse, table: Table, orphans_by_key: Mapping[str, DataFrame]
) -> tuple[str, ...]:
    """Replace the orphaned foreign keys of one table, and return the file paths of its audit rows."""
    row_key = table.unique[0]
    missing_key = F.col("missing_key")
    lookups = {
        key: df.select(missing_key.alias(key), missing_key.alias(f"was_{key}"))
        for key, df in orphans_by_key.items()
    }
    joined = lookup_join(warehouse.read(table), lookups, spread_by=row_key)
    orphaned_rows = materialize(
        joined.dropna(how="all", subset=[f"was_{key}" for key in orphans_by_key])
    )
    repaired_keys = {
        key: F.when(F.isnull(f"was_{key}"), F.col(key)).otherwise(UNKNOWN)
        for key in orphans_by_key
    }
    warehouse.upsert(table, orphaned_rows.withColumns(repaired_keys), [row_key])

    audit_rows = orphaned_rows.select(
        F.lit(table.name).alias("table_name"),
        F.col(row_key).alias("row_key"),
        explode_measures(
            "column_name",
            {key: {"replaced_key": F.col(f"was_{key}")} for key in orphans_by_key},
        ),
        F.current_timestamp().alias("repaired_at"),
    )
    return warehouse.append(KEY_REPAIRS, audit_rows.dropna(subset="replaced_key")).paths
