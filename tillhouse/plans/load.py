"""Load job: upsert staging data into the dimension and fact tables.

Loads after the first are incremental: only newly staged sales and the affected dimension members are merged. Existing
tables are scanned for matching keys but not shuffled, and only the files that contain those keys are rewritten.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.mart import dimensions
from tillhouse.mart.dates import get_calendar_dates
from tillhouse.mart.dimensions import (
    ALL_DIMENSIONS,
    CUSTOMER,
    FACT_DIMENSIONS,
    PRODUCT,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillhouse.mart.fact import fact_rows
from tillhouse.operators.keys import max_key, prefilter_by_keys
from tillhouse.operators.reshape import union_by_name
from tillhouse.plans.setup import prepare
from tillhouse.plans.stored_settings import resolve_settings
from tillhouse.schema import DIM_DATE, FACT_SALES, MART_TABLES, SALES_CLEAN, Table
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse, WriteResult

# Stores and suppliers are omitted: their cardinality is so low that each task reduces its partition to a few rows.
_GROWING = (PRODUCT, CUSTOMER)


@dataclass(frozen=True)
class MergeCounts:
    """Inserted and updated row counts for an upsert. Matched rows count as updated even if no value changed."""

    rows_inserted: int = 0
    rows_updated: int = 0


def run_load(
    warehouse: Warehouse, settings: Settings | None = None, *, rebuild: bool = False
) -> DataFrame:
    """Load staging into the mart, and return each table's merge counts and its row counts before and after."""
    warehouse.require_rows(SALES_CLEAN)
    settings = resolve_settings(warehouse, settings)
    prepare(warehouse, settings)
    before_df = warehouse.row_counts(MART_TABLES).withColumnRenamed(
        "row_count", "rows_before"
    )
    counts_by_table = load_dimensions(warehouse, settings, rebuild=rebuild)
    fact_result = load_fact(warehouse, settings, rebuild=rebuild)
    counts_by_table |= {
        FACT_SALES: MergeCounts(fact_result.inserted, fact_result.updated),
        DIM_DATE: MergeCounts(),
    }
    merge_counts_df = create_literal_df(
        warehouse.spark,
        {"table_name": "string", "rows_inserted": "bigint", "rows_updated": "bigint"},
        [
            {"table_name": table.name, **asdict(counts)}
            for table, counts in counts_by_table.items()
        ],
    )
    after_df = warehouse.row_counts(MART_TABLES).withColumnRenamed(
        "row_count", "rows_after"
    )
    return before_df.join(merge_counts_df, "table_name").join(after_df, "table_name")


@scratch_scope()
def load_dimensions(
    warehouse: Warehouse, settings: Settings = DEFAULTS, *, rebuild: bool = False
) -> dict[Table, MergeCounts]:
    """Upsert all four dimensions, suppliers before products, and commit them atomically."""
    changed_files = (
        None if rebuild else warehouse.written_since(SALES_CLEAN, settings.calendar)
    )
    ids = (
        {}
        if changed_files is None
        else _get_affected_member_ids(
            warehouse, warehouse.read(SALES_CLEAN, changed_files)
        )
    )
    max_keys = get_max_keys(warehouse, ALL_DIMENSIONS)
    with warehouse.transaction() as txn:

        def load_in_order(*chain: Dimension) -> dict[Table, MergeCounts]:
            return {
                dim.table: load_dimension(txn, dim, max_keys[dim], ids.get(dim))
                for dim in chain
            }

        dependency_chains = ((SUPPLIER, PRODUCT), (STORE,), (CUSTOMER,))
        results = run_concurrently(
            warehouse.spark,
            *(partial(load_in_order, *chain) for chain in dependency_chains)
        )
    return {table: counts for result in results for table, counts in result.items()}


def get_max_keys(
    warehouse: Warehouse, dims: Sequence[Dimension]
) -> dict[Dimension, int]:
    """Return each dimension's maximum key in one scan. Includes orphaned foreign keys so new members never reuse them."""
    tables = dict.fromkeys(
        table
        for dim in dims
        for table in (dim.table, dim.referrer)
        if table in warehouse
    )
    keys = [dim.key for dim in dims]
    keys_df = union_by_name(
        warehouse.read(table).select(*(key for key in keys if key in table.columns))
        for table in tables
    )
    return dict(
        zip(
            dims,
            keys_df.agg(*(F.greatest(F.max(key), F.lit(0)) for key in keys)).first(),
        )
    )


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    highest_key: int,
    ids: DataFrame | None = None,
) -> MergeCounts:
    """Upsert staged members into one dimension, optionally restricted to `ids`."""
    incoming_df = materialize(dimensions.get_staged_members(warehouse, dimension, ids))
    affected_files = warehouse.overlap(
        dimension.table, incoming_df.select(dimension.id)
    ).files
    merged_df = dimensions.merge_members(
        dimension,
        warehouse.read(dimension.table, affected_files),
        incoming_df,
        highest_key,
    )
    observation = Observation()
    metrics = (
        F.count_if("is_new").alias("rows_inserted"),
        F.count_if("is_updated").alias("rows_updated"),
    )
    warehouse.append(
        dimension.table,
        merged_df.observe(observation, *metrics),
        instead_of=affected_files,
    )
    return MergeCounts(**observation.get)


def _get_affected_member_ids(
    warehouse: Warehouse, changed: DataFrame
) -> Mapping[Dimension, DataFrame]:
    """Return the member IDs that the changed sales reference now or referenced before being corrected."""

    def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return prefilter_by_keys(df, keys_df).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )

    existing_sales = semi_join(
        warehouse.read(FACT_SALES), changed.select("transaction_id")
    )
    previous_keys = materialize(existing_sales.select(*(dim.key for dim in _GROWING)))

    def get_member_ids(dimension: Dimension) -> DataFrame:
        previous_members = semi_join(
            warehouse.read(dimension.table), previous_keys.select(dimension.key)
        )
        return materialize(
            previous_members.select(dimension.id)
            .union(changed.select(dimension.id))
            .distinct()
        )

    return dict(
        zip(
            _GROWING,
            run_concurrently(
                warehouse.spark, *(partial(get_member_ids, dim) for dim in _GROWING)
            ),
        )
    )


@scratch_scope()
def load_fact(
    warehouse: Warehouse, settings: Settings = DEFAULTS, *, rebuild: bool = False
) -> WriteResult:
    """Upsert sales staged since the last load into the fact table. An initial load or rebuild processes all sales."""
    changed_files = (
        None if rebuild else warehouse.written_since(SALES_CLEAN, settings.calendar)
    )
    staged_df = warehouse.read(SALES_CLEAN, changed_files)
    if changed_files and not set(changed_files) <= set(warehouse.paths(SALES_CLEAN)):
        # Later corrections superseded some of these rows, so look up the current versions by ID.
        ids = staged_df.select("transaction_id")
        staged_df = prefilter_by_keys(warehouse.read(SALES_CLEAN), ids).join(
            ids, "transaction_id", "left_semi"
        )
    with warehouse.transaction() as txn:
        write_result = upsert_fact(txn, staged_df)
        txn.set_bookmark(SALES_CLEAN, settings.calendar)
    return write_result


def upsert_fact(warehouse: Warehouse, staged_df: DataFrame) -> WriteResult:
    """Upsert staged sales into the fact table using the current dimensions. Transaction IDs must be unique."""
    dimension_dfs = {
        dimension: warehouse.read(dimension.table) for dimension in FACT_DIMENSIONS
    }
    overlap = warehouse.overlap(FACT_SALES, staged_df.select("transaction_id"))
    fact_df = fact_rows(
        staged_df,
        dimension_dfs,
        get_calendar_dates(warehouse),
        stored=warehouse.read(FACT_SALES, overlap.files),
        highest_key=max_key(warehouse.read(FACT_SALES), "sale_key"),
    )
    return warehouse.upsert(FACT_SALES, fact_df, ["transaction_id"], overlap)
