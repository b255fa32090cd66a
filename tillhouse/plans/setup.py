"""Initialize a warehouse for its first load."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.mart.dates import extend_calendar, public_holidays
from tillhouse.mart.dimensions import ALL_DIMENSIONS, Dimension
from tillhouse.schema import HOLIDAYS, WAREHOUSE_TABLES
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.raw import key_by_content
from tillhouse.sources.warehouse import Warehouse


def prepare(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    holidays: DataFrame | None = None,
) -> None:
    """Create any missing tables in the four layers, extend the date dimension and seed the Unknown members.

    `holidays` defaults to the warehouse's holidays table if it exists, and to the public holidays otherwise.
    """
    spark = warehouse.spark
    if holidays is None:
        holidays = (
            warehouse.read(HOLIDAYS)
            if HOLIDAYS in warehouse
            else public_holidays(spark, settings)
        )
    with warehouse.transaction() as txn:
        txn.create(*WAREHOUSE_TABLES)
        seed_tasks = [
            partial(_seed_unknown_member, txn, dimension)
            for dimension in ALL_DIMENSIONS
            if not txn.paths(dimension.table)
        ]
        run_concurrently(
            spark,
            partial(extend_calendar, txn, holidays, settings),
            partial(key_by_content, txn),
            *seed_tasks
        )


def _seed_unknown_member(warehouse: Warehouse, dimension: Dimension) -> None:
    table = dimension.table
    warehouse.append(
        table,
        create_literal_df(warehouse.spark, table.columns, [dimension.unknown_member]),
    )
