"""Register a warehouse's tables and views with Spark SQL, and list them."""

from pyspark.sql import DataFrame

from tillhouse.mart.dates import get_calendar
from tillhouse.mart.views import SERVING_VIEWS
from tillhouse.operators.reshape import count_rows
from tillhouse.schema import DIM_DATE, WAREHOUSE_TABLES
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse


def _tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        table.name: (
            get_calendar(warehouse) if table is DIM_DATE else warehouse.read(table)
        )
        for table in WAREHOUSE_TABLES
    }


def register_views(warehouse: Warehouse) -> None:
    """Register the current state of each table and serving view as a temp view of the same name."""
    views = {name: build_view(warehouse) for name, build_view in SERVING_VIEWS.items()}
    for name, df in (_tables(warehouse) | views).items():
        df.createOrReplaceTempView(name)


def list_tables_and_views(warehouse: Warehouse) -> DataFrame:
    """List all tables and views by layer, with row counts for the tables."""
    objects = [(table.layer, table.name, "table") for table in WAREHOUSE_TABLES]
    objects += [("mart", name, "view") for name in SERVING_VIEWS]
    schema = dict.fromkeys(("layer", "object_name", "object_type"), "string")
    catalog = create_literal_df(
        warehouse.spark, schema, [dict(zip(schema, entry)) for entry in objects]
    )
    with_counts = catalog.join(
        count_rows("object_name", _tables(warehouse)), "object_name", "left"
    )
    return with_counts.select(*schema, "row_count").orderBy(
        "layer", "object_type", "object_name"
    )
