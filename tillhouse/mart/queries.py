"""Entry points for the serving views and the catalog. Each takes a SparkSession and a warehouse location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mart import catalog, views
from tillhouse.sources.warehouse import Warehouse


def sales_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Return every sale with its calendar, store, product, supplier and customer attributes."""
    return views.enriched(Warehouse(spark, location))


def net_revenue_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the completed sales that qualify as net revenue."""
    return views.net_revenue(Warehouse(spark, location))


def returns_and_cancellations(spark: SparkSession, location: str) -> DataFrame:
    """Return the line items whose status excludes them from revenue."""
    return views.not_recognized(Warehouse(spark, location))


def dq_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count fact rows per data quality flag."""
    return views.quality_scorecard(Warehouse(spark, location))


def inspect_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Register all tables and views as temp views and list them, with row counts for the tables."""
    warehouse = Warehouse(spark, location)
    catalog.register_views(warehouse)
    return catalog.list_tables_and_views(warehouse)
