"""Product sales, return rate and supplier reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.fields import DEFAULT_DEPARTMENT
from tillhouse.functions.measures import (
    sum_amount_where,
    sum_money,
    percent,
    sum_or_zero,
)
from tillhouse.functions.rules import COMPLETED, RETURNED, has_status, is_net_revenue
from tillhouse.mart.views import enriched
from tillhouse.operators.lookup import filter_by_existing_keys
from tillhouse.operators.ranking import top_per_key
from tillhouse.schema import DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER, FACT_SALES, UNKNOWN
from tillhouse.sources.warehouse import Warehouse

HIERARCHY = ("department", "category", "subcategory")


def return_rate_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Count completed and returned line items per category, with returns as a percentage of all its line items."""
    warehouse = Warehouse(spark, location)
    suppliers = warehouse.read(DIM_SUPPLIER).select("supplier_key")
    return (
        enriched(
            warehouse, ["product_key", "transaction_status"], joined_later=DIM_PRODUCT
        )
        .groupBy("product_key")
        .agg(
            F.count_if(has_status(COMPLETED)).alias("completed_lines"),
            F.count_if(has_status(RETURNED)).alias("returned_lines"),
            F.count("*").alias("lines"),
        )
        .join(
            filter_by_existing_keys(
                warehouse.read(DIM_PRODUCT), suppliers, spread_by="product_key"
            ),
            "product_key",
        )
        .groupBy("category")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("completed_lines", "returned_lines", "lines")
            )
        )
        .withColumn("return_rate_pct", percent("returned_lines", "lines"))
        .drop("lines")
        .orderBy(F.desc("return_rate_pct"))
    )


def product_hierarchy_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up net revenue by department, category and subcategory. Subtotals include unknown products."""
    warehouse = Warehouse(spark, location)
    sum_exprs = (
        F.sum(name).alias(name) for name in ("quantity", "total_amount", "tax_amount")
    )
    return (
        warehouse.read(FACT_SALES)
        .filter(is_net_revenue())
        .groupBy("product_key")
        .agg(F.count("*").alias("lines"), *sum_exprs)
        .join(warehouse.read(DIM_PRODUCT), "product_key", "left")
        .fillna({"department": DEFAULT_DEPARTMENT})
        .rollup(*HIERARCHY)
        .agg(
            (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("lines").alias("lines"),
            sum_or_zero("quantity").alias("units"),
            sum_money().alias("net_revenue"),
            sum_money("tax_amount").alias("tax"),
        )
        .select("level", *HIERARCHY, "lines", "units", "net_revenue", "tax")
    )


def supplier_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Compute every supplier's product counts, net revenue and return rate, joining sales via the product dimension."""
    warehouse = Warehouse(spark, location)
    product_sales = (
        warehouse.read(FACT_SALES)
        .groupBy("product_key")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(has_status(RETURNED)).alias("returned_lines"),
            sum_amount_where(is_net_revenue()).alias("total_amount"),
        )
    )
    supplier_totals = (
        warehouse.read(DIM_PRODUCT)
        .join(product_sales, "product_key", "left")
        .groupBy("supplier_key")
        .agg(
            F.count("*").alias("products"),
            F.count("lines").alias("products_sold"),
            sum_or_zero("lines").alias("lines"),
            sum_or_zero("returned_lines").alias("returned_lines"),
            sum_money().alias("net_revenue"),
        )
    )
    count_cols = ["products", "products_sold", "lines", "returned_lines"]
    return_rate = percent("returned_lines", "lines").alias("return_rate_pct")
    return (
        warehouse.read(DIM_SUPPLIER)
        .join(supplier_totals, "supplier_key", "left")
        .fillna(0, [*count_cols, "net_revenue"])
        .select("supplier_id", "supplier_name", *count_cols, return_rate, "net_revenue")
    )


def top_products_per_store(
    spark: SparkSession, location: str, limit: int = 10
) -> DataFrame:
    """Return each store's top `limit` products by net revenue, breaking ties by lowest product ID."""
    warehouse = Warehouse(spark, location)
    product_sales = (
        warehouse.read(FACT_SALES)
        .filter(
            is_net_revenue()
            & (F.col("store_key") != UNKNOWN)
            & (F.col("product_key") != UNKNOWN)
        )
        .groupBy("store_key", "product_key")
        .agg(sum_or_zero("quantity").alias("units"), sum_money().alias("net_revenue"))
        .join(warehouse.read(DIM_PRODUCT), "product_key")
    )
    top_products = top_per_key(
        product_sales, ["store_key"], [F.desc("net_revenue"), "product_id"], limit
    )
    with_store = top_products.join(warehouse.read(DIM_STORE), "store_key")
    return with_store.select(
        "store_id", "position", "product_id", "product_name", "units", "net_revenue"
    )
