"""Customer reports: revenue by segment and distinct customer counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import divide_money, sum_money, sum_or_zero
from tillhouse.functions.rules import is_net_revenue
from tillhouse.functions.temporal import month_of
from tillhouse.mart.dates import join_dates, get_calendar_dates
from tillhouse.mart.views import enriched
from tillhouse.schema import DIM_CUSTOMER, FACT_SALES, MONEY, MONEY_TOTAL, UNKNOWN
from tillhouse.sources.warehouse import Warehouse

WALK_IN_SEGMENT = "Walk-in / Guest"

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_PRECISION = 13


def known_customer_sales(warehouse: Warehouse) -> DataFrame:
    """Return net revenue line items, excluding walk-in customers."""
    return warehouse.read(FACT_SALES).filter(
        is_net_revenue() & (F.col("customer_key") != UNKNOWN)
    )


def loyalty_vs_walk_in(spark: SparkSession, location: str) -> DataFrame:
    """Return net revenue and average line item value for each loyalty tier and for walk-in customers."""
    warehouse = Warehouse(spark, location)
    segment = F.when(F.col("customer_key") == UNKNOWN, WALK_IN_SEGMENT).otherwise(
        F.col("loyalty_status")
    )
    return (
        enriched(
            warehouse,
            ["customer_key", "total_amount"],
            where=is_net_revenue(),
            joined_later=DIM_CUSTOMER,
        )
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("lines"),
            F.sum("total_amount").alias("revenue"),
            F.count("total_amount").alias("priced"),
        )
        .join(warehouse.read(DIM_CUSTOMER), "customer_key")
        .groupBy(segment.alias("customer_segment"))
        .agg(
            F.sum("lines").alias("line_items"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
            F.sum("priced").alias("priced_lines"),
        )
        .withColumn(
            "avg_line_item_spend", divide_money("total_revenue", "priced_lines", MONEY)
        )
        .drop("priced_lines")
        .orderBy(F.desc_nulls_first("total_revenue"))
    )


def customer_segment_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return customer counts and net revenue by loyalty tier and email domain, including non-buyers."""
    warehouse = Warehouse(spark, location)
    known_date_key = F.nullif("date_key", F.lit(UNKNOWN))
    buyers = (
        known_customer_sales(warehouse)
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("lines"),
            sum_money().alias("total_amount"),
            (F.min(known_date_key) < F.max(known_date_key)).alias("came_back"),
        )
    )
    return (
        warehouse.read(DIM_CUSTOMER)
        .filter(F.col("customer_key") != UNKNOWN)
        .join(buyers, "customer_key", "left")
        .groupBy("loyalty_status", "email_domain")
        .agg(
            F.count("*").alias("customers"),
            F.count("lines").alias("buyers"),
            F.count_if("came_back").alias("repeat_buyers"),
            sum_or_zero("lines").alias("lines"),
            sum_money().alias("net_revenue"),
        )
        .withColumn("revenue_per_buyer", divide_money("net_revenue", "buyers"))
    )


def approx_distinct_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct known customers per store and month. A null store or month marks a total row.

    HyperLogLog sketches are built from the fact table once per store and month, then merged to compute the totals.
    """
    warehouse = Warehouse(spark, location)
    months = get_calendar_dates(warehouse).select(
        "date_key", month_of(F.col("full_date")).alias("month")
    )
    return (
        join_dates(known_customer_sales(warehouse), months)
        .groupBy("store_key", "month")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_key", SKETCH_PRECISION).alias("sketch"),
        )
        .cube("store_key", "month")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
    )
