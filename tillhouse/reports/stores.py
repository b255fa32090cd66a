"""Store and staff performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amount_where, sum_money, safe_ratio
from tillhouse.functions.rules import CANCELED, RETURNED, has_status, is_net_revenue
from tillhouse.functions.temporal import hour_of, month_of
from tillhouse.mart.dates import (
    get_calendar,
    join_dates,
    is_trading_day,
    exclude_unknown_date,
)
from tillhouse.mart.views import net_revenue
from tillhouse.operators.lookup import lookup_join
from tillhouse.schema import DIM_STORE, FACT_SALES, MONEY_TOTAL
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def revenue_by_store(spark: SparkSession, location: str) -> DataFrame:
    """Return net revenue and transaction counts by district and store, highest revenue first."""
    store_cols = ("district_name", "store_name", "store_type")
    return (
        net_revenue(
            Warehouse(spark, location), [*store_cols, "transaction_id", "total_amount"]
        )
        .groupBy(*store_cols)
        .agg(
            F.count_distinct("transaction_id").alias("transactions"),
            F.sum("total_amount").cast(MONEY_TOTAL).alias("net_revenue"),
        )
        .orderBy(F.desc_nulls_first("net_revenue"))
    )


def monthly_store_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return each store's monthly net revenue (total, per trading day, per square metre), flagging partial months."""
    warehouse = Warehouse(spark, location)
    days = exclude_unknown_date(get_calendar(warehouse)).withColumn(
        "month", month_of(F.col("full_date"))
    )
    monthly_sales = materialize(
        join_dates(warehouse.read(FACT_SALES).filter(is_net_revenue()), days)
        .groupBy("store_key", "month")
        .agg(
            sum_money().alias("total_amount"),
            F.min("full_date").alias("first"),
            F.max("full_date").alias("last"),
        )
        .join(
            warehouse.read(DIM_STORE).select("store_key", "store_id", "store_size_sqm"),
            "store_key",
        )
    )
    min_date, max_date = monthly_sales.agg(F.min("first"), F.max("last")).first()
    months = (
        days.filter(F.col("full_date").between(min_date, max_date))
        .groupBy("month")
        .agg(
            F.count_if(is_trading_day()).cast("int").alias("trading_days"),
            (F.count("*") < F.dayofmonth(F.last_day(F.min("full_date")))).alias(
                "is_partial"
            ),
        )
    )
    # Add a null-amount row for every store and month so that months without sales still appear in the trend.
    month_starts = F.sequence(
        F.trunc(F.lit(min_date), "month"),
        F.lit(max_date).cast("date"),
        F.expr("INTERVAL 1 MONTH"),
    )
    store_cols = ("store_id", "store_size_sqm")
    month_spine = (
        monthly_sales.select(*store_cols)
        .distinct()
        .withColumn("month", F.explode(F.transform(month_starts, month_of)))
    )
    revenue_per_day = F.col("revenue_per_day")
    area = F.col("store_size_sqm")
    prev_revenue_per_day = F.lag(revenue_per_day).over(
        Window.partitionBy("store_id").orderBy("month")
    )
    revenue = F.col("net_revenue").cast("double")
    return (
        monthly_sales.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(*store_cols, "month")
        .agg(sum_money().alias("net_revenue"))
        .join(F.broadcast(months), "month")
        .withColumn("revenue_per_day", safe_ratio(revenue, "trading_days"))
        .select(
            "store_id",
            "month",
            "net_revenue",
            "trading_days",
            "is_partial",
            revenue_per_day,
            F.when(area > 0, revenue / area).alias("revenue_per_sqm"),
            F.when(
                prev_revenue_per_day > 0, revenue_per_day / prev_revenue_per_day
            ).alias("ratio_to_previous"),
        )
    )


def hourly_sales_pattern(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate net sales by store type, weekday, holiday flag and hour, for planning opening hours and staffing."""
    warehouse = Warehouse(spark, location)
    sales = join_dates(
        warehouse.read(FACT_SALES).filter(is_net_revenue()),
        exclude_unknown_date(get_calendar(warehouse)),
    )
    store_types = {
        "store_key": warehouse.read(DIM_STORE).select("store_key", "store_type")
    }
    return (
        lookup_join(sales, store_types, spread_by="sale_key")
        .groupBy(
            "store_type",
            "day_of_week",
            "is_holiday",
            hour_of(F.col("transaction_time")).alias("hour_of_day"),
        )
        .agg(F.count("*").alias("lines"), sum_money().alias("net_revenue"))
        .withColumn(
            "line_share",
            safe_ratio("lines", F.sum("lines").over(Window.partitionBy("store_type"))),
        )
    )


def cashier_audit(spark: SparkSession, location: str) -> DataFrame:
    """Compare each cashier's returns and cancellations with those of their peers in the same store."""
    fact = Warehouse(spark, location).read(FACT_SALES)
    cashiers = (
        fact.dropna(subset="sales_staff_name")
        .groupBy("store_key", "sales_staff_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(has_status(RETURNED)).alias("returned_lines"),
            F.count_if(has_status(CANCELED)).alias("canceled_lines"),
            sum_amount_where(has_status(RETURNED, CANCELED)).alias("reversed_amount"),
        )
    )
    # Window partitions stay small: they hold one row per cashier, not one per sale.
    store_window = Window.partitionBy("store_key")
    lines = F.col("lines")
    reversals = F.col("returned_lines") + F.col("canceled_lines")
    reversal_rate = safe_ratio(reversals, lines)
    return cashiers.withColumns(
        {
            "reversal_rate": reversal_rate,
            "peer_rate": safe_ratio(
                F.sum(reversals).over(store_window) - reversals,
                F.sum(lines).over(store_window) - lines,
            ),
            "store_rank": F.rank().over(store_window.orderBy(reversal_rate.desc())),
        }
    )
