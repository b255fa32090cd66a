"""Refund and discount reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money, percent, safe_ratio, sum_or_zero
from tillhouse.functions.rules import CANCELED, RETURNED, has_status, is_net_revenue
from tillhouse.mart.dates import get_calendar_dates, with_month
from tillhouse.operators.running import with_median_values
from tillhouse.schema import FACT_SALES
from tillhouse.sources.warehouse import Warehouse


def refunds_by_payment_method(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate returns and cancellations by payment method and month, with the exact median refund."""
    warehouse = Warehouse(spark, location)
    group_cols = ("payment_method", "month")
    count_exprs = {
        "lines": F.count("*"),
        "returned_lines": F.count_if(has_status(RETURNED)),
        "canceled_lines": F.count_if(has_status(CANCELED)),
    }
    counts_by_amount = (
        with_month(warehouse.read(FACT_SALES), get_calendar_dates(warehouse))
        .groupBy(
            *group_cols,
            F.when(has_status(RETURNED), F.col("total_amount")).alias("refund"),
        )
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        with_median_values(counts_by_amount, group_cols, "refund", "lines")
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            sum_money(F.col("refund") * F.col("lines")).alias("refund_amount"),
            F.avg("middle").cast("double").alias("median_refund"),
        )
        .withColumn("return_rate_pct", percent("returned_lines", "lines"))
    )


def promotion_discount_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate net sales and discount amounts by promotion and discount flag; either can occur without the other."""
    has_discount = F.coalesce(F.col("discount_rate") > 0, F.lit(False))
    discount_amount = F.col("quantity") * (F.col("base_price") - F.col("unit_price"))
    line_share = safe_ratio(
        "lines", F.sum("lines").over(Window.partitionBy("promotion_name"))
    ).alias("line_share")
    return (
        Warehouse(spark, location)
        .read(FACT_SALES)
        .filter(is_net_revenue())
        .groupBy("promotion_name", has_discount.alias("has_discount"))
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero("quantity").alias("units"),
            sum_money().alias("net_revenue"),
            sum_or_zero(discount_amount, "decimal(34,2)").alias("discount_amount"),
        )
        .select(
            "promotion_name",
            "has_discount",
            "lines",
            line_share,
            "units",
            "net_revenue",
            "discount_amount",
        )
    )
