"""Summaries, drill-downs and threshold sensitivity analysis for data quality flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    sum_amount_where,
    sum_money,
    safe_ratio,
    sum_or_zero,
)
from tillhouse.functions.rules import (
    COMPLETED,
    NON_REVENUE_FLAGS,
    QualityFlag,
    has_flag,
    has_status,
    is_net_revenue,
)
from tillhouse.mart.views import flag_counts


def summarize_flags(staged_df: DataFrame) -> DataFrame:
    """Summarize the flags set on at least one staged sale, most frequent first."""
    return (
        flag_counts(staged_df)
        .filter(F.col("rows_flagged") > 0)
        .select(
            "flag_name",
            "rows_flagged",
            safe_ratio(F.col("rows_flagged") * 100, "all_rows").alias("pct_of_staging"),
        )
        .orderBy(F.desc("rows_flagged"))
    )


def flagged(staged_df: DataFrame) -> DataFrame:
    """Return flagged staged sales with decoded flag names, for the source system's owners to review."""
    flag_names = F.concat_ws(
        ",", *(F.when(has_flag(flag), flag.label) for flag in QualityFlag)
    )
    sale_columns = (
        "transaction_id",
        "transaction_date",
        "store_id",
        "total_amount",
        "dq_flags",
    )
    flagged_df = staged_df.filter(F.col("dq_flags") != 0)
    return flagged_df.select(
        *sale_columns,
        flag_names.alias("flag_names"),
        is_net_revenue().alias("counts_as_revenue")
    )


def threshold_sensitivity(
    fact_df: DataFrame, thresholds: Sequence[int], load_threshold: int
) -> DataFrame:
    """Compute net revenue under alternative quantity outlier thresholds without reloading the data.

    Outliers were flagged at load time, before fractional quantities were truncated. The stored flag is therefore used
    at `load_threshold`, where the result matches the warehouse's net revenue. At other thresholds, the stored quantity
    determines which lines become or stop being outliers.
    """
    is_revenue_candidate = has_status(COMPLETED) & ~has_flag(
        NON_REVENUE_FLAGS & ~QualityFlag.QUANTITY_OUTLIER
    )
    by_quantity = fact_df.filter(is_revenue_candidate).groupBy(
        "quantity", has_flag(QualityFlag.QUANTITY_OUTLIER).alias("is_flagged")
    )
    threshold = F.col("threshold")
    is_flagged = F.col("is_flagged")
    exceeds_threshold = F.coalesce(F.col("quantity") > threshold, is_flagged)
    is_outlier = (
        F.when(threshold < load_threshold, is_flagged | exceeds_threshold)
        .when(threshold > load_threshold, is_flagged & exceeds_threshold)
        .otherwise(is_flagged)
    )
    return (
        by_quantity.agg(F.count("*").alias("lines"), sum_money().alias("total_amount"))
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("threshold")
        .agg(
            sum_or_zero(F.when(is_outlier, F.col("lines"))).alias("outlier_lines"),
            sum_amount_where(is_outlier).alias("outlier_amount"),
            sum_or_zero(F.when(~is_outlier, F.col("lines"))).alias("net_lines"),
            sum_amount_where(~is_outlier).alias("net_revenue"),
        )
        .orderBy("threshold")
    )
