"""Monitor how often sales fall back to a dimension's Unknown member.

A dimension lookup that stops matching raises no error, so the failure is only visible in these metrics.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_ratio
from tillhouse.operators.reshape import explode_measures
from tillhouse.schema import UNKNOWN

DIMENSION_KEYS = ("customer_key", "store_key", "product_key", "date_key")


def _count_unknown_rows(key: str) -> Column:
    return F.count_if(F.col(key) == UNKNOWN)


def count_unknown_member_usage(fact_df: DataFrame) -> DataFrame:
    """Count the fact rows that reference each dimension's Unknown member, sorted by descending count."""
    count_exprs = {
        key: {"unknown_rows": _count_unknown_rows(key), "total_rows": F.count("*")}
        for key in DIMENSION_KEYS
    }
    return fact_df.agg(explode_measures("dimension", count_exprs)).orderBy(
        F.desc("unknown_rows")
    )


def detect_unknown_member_spikes(
    fact_df: DataFrame, min_rows: int, factor: float
) -> DataFrame:
    """Compute the share of Unknown member rows per batch and dimension, and flag spikes.

    A spike has at least `min_rows` Unknown rows and a share greater than `factor` times the overall share.
    """
    count_exprs = [
        F.count("*").alias("rows"),
        *(_count_unknown_rows(key).alias(key) for key in DIMENSION_KEYS),
    ]
    batch_counts_df = (
        fact_df.groupBy("batch_id")
        .agg(*count_exprs)
        .withColumn("overall", fact_df.agg(F.struct(*count_exprs)).scalar())
    )
    measures_by_dimension = {
        key: {"unknown_rows": F.col(key), "all_unknown": F.col("overall")[key]}
        for key in DIMENSION_KEYS
    }

    def multiply_as_decimal(left_col: str, right_col: str) -> Column:
        return F.col(left_col).cast("decimal(19,0)") * F.col(right_col)

    # Cross-multiply integers to avoid rounding errors, so a share exactly at the threshold is not flagged as a spike.
    threshold_ratio = Fraction(str(factor))
    exceeds_threshold = (
        multiply_as_decimal("unknown_rows", "all_rows") * threshold_ratio.denominator
        > multiply_as_decimal("all_unknown", "rows") * threshold_ratio.numerator
    )
    return batch_counts_df.select(
        "batch_id",
        "rows",
        F.col("overall.rows").alias("all_rows"),
        explode_measures("dimension", measures_by_dimension),
    ).select(
        "batch_id",
        "dimension",
        F.col("rows").alias("batch_rows"),
        "unknown_rows",
        safe_ratio("unknown_rows", "rows").alias("unknown_share"),
        safe_ratio("all_unknown", "all_rows").alias("overall_share"),
        ((F.col("unknown_rows") >= min_rows) & exceeds_threshold).alias("is_spike"),
    )
