"""Frequency tables for source fields, and the profiles derived directly from them.

Most profiles need only a table of `column_name`, `value` and `row_count`, so they can share a single scan.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_ratio, sum_or_zero
from tillhouse.functions.text import empty_to_null, normalize_case, has_value
from tillhouse.operators.reshape import (
    fill_missing_labels,
    index_to_name,
    explode_measures,
)
from tillhouse.schema import DELIVERED_FIELDS
from tillhouse.sources.raw import repartition_by_lineage

# Fields expected to have low cardinality.
CATEGORICAL_FIELDS = (
    "transaction_status",
    "store_type",
    "store_name",
    "district_name",
    "customer_loyalty_status",
    "product_category",
    "product_department",
    "payment_method",
    "discount_applied",
    "tax_rate",
)
LABEL_FIELDS = ("transaction_status", "store_type", "payment_method")

# 2**14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
SKETCH_GROUPS = 256


def unpivot_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot fields to one row per occurrence, with the same schema as `count_value_frequencies`.

    This avoids a shuffle for profiles that only sum `row_count`.
    """
    measures = {
        name: {
            "value": empty_to_null(F.col(name)),
            "row_count": F.lit(1).cast("bigint"),
        }
        for name in fields
    }
    return df.select(explode_measures("column_name", measures))


def count_value_frequencies(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows per `column_name` and `value`, including nulls, for all the given fields in one scan."""
    exploded_df = df.select(F.posexplode(F.array(*fields)).alias("field_no", "text"))
    value_counts = exploded_df.groupBy(
        "field_no", empty_to_null(F.col("text")).alias("value")
    ).agg(F.count("*").alias("row_count"))
    return value_counts.select(
        index_to_name(fields, "field_no").alias("column_name"), "value", "row_count"
    )


def filter_by_fields(value_counts: DataFrame, fields: Iterable[str]) -> DataFrame:
    return value_counts.filter(F.col("column_name").isin(*fields))


def profile_completeness(
    value_counts: DataFrame, fields: Sequence[str] = DELIVERED_FIELDS
) -> DataFrame:
    """Compute null counts and exact distinct counts per field from `count_value_frequencies` output."""
    stats_df = (
        filter_by_fields(value_counts, fields)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("total_rows"),
            sum_or_zero(F.when(F.isnull("value"), F.col("row_count"))).alias(
                "null_rows"
            ),
            F.count("value").alias("distinct_values"),
        )
    )
    return fill_missing_labels(stats_df, "column_name", fields).select(
        "column_name",
        "total_rows",
        "null_rows",
        safe_ratio("null_rows", "total_rows").alias("null_share"),
        "distinct_values",
    )


def estimate_cardinality(
    df: DataFrame, fields: Sequence[str] = DELIVERED_FIELDS
) -> DataFrame:
    """Estimate distinct counts per field with HyperLogLog. Only the sketches are shuffled, not the values."""
    columns = {name: empty_to_null(F.col(name)) for name in fields}
    sketches = (
        F.hll_sketch_agg(column, SKETCH_PRECISION).alias(name)
        for name, column in columns.items()
    )
    non_null_counts = (
        F.count(column).alias(f"{name}_rows") for name, column in columns.items()
    )
    final_aggs = {
        name: {
            "non_null_rows": sum_or_zero(f"{name}_rows"),
            "approx_distinct": F.hll_sketch_estimate(F.hll_union_agg(name)),
        }
        for name in fields
    }
    partial_aggs_df = df.groupBy(F.spark_partition_id() % SKETCH_GROUPS).agg(
        *sketches, *non_null_counts
    )
    return partial_aggs_df.agg(explode_measures("column_name", final_aggs))


def detect_case_variants(
    value_counts: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Flag fields with values that differ only by case or padding, using `count_value_frequencies` output."""
    distinct_counts = (
        filter_by_fields(value_counts, fields)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("distinct_raw"),
            F.count_distinct(normalize_case(F.col("value"))).alias("distinct_folded"),
        )
    )
    has_drift = F.col("distinct_raw") != F.col("distinct_folded")
    return fill_missing_labels(distinct_counts, "column_name", fields).withColumn(
        "has_drift", has_drift
    )


def list_value_variants(
    value_counts: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """List each field's distinct raw values, most frequent first, from `count_value_frequencies` output."""
    return filter_by_fields(value_counts, fields).orderBy(
        "column_name", F.desc("row_count")
    )


def profile_missing_patterns(
    df: DataFrame, fields: Sequence[str] = DELIVERED_FIELDS
) -> DataFrame:
    """Count records per combination of missing fields (blank or a null token), most frequent first.

    Fields that are always missing together, such as customer fields on a walk-in sale, indicate structurally missing
    values rather than data loss.
    """
    missing_fields = F.concat_ws(
        ",", *(F.when(has_value(F.col(name)), None).otherwise(name) for name in fields)
    )
    by_pattern = repartition_by_lineage(df).groupBy(
        missing_fields.alias("missing_fields")
    )
    return by_pattern.agg(F.count("*").alias("row_count")).orderBy(F.desc("row_count"))
