"""Profile candidate keys for uniqueness and format validity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identity import INVOICE_PATTERN, UUID_PATTERN, content_hash
from tillhouse.functions.measures import safe_ratio, sum_or_zero
from tillhouse.functions.text import empty_to_null, full_match
from tillhouse.operators.ranking import with_examples
from tillhouse.operators.reshape import fill_missing_labels, explode_measures
from tillhouse.profiling.values import filter_by_fields

KEY_PATTERNS = {"transaction_id": UUID_PATTERN, "invoice_number": INVOICE_PATTERN}
KEY_FIELDS = ("content", *KEY_PATTERNS)

# Fields that should be the same on every line item in a basket.
BASKET_FIELDS = (
    "transaction_date",
    "store_id",
    "customer_id",
    "payment_method",
    "sales_staff_id",
)


def with_content_hash(records: DataFrame) -> DataFrame:
    """Add a hash of the full record so it can be counted like any other field."""
    return records.withColumn("content", content_hash())


def profile_key_uniqueness(frequencies: DataFrame) -> DataFrame:
    """Return one row of distinct and duplicate counts for `KEY_FIELDS` from `count_value_frequencies` output."""

    def is_field(name: str) -> Column:
        return F.col("column_name") == name

    total_rows = sum_or_zero(F.when(is_field("content"), F.col("row_count")))
    is_not_null = F.isnotnull("value")
    return filter_by_fields(frequencies, KEY_FIELDS).agg(
        total_rows.alias("total_rows"),
        (total_rows - F.count_if(is_field("content"))).alias("duplicate_rows"),
        F.count_if(is_field("transaction_id") & is_not_null).alias(
            "distinct_transaction_ids"
        ),
        (total_rows - F.count_if(is_field("transaction_id"))).alias(
            "duplicate_transaction_ids"
        ),
        F.count_if(is_field("invoice_number") & is_not_null).alias(
            "distinct_invoice_numbers"
        ),
    )


def invoice_conflicts(records: DataFrame) -> DataFrame:
    """Count repeated invoice numbers with conflicting values per basket field. A valid basket id has no conflicts."""
    values = {name: empty_to_null(F.col(name)) for name in BASKET_FIELDS}
    conflict_flags = (
        (F.min(value) != F.max(value)).alias(name) for name, value in values.items()
    )
    invoices = records.filter(F.col("invoice_number") != "").groupBy("invoice_number")
    repeated = invoices.agg(F.count("*").alias("records"), *conflict_flags).filter(
        F.col("records") > 1
    )
    counts = {
        name: {
            "repeated_invoices": F.count("*"),
            "conflicting_invoices": F.count_if(name),
        }
        for name in values
    }
    conflict_share = safe_ratio("conflicting_invoices", "repeated_invoices")
    return repeated.agg(explode_measures("attribute", counts)).withColumn(
        "conflict_share", conflict_share
    )


def check_patterns(
    value_counts: DataFrame, patterns: Mapping[str, str], examples: int
) -> DataFrame:
    """Count records that do and do not match each field's pattern, with the smallest distinct mismatches as examples."""
    checks = (
        F.when(F.col("column_name") == name, full_match(F.col("value"), pattern))
        for name, pattern in patterns.items()
    )
    checked = filter_by_fields(value_counts, patterns).withColumn(
        "fits", F.coalesce(*checks, F.lit(False))
    )
    counts = checked.groupBy("column_name").agg(
        sum_or_zero(F.when(F.col("fits"), F.col("row_count"))).alias("matching"),
        sum_or_zero(F.when(~F.col("fits"), F.col("row_count"))).alias("not_matching"),
    )
    mismatches = (
        checked.filter("NOT fits").select("column_name", "value").dropna().distinct()
    )
    summary = fill_missing_labels(counts, "column_name", list(patterns))
    return with_examples(summary, mismatches, "column_name", ["value"], examples)


def check_key_formats(value_counts: DataFrame) -> DataFrame:
    return check_patterns(value_counts, KEY_PATTERNS, examples=3)
