"""Profile customer fields using aggregates only, so names and email addresses never appear in the output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.numbers import strict_number
from tillhouse.functions.privacy import has_one_at_sign
from tillhouse.profiling.values import filter_by_fields

_PII_FIELDS = {
    "name": "customer_name",
    "email": "customer_email",
    "loyalty": "customer_loyalty_status",
}
CUSTOMER_FIELDS = ("customer_id", "customer_name", "customer_email")
CUSTOMER_PAIRS = tuple(("customer_id", field) for field in _PII_FIELDS.values())


def customer_summary(frequencies: DataFrame, variants: DataFrame) -> DataFrame:
    """Return one row with the id range, distinct name and email counts, and counts of ids with conflicting values.

    Expects the output of `count_value_frequencies` for `CUSTOMER_FIELDS` and `pair_frequencies` for `CUSTOMER_PAIRS`.
    """

    def get_field_value(field: str) -> Column:
        return F.when(F.col("column_name") == field, F.col("value"))

    row_count = F.col("row_count")
    double_id = strict_number(get_field_value("customer_id"))
    # Doubles lose integer precision above 2**53 and decimals cannot represent every number, so compare both.
    decimal_id = F.coalesce(
        strict_number(get_field_value("customer_id"), "decimal(38,12)"), F.lit(0)
    )
    summary = filter_by_fields(frequencies, CUSTOMER_FIELDS).agg(
        sum_or_zero(F.when(double_id.isNotNull(), row_count)).alias("rows_with_id"),
        F.min(double_id).alias("min_id"),
        F.max(double_id).alias("max_id"),
        F.count_distinct(double_id, decimal_id).alias("distinct_ids"),
        F.count(get_field_value("customer_name")).alias("distinct_names"),
        F.count(get_field_value("customer_email")).alias("distinct_emails"),
        sum_or_zero(
            F.when(~has_one_at_sign(get_field_value("customer_email")), row_count)
        ).alias("malformed_emails"),
    )
    conflicts = _summarize_conflicts(variants).select(F.struct("*")).scalar()
    return summary.withColumn("conflicts", conflicts).select(
        *summary.columns, "conflicts.*"
    )


def _summarize_conflicts(variants: DataFrame) -> DataFrame:
    per_id = variants.groupBy("pair", "key_value").count()
    variants = {
        name: F.when(F.col("pair") == index, F.col("count"))
        for index, name in enumerate(_PII_FIELDS)
    }
    return per_id.agg(
        *(
            F.coalesce(F.max(count), F.lit(0)).alias(f"max_{name}_variants")
            for name, count in variants.items()
        ),
        *(
            F.count_if(count > 1).alias(f"{name}_conflicts")
            for name, count in variants.items()
        ),
    )


def email_domains(value_counts: DataFrame) -> DataFrame:
    """Count records per email domain. Malformed addresses are grouped into one row, since any part could be a name."""
    email = F.col("value")
    domain = F.when(has_one_at_sign(email), F.lower(F.substring_index(email, "@", -1)))
    emails = filter_by_fields(value_counts, ["customer_email"]).dropna(subset="value")
    counts = emails.groupBy(domain.alias("domain")).agg(
        F.sum("row_count").alias("row_count")
    )
    return counts.select(
        "domain", F.isnotnull("domain").alias("well_formed"), "row_count"
    )
