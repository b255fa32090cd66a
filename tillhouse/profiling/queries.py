"""Profiling entry points for the raw layer. Each takes a SparkSession and a warehouse location."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.profiling import (
    conflicts,
    customers,
    dates,
    dependencies,
    drift,
    keys,
    numbers,
    values,
)
from tillhouse.profiling.report import REPORT_FILE, write_report
from tillhouse.schema import DELIVERED_FIELDS
from tillhouse.sources.delivery import read_pending_delivery
from tillhouse.sources.raw import read_raw_records, repartition_by_lineage
from tillhouse.sources.scratch import materialize, generate_scratch_path
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _frequencies(
    spark: SparkSession, location: str, fields: Sequence[str]
) -> DataFrame:
    return values.count_value_frequencies(read_raw_records(spark, location), fields)


def _expected_pair_frequencies(spark: SparkSession, location: str) -> DataFrame:
    return dependencies.pair_frequencies(
        repartition_by_lineage(read_raw_records(spark, location)),
        dependencies.EXPECTED_PAIRS,
    )


def profile_report(
    spark: SparkSession, location: str, report_folder: str | None = None
) -> DataFrame:
    """Write the full profiling report, by default to a new folder in shared storage, and return its summary metrics."""
    if not report_folder:
        report_folder = generate_scratch_path(spark, "profile")
        log.warning(
            "no report folder was given; writing to %s/%s", report_folder, REPORT_FILE
        )
    return write_report(read_raw_records(spark, location), report_folder)


def profile_columns(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls and distinct values for each source field."""
    return values.profile_completeness(
        values.count_value_frequencies(
            repartition_by_lineage(read_raw_records(spark, location)), DELIVERED_FIELDS
        )
    )


def profile_candidate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Check the uniqueness of full records, transaction IDs and invoice numbers."""
    return keys.profile_key_uniqueness(
        values.count_value_frequencies(
            keys.with_content_hash(read_raw_records(spark, location)), keys.KEY_FIELDS
        )
    )


def profile_invoice_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Check whether each invoice number identifies a single basket."""
    return keys.invoice_conflicts(read_raw_records(spark, location))


def profile_key_formats(spark: SparkSession, location: str) -> DataFrame:
    """Count transaction IDs and invoice numbers that do not match their expected format, with examples."""
    return keys.check_key_formats(
        values.unpivot_fields(
            read_raw_records(spark, location), list(keys.KEY_PATTERNS)
        )
    )


def profile_dependencies(spark: SparkSession, location: str) -> DataFrame:
    """Check the expected functional dependencies, distinguishing case variants from aliases."""
    return dependencies.check_dependencies(_expected_pair_frequencies(spark, location))


def profile_alias_variants(spark: SparkSession, location: str) -> DataFrame:
    """List the attribute variants of each ID whose values still conflict after case normalization."""
    return dependencies.find_alias_variants(
        materialize(_expected_pair_frequencies(spark, location))
    )


def discover_dependencies(spark: SparkSession, location: str) -> DataFrame:
    """Discover exact and approximate functional dependencies for each ID column."""
    return dependencies.discover_functional_dependencies(
        read_raw_records(spark, location)
    )


def profile_date_formats(spark: SparkSession, location: str) -> DataFrame:
    """Count records per date format, with examples."""
    return dates.date_shapes(
        read_raw_records(spark, location),
        _frequencies(spark, location, ["transaction_date"]),
    )


def profile_date_order(spark: SparkSession, location: str) -> DataFrame:
    """Infer whether ambiguous dates are day-first or month-first, overall and per file."""
    return dates.infer_day_month_order(read_raw_records(spark, location))


def profile_time_span(spark: SparkSession, location: str) -> DataFrame:
    """Count records per month and records with an unparseable date."""
    return dates.monthly_date_coverage(
        _frequencies(spark, location, ["transaction_date"])
    )


def profile_categorical_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find categorical fields with values that differ only by case or surrounding whitespace."""
    return values.detect_case_variants(
        _frequencies(spark, location, values.CATEGORICAL_FIELDS)
    )


def profile_value_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return raw value counts for status, store type and payment method."""
    return values.list_value_variants(
        _frequencies(spark, location, values.LABEL_FIELDS)
    )


def profile_numeric_text(spark: SparkSession, location: str) -> DataFrame:
    """Report values in numeric fields that are not in plain decimal notation."""
    return numbers.profile_numeric_notation(
        values.unpivot_fields(
            read_raw_records(spark, location), numbers.DERIVABLE_FIELDS
        )
    )


def profile_na_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Check whether missing quantity, price and total values occur in the same records."""
    return numbers.summarize_missing_amounts(
        numbers.count_check_outcomes(
            read_raw_records(spark, location), numbers.missing_amount_check()
        )
    )


def profile_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Compute the minimum, exact median and maximum of each amount field."""
    return numbers.compute_numeric_ranges(
        _frequencies(spark, location, numbers.AMOUNT_FIELDS)
    )


def profile_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Count implausible quantities, discounts and prices, overall and by status."""
    outcome_counts = numbers.count_check_outcomes(
        read_raw_records(spark, location), numbers.plausibility_checks()
    )
    return numbers.summarize_plausibility_checks(materialize(outcome_counts))


def profile_identities(spark: SparkSession, location: str) -> DataFrame:
    """Check the arithmetic consistency of raw price, total and tax values, overall and by status."""
    outcome_counts = numbers.count_check_outcomes(
        repartition_by_lineage(read_raw_records(spark, location)),
        *numbers.arithmetic_checks()
    )
    return numbers.summarize_arithmetic_checks(materialize(outcome_counts))


def profile_customers(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the customer fields and their conflicts without exposing PII."""
    pair_counts = dependencies.pair_frequencies(
        read_raw_records(spark, location), customers.CUSTOMER_PAIRS
    )
    return customers.customer_summary(
        _frequencies(spark, location, customers.CUSTOMER_FIELDS), pair_counts
    )


def profile_email_domains(spark: SparkSession, location: str) -> DataFrame:
    """Count records per email domain, and count malformed addresses without exposing them."""
    return customers.email_domains(
        values.unpivot_fields(read_raw_records(spark, location), ["customer_email"])
    )


def approx_profile_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the cardinality of each field, for deliveries too large for exact distinct counts."""
    return values.estimate_cardinality(read_raw_records(spark, location))


def approx_profile_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of the amount fields to help choose outlier thresholds."""
    return numbers.approximate_percentiles(read_raw_records(spark, location))


def profile_missing_together(spark: SparkSession, location: str) -> DataFrame:
    """Count records per combination of missing fields, to distinguish structurally missing values from data loss."""
    return values.profile_missing_patterns(read_raw_records(spark, location))


def profile_field_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Count records with inconsistent customer, promotion or discount fields."""
    return conflicts.field_conflicts(read_raw_records(spark, location))


def compare_delivery_to_history(spark: SparkSession, location: str) -> DataFrame:
    """Measure per-field drift between each pending file and the raw layer to detect upstream changes."""
    return drift.field_drift(
        read_pending_delivery(Warehouse(spark, location)).records(),
        read_raw_records(spark, location),
    )
