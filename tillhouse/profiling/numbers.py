"""Profile numeric fields: notation, missing values, ranges, plausibility and arithmetic consistency."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.exact import (
    constant,
    parse_terms,
    is_within,
    subtract,
    round_half_even,
    multiply,
)
from tillhouse.functions.measures import safe_ratio, sum_or_zero
from tillhouse.functions.numbers import strict_number
from tillhouse.functions.text import empty_to_null, full_match, title_case
from tillhouse.operators.reshape import (
    fill_missing_labels,
    explode_measures,
    union_by_name,
)
from tillhouse.operators.running import with_median_values
from tillhouse.profiling.keys import check_patterns
from tillhouse.profiling.values import filter_by_fields
from tillhouse.settings import DEFAULTS, Settings

AMOUNT_FIELDS = (
    "quantity",
    "unit_price",
    "base_price",
    "discount_rate",
    "total_amount",
    "tax_amount",
)
# Any one of these can be derived from the other two.
DERIVABLE_FIELDS = ("quantity", "unit_price", "total_amount")
MISSING_VALUE_TOKEN = "N/A"
PLAIN_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Maximum allowed difference between a source value and the computed value, in euros.
PRODUCT_TOLERANCE = Decimal("0.011")
TAX_TOLERANCE = Decimal("0.02")

PERCENTILES = (1, 25, 50, 75, 99)
# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 5_000

# The widest decimal type that Spark can multiply without rounding, with equal integer and fractional digits.
_COMPACT_DECIMAL_TYPE = "decimal(18,9)"
_COMPACT_DECIMAL_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]{1,9})?"
_ARITHMETIC_CHECK_NAMES = ("price", "total", "tax")


def profile_numeric_notation(value_counts: DataFrame, examples: int = 5) -> DataFrame:
    """Count plain numbers and other values per field, with examples of the latter."""
    pattern_counts = check_patterns(
        value_counts, dict.fromkeys(DERIVABLE_FIELDS, PLAIN_NUMBER_PATTERN), examples
    )
    return pattern_counts.withColumnsRenamed(
        {"matching": "plain_rows", "not_matching": "other_rows"}
    )


def count_check_outcomes(records: DataFrame, *checks: Column) -> DataFrame:
    """Return `row_count` per raw status and combination of check outcomes. Multiple profiles can reuse the result."""
    return records.groupBy("transaction_status", *checks).agg(
        F.count("*").alias("row_count")
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("row_count")))


def missing_amount_check() -> Column:
    missing_flags = (
        F.col(name).eqNullSafe(MISSING_VALUE_TOKEN).cast("int")
        for name in DERIVABLE_FIELDS
    )
    return reduce(operator.add, missing_flags).alias("gaps")


def summarize_missing_amounts(outcomes: DataFrame) -> DataFrame:
    """Summarize `missing_amount_check` outcomes. Quantity, price and total are derivable if at most one is missing."""
    missing_count = F.col("gaps")
    max_missing = F.coalesce(F.max(missing_count), F.lit(0))
    return outcomes.agg(
        _count_rows_where(missing_count >= 1).alias("rows_with_na"),
        _count_rows_where(missing_count >= 2).alias("rows_with_several"),
        max_missing.alias("max_na_per_row"),
        (max_missing <= 1).alias("all_derivable"),
    )


def compute_numeric_ranges(
    frequencies: DataFrame, fields: Sequence[str] = AMOUNT_FIELDS
) -> DataFrame:
    """Compute min, exact median, max and unparseable row count per field from `count_value_frequencies` output."""
    numeric_counts = (
        filter_by_fields(frequencies, fields)
        .groupBy("column_name", strict_number(F.col("value")).alias("number"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    summary = (
        with_median_values(numeric_counts, ["column_name"], "number", "row_count")
        .groupBy("column_name")
        .agg(
            F.min("number").alias("min_value"),
            F.avg("middle").alias("median_value"),
            F.max("number").alias("max_value"),
            sum_or_zero(F.when(F.isnull("number"), F.col("row_count"))).alias(
                "unparseable"
            ),
        )
    )
    return fill_missing_labels(summary, "column_name", fields)


def approximate_percentiles(
    records: DataFrame,
    fields: Sequence[str] = AMOUNT_FIELDS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles per field with mergeable quantile sketches, in one pass without sorting or shuffling values."""
    fractions = [percentile / 100 for percentile in percentiles]
    measures = {
        name: {
            "numbers": F.count(name),
            "estimates": F.percentile_approx(name, fractions, PERCENTILE_ACCURACY),
        }
        for name in fields
    }
    return (
        records.select(*(strict_number(F.col(name)).alias(name) for name in fields))
        .agg(explode_measures("column_name", measures))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .select(
            "column_name",
            "percentile",
            "numbers",
            F.get("estimates", "index").alias("approx_value"),
        )
    )


def plausibility_checks(settings: Settings = DEFAULTS) -> Column:
    fields = ("quantity", "discount_rate", "unit_price", "base_price")
    quantity, rate, price, list_price = (strict_number(F.col(name)) for name in fields)
    return F.struct(
        (quantity < 0).alias("negative_quantity"),
        (quantity > settings.quantity_outlier_threshold).alias("large_quantity"),
        (~rate.between(0, 1)).alias("discount_out_of_range"),
        (price <= 0).alias("unit_price_not_positive"),
        (list_price <= 0).alias("base_price_not_positive"),
    ).alias("implausible")


def summarize_plausibility_checks(outcomes: DataFrame) -> DataFrame:
    """Count the quantities, discounts and prices flagged by `plausibility_checks`, by status and overall."""
    check_names = outcomes.schema["implausible"].dataType.names
    counts = (
        _count_rows_where(F.col("implausible")[name]).alias(name)
        for name in check_names
    )
    return _rollup_by_status(
        outcomes, sum_or_zero("row_count").alias("row_count"), *counts
    )


def arithmetic_checks(settings: Settings = DEFAULTS) -> list[Column]:
    """Build checks that price, total and tax match their computed values. A check is null if any input is non-numeric.

    The arithmetic is exact for all numbers. Native decimals are a fast path, used only when all inputs fit without loss.
    """
    quantity, price, list_price, rate, line_total, tax = (
        F.col(name).try_cast(_COMPACT_DECIMAL_TYPE) for name in AMOUNT_FIELDS
    )
    fast_path = (
        F.abs(price - F.bround(list_price * (1 - rate), 2)) <= PRODUCT_TOLERANCE,
        F.abs(line_total - F.bround(quantity * price, 2)) <= PRODUCT_TOLERANCE,
        F.abs(tax - line_total * settings.tax_rate) <= TAX_TOLERANCE,
    )
    quantity, price, list_price, rate, line_total, tax = (
        parse_terms(F.col(name)) for name in AMOUNT_FIELDS
    )
    one, tax_rate, product_tolerance, tax_tolerance = map(
        constant, (Decimal(1), settings.tax_rate, PRODUCT_TOLERANCE, TAX_TOLERANCE)
    )
    fallback = (
        is_within(
            subtract(
                price, round_half_even(multiply(list_price, subtract(one, rate)), 2)
            ),
            product_tolerance,
        ),
        is_within(
            subtract(line_total, round_half_even(multiply(quantity, price), 2)),
            product_tolerance,
        ),
        is_within(subtract(tax, multiply(line_total, tax_rate)), tax_tolerance),
    )
    input_fields = (
        ("unit_price", "base_price", "discount_rate"),
        DERIVABLE_FIELDS,
        ("tax_amount", "total_amount"),
    )

    def build_check(
        name: str, fields: Sequence[str], fast_path: Column, fallback: Column
    ) -> Column:
        all_fit_decimal = reduce(
            operator.and_,
            (full_match(F.col(field), _COMPACT_DECIMAL_PATTERN) for field in fields),
        )
        all_numeric = reduce(
            operator.and_, (strict_number(F.col(field)).isNotNull() for field in fields)
        )
        return (
            F.when(all_fit_decimal, fast_path).when(all_numeric, fallback).alias(name)
        )

    return list(
        map(build_check, _ARITHMETIC_CHECK_NAMES, input_fields, fast_path, fallback)
    )


def summarize_arithmetic_checks(outcomes: DataFrame) -> DataFrame:
    """Compute pass counts and pass rates for `arithmetic_checks`, by status and overall."""
    counts = {
        name: {
            "testable": _count_rows_where(F.isnotnull(name)),
            "holds": _count_rows_where(F.col(name)),
        }
        for name in _ARITHMETIC_CHECK_NAMES
    }
    return (
        _rollup_by_status(outcomes, explode_measures("identity", counts))
        .select("identity", "is_total", "status", "testable", "holds")
        .withColumns(
            {
                "mismatches": F.col("testable") - F.col("holds"),
                "share": safe_ratio("holds", "testable"),
            }
        )
    )


def _rollup_by_status(outcomes: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate by title-cased status and append grand totals, marked by `is_total`."""
    status = title_case(empty_to_null(F.col("transaction_status"))).alias("status")
    by_status = outcomes.groupBy(F.lit(False).alias("is_total"), status).agg(
        *aggregations
    )
    return union_by_name(
        [by_status, outcomes.agg(F.lit(True).alias("is_total"), *aggregations)]
    )
