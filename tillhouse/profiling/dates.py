"""Profile the date formats and date coverage of the source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.temporal import DATE_FORMATS, month_of, parse_date
from tillhouse.functions.text import full_match
from tillhouse.operators.ranking import with_examples
from tillhouse.operators.reshape import fill_missing_labels
from tillhouse.profiling.values import filter_by_fields
from tillhouse.schema import LINEAGE_FIELDS

_DASHED_DATE_PATTERN = "[0-9]{2}-[0-9]{2}-[0-9]{4}"
_SLASHED_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{4}"

# These patterns match the format only; they do not check that the date is valid.
DATE_FORMAT_PATTERNS = {
    "YYYY-MM-DD": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "DD-MM-YYYY or MM-DD-YYYY": _DASHED_DATE_PATTERN,
    "DD/MM/YYYY or MM/DD/YYYY": _SLASHED_DATE_PATTERN,
    "DD.MM.YYYY": r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
}
OTHER_FORMAT = "other"

# Sources should not send dot-separated or whitespace-padded dates. The load accepts them, but profiling reports them.
_EXPECTED_DATE_FORMATS = tuple(fmt for fmt in DATE_FORMATS if "." not in fmt)
_MAX_MONTH = 12


def date_shapes(
    records: DataFrame, value_counts: DataFrame, examples: int = 3
) -> DataFrame:
    """Count records per date format, with the first values as examples. The 'other' format is always included."""
    format_matches = (
        F.when(full_match(F.col("value"), pattern), name)
        for name, pattern in DATE_FORMAT_PATTERNS.items()
    )
    date_format = F.coalesce(*format_matches, F.lit(OTHER_FORMAT)).alias("pattern")
    counts = (
        filter_by_fields(value_counts, ["transaction_date"])
        .groupBy(date_format)
        .agg(F.sum("row_count").alias("row_count"))
    )
    summary = fill_missing_labels(
        counts, "pattern", [*DATE_FORMAT_PATTERNS, OTHER_FORMAT]
    ).filter((F.col("row_count") > 0) | (F.col("pattern") == OTHER_FORMAT))
    dates = records.select(
        *LINEAGE_FIELDS, F.col("transaction_date").alias("value")
    ).filter(F.col("value") != "")
    return with_examples(
        summary, dates.select("*", date_format), "pattern", LINEAGE_FIELDS, examples
    )


def infer_day_month_order(records: DataFrame) -> DataFrame:
    """Infer whether ambiguous dates are day-first or month-first, per file and overall (null `source_file`).

    A component that ever exceeds 12 must be the day. Checking each file separately detects a source changing format.
    """
    date_str = F.col("transaction_date")
    inferred_order = (
        F.when(F.col("first_max") > _MAX_MONTH, "day-first")
        .when(F.col("second_max") > _MAX_MONTH, "month-first")
        .otherwise("AMBIGUOUS")
    )
    return (
        records.filter(
            full_match(date_str, f"{_DASHED_DATE_PATTERN}|{_SLASHED_DATE_PATTERN}")
        )
        .withColumn(
            "separator", F.when(date_str.contains("-"), "dash").otherwise("slash")
        )
        .groupingSets(
            [["source_file", "separator"], ["separator"]], "source_file", "separator"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.substring(date_str, 1, 2).cast("int")).alias("first_max"),
            F.max(F.substring(date_str, 4, 2).cast("int")).alias("second_max"),
        )
        .withColumn("verdict", inferred_order)
    )


def monthly_date_coverage(frequencies: DataFrame) -> DataFrame:
    """Return the row count and date range per month, sorted by month. Unparseable dates come last, as a null month."""
    raw_dates = filter_by_fields(frequencies, ["transaction_date"])
    parsed_dates = raw_dates.withColumn(
        "day", parse_date(F.col("value"), _EXPECTED_DATE_FORMATS, padded=False)
    )
    return (
        parsed_dates.groupBy(month_of(F.col("day")).alias("month"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )
