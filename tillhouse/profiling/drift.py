"""Measure data drift between new files and previously received data. Source values never appear in the output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_ratio, sum_or_zero
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import index_to_name
from tillhouse.profiling.values import count_value_frequencies
from tillhouse.schema import DELIVERED_FIELDS
from tillhouse.sources.scratch import materialize

_FILE_FIELD_KEY = ["source_file", "column_name"]


def field_drift(incoming: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return incoming and baseline null rates, rows with unseen values, and two drift distances per file and field.

    Both are total variation distances from 0 to 1. `value_distance` compares values and detects new categories.
    `layout_distance` compares format masks (9 for a digit, a for a run of letters) and detects new date or number
    formats, even in fields whose values always change. Both are null if the baseline is empty.
    """
    unpivoted = incoming.select(
        "source_file",
        F.posexplode(F.array(*DELIVERED_FIELDS)).alias("field_no", "text"),
    )
    counts = unpivoted.groupBy(
        "source_file", "field_no", empty_to_null(F.col("text")).alias("value")
    ).count()
    column_name = index_to_name(DELIVERED_FIELDS, "field_no").alias("column_name")
    incoming_counts = materialize(
        counts.select(
            "source_file", column_name, "value", F.col("count").alias("row_count")
        )
    )
    baseline_counts = materialize(count_value_frequencies(baseline, DELIVERED_FIELDS))

    null_share = safe_ratio(
        sum_or_zero(F.when(F.isnull("value"), F.col("row_count"))), F.sum("row_count")
    )
    stats = incoming_counts.groupBy(*_FILE_FIELD_KEY).agg(
        F.sum("row_count").alias("records"), null_share.alias("null_share")
    )
    baseline_stats = baseline_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("known"), null_share.alias("baseline_null_share")
    )
    stats = materialize(stats.join(F.broadcast(baseline_stats), "column_name", "left"))

    format_mask = F.regexp_replace(
        F.regexp_replace("value", "[0-9]", "9"), r"\p{L}+", "a"
    )
    value_drift = _total_variation_distances(
        incoming_counts, baseline_counts, stats, F.col("value")
    ).withColumnRenamed("distance", "value_distance")
    format_drift = _total_variation_distances(
        incoming_counts, baseline_counts, stats, format_mask
    ).select(*_FILE_FIELD_KEY, F.col("distance").alias("layout_distance"))
    return (
        stats.drop("known")
        .join(value_drift, _FILE_FIELD_KEY)
        .join(format_drift, _FILE_FIELD_KEY)
    )


def _total_variation_distances(
    incoming_counts: DataFrame,
    baseline_counts: DataFrame,
    stats: DataFrame,
    feature: Column,
) -> DataFrame:
    """Compute the total variation distance of `feature` from the baseline, per file and field.

    The distance equals the sum of positive differences in relative frequency, so values absent from a file are skipped.
    """
    join_key = F.struct("column_name", feature.alias("trait")).alias("subject")
    incoming_histogram = incoming_counts.groupBy(*_FILE_FIELD_KEY, join_key).agg(
        F.sum("row_count").alias("row_count")
    )
    baseline_histogram = baseline_counts.groupBy(join_key).agg(
        F.sum("row_count").alias("seen")
    )
    file_totals = stats.select("source_file", "records", "known").distinct()
    frequency_diff = F.col("row_count") / F.col("records") - F.coalesce(
        "seen", F.lit(0)
    ) / F.col("known")
    return (
        lookup_join(
            incoming_histogram,
            {"subject": baseline_histogram, "source_file": file_totals},
            spread_by=F.struct("source_file", "subject"),
        )
        .groupBy(*_FILE_FIELD_KEY)
        .agg(
            sum_or_zero(
                F.when(
                    F.isnull("seen") & F.isnotnull("subject.trait"), F.col("row_count")
                )
            ).alias("unseen_rows"),
            F.round(F.sum((frequency_diff + F.abs(frequency_diff)) / 2), 12).alias(
                "distance"
            ),
        )
    )
