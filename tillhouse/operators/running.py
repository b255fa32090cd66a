"""Running aggregates and exact medians over groups that are too large for one task.

A plain window sorts each group in a single task. Here the rows are range partitioned into slices instead. Each slice
computes its own window and combines it with the aggregate of the preceding slices, held in one row per slice and group.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

ROWS_PER_SLICE = 8192


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    agg_expr: Column,
    merge_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range partition bounds are sampled, so materialize the slices to keep them identical in both passes.
    slice_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(ROWS_PER_SLICE)
    )
    sliced_df = materialize(rows.orderBy(*group, *order).withColumn("_slice", slice_id))
    sliced_df = sliced_df.withColumn("_group", F.struct(*group))
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(agg_expr.alias("_part"))
        .select(
            "_group",
            "_slice",
            merge_fn("_part").over(preceding_window).alias("_carried"),
            merge_fn("_part").over(group_window).alias("overall"),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_agg = F.col("_within")
    prefix_agg = F.col("_carried")
    return (
        sliced_df.withColumn("_within", agg_expr.over(running_window))
        .join(prefix_df, ["_group", "_slice"])
        .select(
            *rows.columns,
            F.coalesce(combine_fn(prefix_agg, slice_agg), prefix_agg, slice_agg).alias(
                "running"
            ),
            "overall"
        )
    )


def running_sum(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add `running`, the cumulative sum of `value` including the current row, and `overall`, the group total."""
    return _with_running_aggregate(
        rows, group, order, F.sum(value), F.sum, operator.add
    )


def running_min(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add `running`, the cumulative minimum of `value` including the current row, and `overall`, the group minimum."""
    return _with_running_aggregate(rows, group, order, F.min(value), F.min, F.least)


def with_median_values(
    counts_df: DataFrame, group: Sequence[str], value: str, count_col: str
) -> DataFrame:
    """Add `middle` to a frequency table with one row per group and value. Its average per group is the exact median.

    `middle` equals the value on the one or two rows that cover a group's middle ranks, and is null elsewhere.
    Rows with null values are retained but not ranked.
    """
    weight = F.when(F.col(value).isNotNull(), F.col(count_col))
    cumulative_count = F.col("running")
    total_count = F.col("overall")
    is_median_row = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - weight) <= total_count
    )
    ranked_df = running_sum(counts_df, group, [value], weight)
    return ranked_df.select(
        *counts_df.columns, F.when(is_median_row, F.col(value)).alias("middle")
    )
