"""Monitor each store's daily line counts for outages and outliers on trading days.

The fact table is first aggregated to one row per store and day, so window partitions are bounded by the calendar size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.mart.dates import join_dates, is_trading_day, exclude_unknown_date
from tillhouse.schema import UNKNOWN


def _trading_days(calendar_df: DataFrame) -> DataFrame:
    """Return consecutively numbered trading days with their previous and next trading dates."""
    date_window = Window.orderBy("full_date")
    return (
        exclude_unknown_date(calendar_df)
        .filter(is_trading_day())
        .select(
            "date_key",
            "full_date",
            "day_of_week",
            F.row_number().over(date_window).alias("day_no"),
            F.lag("full_date").over(date_window).alias("day_before"),
            F.lead("full_date").over(date_window).alias("day_after"),
        )
    )


def _active_days(fact_df: DataFrame, trading_days_df: DataFrame) -> DataFrame:
    """Return each store's trading days with sales, and the number of zero-sales trading days before its next sale."""
    daily_counts = (
        fact_df.filter(F.col("store_key") != UNKNOWN)
        .groupBy("store_key", "date_key")
        .agg(F.count("*").alias("lines"))
    )
    store_window = Window.partitionBy("store_key").orderBy("day_no")
    return join_dates(daily_counts, trading_days_df).withColumns(
        {
            "silent_days": F.zeroifnull(
                F.lead("day_no").over(store_window) - F.col("day_no") - 1
            ),
            "silent_until": F.lead("day_before").over(store_window),
        }
    )


def find_sales_gaps(fact_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Find runs of trading days with no sales between each store's first and last sale.

    Non-trading days do not split a gap.
    """
    return (
        _active_days(fact_df, _trading_days(calendar_df))
        .filter(F.col("silent_days") > 0)
        .selectExpr(
            "store_key",
            "day_after AS gap_start",
            "silent_until AS gap_end",
            "silent_days AS missing_days",
        )
    )


def find_anomalous_days(
    fact_df: DataFrame, calendar_df: DataFrame, tolerance: float
) -> DataFrame:
    """Find days whose line count is more than `tolerance` MADs from the store's median for that weekday.

    The median absolute deviation (MAD) is used because it is robust to outliers. It is floored at 1 for the comparison.
    """
    trading_days_df = _trading_days(calendar_df)
    offset = F.col("offset")
    line_count = F.col("lines")
    zero_filled_df = (
        _active_days(fact_df, trading_days_df)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "silent_days")))
        .withColumns(
            {
                "day_no": F.col("day_no") + offset,
                "lines": F.when(offset == 0, line_count).otherwise(0),
            }
        )
        .select("store_key", "day_no", "lines")
        .join(F.broadcast(trading_days_df), "day_no")
    )
    weekday_window = Window.partitionBy("store_key", "day_of_week")
    deviation = line_count - F.col("usual_lines")
    direction = F.when(deviation > 0, "high").otherwise("low")
    return (
        zero_filled_df.withColumn(
            "usual_lines", F.median(line_count).over(weekday_window)
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .filter(F.abs(deviation) > tolerance * F.greatest("spread", F.lit(1)))
        .select(
            "store_key",
            "full_date",
            "lines",
            "usual_lines",
            "spread",
            direction.alias("direction"),
        )
    )
