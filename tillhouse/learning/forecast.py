"""Daily net revenue forecasting per store.

The forecast is the store's baseline revenue for the weekday, multiplied by a chain-wide trend and seasonality factor.
Weekday profiles of low-volume stores are mostly noise, so they are shrunk towards the chain-wide profile.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.functions.rules import is_net_revenue
from tillhouse.mart.dates import (
    get_calendar,
    join_dates,
    is_trading_day,
    exclude_unknown_date,
)
from tillhouse.schema import FACT_SALES, UNKNOWN
from tillhouse.settings import DEFAULTS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# Line count at which the store and chain-wide weekday profiles have equal weight.
WEEKDAY_PRIOR_LINES = 2_000
# Additive smoothing for each period's line count, so that a sparse period does not distort the factor.
SMOOTHING_LINES = 300
RECENT_PERIOD = timedelta(weeks=8)
ONE_YEAR = timedelta(weeks=52)
MAX_ADJUSTMENT = 0.15


def backtest(
    fact_df: DataFrame, calendar_df: DataFrame, horizon_days: int
) -> DataFrame:
    """Forecast the last `horizon_days` of the fact table from earlier data, and return forecasts with actuals."""
    date_col = F.col("full_date")
    dates_df = exclude_unknown_date(calendar_df).select(
        "date_key", date_col, "day_of_week", is_trading_day().alias("is_trading_day")
    )
    grouped_sales = fact_df.filter(
        is_net_revenue() & (F.col("store_key") != UNKNOWN)
    ).groupBy("store_key", "date_key")
    daily_df = materialize(
        join_dates(
            grouped_sales.agg(
                F.count("*").alias("lines"), sum_money().alias("actual_revenue")
            ),
            dates_df,
        )
    )
    # With no sales there are no stores to forecast, so the fallback date is arbitrary.
    min_date, max_date = (
        value or DEFAULTS.calendar_start
        for value in daily_df.agg(F.min(date_col), F.max(date_col)).first()
    )
    forecast_start = max_date - timedelta(horizon_days - 1)

    history_df = daily_df.filter(date_col < forecast_start)
    trading_days_df = dates_df.filter(
        F.col("is_trading_day") & (date_col >= min_date) & (date_col < forecast_start)
    )
    chain_lines_df = trading_days_df.join(
        history_df.groupBy(date_col).agg(F.sum("lines").alias("lines")),
        "full_date",
        "left",
    )
    # Collects only one row per day to the driver, regardless of the number of stores and sales.
    factor = estimate_trend_season_factor(
        chain_lines_df.select(date_col, F.zeroifnull("lines")).collect(),
        forecast_start,
        max_date,
    )

    forecast_dates = F.explode(
        F.sequence(F.lit(forecast_start), F.lit(max_date))
    ).alias("full_date")
    forecast = F.when(F.col("is_trading_day"), F.col("usual_revenue") * factor)
    return (
        history_df.select("store_key")
        .distinct()
        .select("store_key", forecast_dates)
        .join(F.broadcast(dates_df), "full_date")
        .join(
            _compute_baseline_revenue(history_df, trading_days_df),
            ["store_key", "day_of_week"],
            "left",
        )
        .join(
            daily_df.select("store_key", date_col, "actual_revenue"),
            ["store_key", "full_date"],
            "left",
        )
        .select(
            "store_key",
            date_col,
            "is_trading_day",
            "actual_revenue",
            forecast.alias("forecast"),
        )
        .fillna(0, ["actual_revenue", "forecast"])
    )


def estimate_trend_season_factor(
    lines_by_day: Sequence[tuple[date, int]], start: date, end: date
) -> float:
    """Estimate the chain-wide volume multiplier from `start` to `end`, given a line count per past trading day.

    The factor is the recent relative volume times the seasonal change that followed the same weeks a year earlier.
    """
    if not lines_by_day:
        return 1.0
    mean_daily_lines = sum(lines for _, lines in lines_by_day) / len(lines_by_day)

    def relative_volume(period_start: date, period_end: date) -> float:
        counts = [
            lines for day, lines in lines_by_day if period_start <= day < period_end
        ]
        return (sum(counts) + SMOOTHING_LINES) / (
            mean_daily_lines * len(counts) + SMOOTHING_LINES
        )

    prior_year_start = start - ONE_YEAR
    seasonality = relative_volume(
        prior_year_start, end + timedelta(1) - ONE_YEAR
    ) / relative_volume(prior_year_start - RECENT_PERIOD, prior_year_start)
    factor = relative_volume(start - RECENT_PERIOD, start) * seasonality
    return min(max(factor, 1 - MAX_ADJUSTMENT), 1 + MAX_ADJUSTMENT)


def _compute_baseline_revenue(
    history_df: DataFrame, trading_days_df: DataFrame
) -> DataFrame:
    """Compute `usual_revenue` per store and weekday, counting trading days without sales as 0."""
    store_weekday_df = (
        history_df.filter("is_trading_day")
        .groupBy("store_key", "day_of_week")
        .agg(
            F.sum("actual_revenue").cast("double").alias("revenue"),
            F.sum("lines").alias("lines"),
        )
        .join(
            F.broadcast(trading_days_df.groupBy("day_of_week").count()), "day_of_week"
        )
        .withColumn(
            "own_mean", F.greatest(F.col("revenue") / F.col("count"), F.lit(0.0))
        )
    )
    chain_share = F.try_divide(
        "chain_mean", F.sum("chain_mean").over(Window.partitionBy())
    )
    chain_weekday_df = (
        store_weekday_df.groupBy("day_of_week")
        .agg(F.sum("own_mean").alias("chain_mean"))
        .withColumn("share", chain_share)
    )
    store_totals_df = store_weekday_df.groupBy("store_key").agg(
        F.sum("own_mean").alias("week"),
        (F.sum("lines") / (F.sum("lines") + WEEKDAY_PRIOR_LINES)).alias("trust"),
    )
    store_weight = F.col("trust")
    baseline = store_weight * F.zeroifnull("own_mean") + (1 - store_weight) * F.col(
        "week"
    ) * F.col("share")
    return (
        store_totals_df.withColumn(
            "day_of_week", F.explode(F.sequence(F.lit(1), F.lit(7)))
        )
        .join(F.broadcast(chain_weekday_df), "day_of_week")
        .join(store_weekday_df, ["store_key", "day_of_week"], "left")
        .select("store_key", "day_of_week", baseline.alias("usual_revenue"))
    )


def forecast_daily_revenue(
    spark: SparkSession, location: str, horizon_days: int = 28
) -> DataFrame:
    """Forecast each store's daily net revenue over a holdout period, by default the last four weeks."""
    warehouse = Warehouse(spark, location)
    return backtest(warehouse.read(FACT_SALES), get_calendar(warehouse), horizon_days)
