"""The date dimension. It has one row per day regardless of sales volume, so it is always broadcast."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.temporal import to_date_key, month_of
from tillhouse.operators.keys import filter_new_rows
from tillhouse.schema import DIM_DATE, HOLIDAYS, UNKNOWN
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse, WriteResult

SATURDAY, SUNDAY = 6, 7

# Fallback member for sales dated outside the calendar range.
UNKNOWN_DATE_MEMBER = {
    "date_key": UNKNOWN,
    "full_date": date(1900, 1, 1),
    "year": 1900,
    "quarter": 1,
    "month": 1,
    "month_name": "Unknown",
    "day_of_month": 1,
    "day_of_week": 1,
    "day_name": "Unknown",
    "iso_week": 1,
    "is_weekend": False,
    "is_holiday": False,
}

# Bavarian public holidays, when stores must close. Fixed ones are (month, day); movable ones are days from Easter Sunday.
FIXED_HOLIDAYS = {
    "Neujahr": (1, 1),
    "Heilige Drei Koenige": (1, 6),
    "Tag der Arbeit": (5, 1),
    "Mariae Himmelfahrt": (8, 15),
    "Tag der Deutschen Einheit": (10, 3),
    "Allerheiligen": (11, 1),
    "1. Weihnachtstag": (12, 25),
    "2. Weihnachtstag": (12, 26),
}
MOVABLE_HOLIDAYS = {
    "Karfreitag": -2,
    "Ostermontag": 1,
    "Christi Himmelfahrt": 39,
    "Pfingstmontag": 50,
    "Fronleichnam": 60,
}


def easter_sunday(year: int) -> date:
    """Compute the date of Easter Sunday using Lichtenberg's variant of Gauss's algorithm."""
    century, lunar_year = year // 100, year % 19
    lunar_correction = 15 + (3 * century + 3) // 4 - (8 * century + 13) // 25
    days_to_full_moon = (19 * lunar_year + lunar_correction) % 30
    paschal_full_moon = date(year, 3, 21) + timedelta(
        days_to_full_moon - (days_to_full_moon + lunar_year // 11) // 29
    )
    return paschal_full_moon + timedelta(7 - paschal_full_moon.isoweekday() % 7)


def public_holidays(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Generate the public holidays for each year in the calendar, for warehouses without their own holiday list."""
    holidays = []
    for year in range(settings.calendar_start.year, settings.calendar_end.year + 1):
        holidays += [
            (date(year, *month_and_day), name)
            for name, month_and_day in FIXED_HOLIDAYS.items()
        ]
        holidays += [
            (easter_sunday(year) + timedelta(offset), name)
            for name, offset in MOVABLE_HOLIDAYS.items()
        ]
    return create_literal_df(
        spark,
        HOLIDAYS.columns,
        [dict(zip(HOLIDAYS.columns, holiday)) for holiday in holidays],
    )


def _generate_date_range(spark: SparkSession, settings: Settings) -> DataFrame:
    num_days = (settings.calendar_end - settings.calendar_start).days + 1
    full_date = F.date_add(F.lit(settings.calendar_start), F.col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(
        to_date_key(full_date).alias("date_key"), full_date.alias("full_date")
    )


def build_calendar(holidays: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the date dimension for the configured range, with date parts, holidays and the Unknown member."""
    spark = holidays.sparkSession
    full_date = F.col("full_date")
    day_of_week = F.weekday(full_date) + 1
    # Deduplicate by date: two holidays can coincide, as Ascension Day and Labour Day did on 1 May 2008.
    holiday_names = holidays.groupBy("holiday_date").agg(
        F.min("holiday_name").alias("holiday_name")
    )
    dates = _generate_date_range(spark, settings).join(
        holiday_names, full_date == F.col("holiday_date"), "left"
    )
    return dates.select(
        "date_key",
        "full_date",
        F.year(full_date).alias("year"),
        F.quarter(full_date).alias("quarter"),
        F.month(full_date).alias("month"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.dayofmonth(full_date).alias("day_of_month"),
        day_of_week.alias("day_of_week"),
        F.date_format(full_date, "EEEE").alias("day_name"),
        F.weekofyear(full_date).alias("iso_week"),
        (day_of_week >= SATURDAY).alias("is_weekend"),
        F.col("holiday_date").isNotNull().alias("is_holiday"),
        "holiday_name",
    ).unionByName(create_literal_df(spark, DIM_DATE.columns, [UNKNOWN_DATE_MEMBER]))


def extend_calendar(
    warehouse: Warehouse, holidays: DataFrame, settings: Settings = DEFAULTS
) -> WriteResult:
    """Append missing dates to the date dimension. Existing rows are never updated."""
    warehouse.create(DIM_DATE)
    new_dates = filter_new_rows(
        build_calendar(holidays, settings), warehouse.read(DIM_DATE), ["date_key"]
    )
    return warehouse.append(DIM_DATE, new_dates)


def get_calendar(warehouse: Warehouse) -> DataFrame:
    """Read the date dimension if it exists, otherwise build the default one using the warehouse's holidays."""
    return (
        warehouse.read(DIM_DATE)
        if DIM_DATE in warehouse
        else build_calendar(warehouse.read(HOLIDAYS))
    )


def get_calendar_dates(warehouse: Warehouse) -> DataFrame:
    """Return `date_key` and `full_date` for all dates except the Unknown member. Does not require holiday data."""
    if DIM_DATE in warehouse:
        return exclude_unknown_date(warehouse.read(DIM_DATE)).select(
            "date_key", "full_date"
        )
    return _generate_date_range(warehouse.spark, DEFAULTS)


def get_date_keys(warehouse: Warehouse) -> DataFrame:
    """Return every valid `date_key`, including the Unknown member's."""
    unknown_key = create_literal_df(
        warehouse.spark, {"date_key": "int"}, [UNKNOWN_DATE_MEMBER]
    )
    return get_calendar_dates(warehouse).select("date_key").union(unknown_key)


def exclude_unknown_date(calendar: DataFrame) -> DataFrame:
    return calendar.filter(F.col("date_key") != UNKNOWN)


def is_trading_day() -> Column:
    """Return whether stores are open on a calendar date. Not meaningful for the Unknown member."""
    return (F.col("day_of_week") != SUNDAY) & ~F.col("is_holiday")


def join_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join `df` to the broadcast `dates` on `date_key`."""
    return df.join(F.broadcast(dates), "date_key")


def with_month(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Add a `month` column: 'YYYY-MM', or 'unknown' if `date_key` has no match in `dates`."""
    months = dates.select("date_key", month_of(F.col("full_date")).alias("month"))
    return df.join(F.broadcast(months), "date_key", "left").fillna({"month": "unknown"})
