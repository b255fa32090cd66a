"""Parse dates and times and extract their components. All results are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import SPACE, full_match, anchor_pattern

# Date formats sent by POS systems. The separator alone determines whether the day or the month comes first.
DATE_FORMATS = (
    "{year}-{month}-{day}",
    "{day}/{month}/{year}",
    "{month}-{day}-{year}",
    r"{day}\.{month}\.{year}",
)

_DATE_PARTS = {
    "year": "(?<year>(?!0000)[0-9]{4})",
    "month": "(?<month>[0-9]{1,2})",
    "day": "(?<day>[0-9]{1,2})",
}
_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CANONICAL_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_LOOSE_TIME = f"{SPACE}*+([01]?[0-9]|2[0-3]):([0-5]?[0-9])(?::([0-5]?[0-9]))?{SPACE}*+"
_SECONDS_PER_DAY = 86_400


def parse_date(
    text: Column, layouts: Sequence[str] = DATE_FORMATS, *, padded: bool = True
) -> Column:
    """Parse a date in ISO format or one of `layouts`. Invalid dates return null; day and month are never swapped."""
    padding = f"{SPACE}*+" if padded else ""
    iso_date = F.when(full_match(text, _ISO_DATE), text)
    for date_format in layouts:
        pattern = anchor_pattern(padding + date_format.format(**_DATE_PARTS) + padding)
        iso_date = iso_date.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, "${year}-${month}-${day}"),
        )
    return iso_date.try_cast("date")


def parse_time(text: Column) -> Column:
    """Normalize 'H:M' or 'H:M:S' to an 'HH:MM:SS' string."""
    parts = (
        F.lpad(F.regexp_extract(text, anchor_pattern(_LOOSE_TIME), group), 2, "0")
        for group in (1, 2, 3)
    )
    return F.when(full_match(text, _CANONICAL_TIME), text).when(
        full_match(text, _LOOSE_TIME), F.concat_ws(":", *parts)
    )


def hour_of(time: Column) -> Column:
    """Extract the hour from an 'HH:MM:SS' string, or return null if it is invalid."""
    return F.when(
        full_match(time, _CANONICAL_TIME), F.substring(time, 1, 2).cast("smallint")
    )


def to_date_key(day: Column) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def month_of(day: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    return F.substring(day.cast("string"), 1, 7)


def to_utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
