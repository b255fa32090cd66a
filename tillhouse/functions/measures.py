"""Sums and ratios shared by all reports, with consistent result types and handling of empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import MONEY_TOTAL


def sum_or_zero(value: Column | str, kind: str = "bigint") -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def sum_money(amount: Column | str = "total_amount") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return sum_or_zero(amount, MONEY_TOTAL)


def sum_amount_where(condition: Column) -> Column:
    """Sum `total_amount` over the rows that match the condition, returning 0 if there are none."""
    return sum_money(F.when(condition, F.col("total_amount")))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(numerator, denominator).cast("double")


def percent(numerator: str, denominator: str) -> Column:
    """Compute a percentage in decimal arithmetic, rounded half up to two places. Return null if `denominator` is 0."""
    return F.try_divide(
        (F.col(numerator) * 100).cast("decimal(19,0)"), denominator
    ).cast("decimal(5,2)")


def divide_money(amount: str, count: str, kind: str = MONEY_TOTAL) -> Column:
    """Return `amount / count` rounded half up to cents, or null if `count` is 0.

    Spark's built-in decimal average rounds to six places first, so a large group can be off by a cent.
    Truncating the quotient to three places avoids this double-rounding error.
    """
    thousandths = F.call_function(
        "div", F.col(amount) * 1000, F.nullif(F.col(count), F.lit(0))
    )
    return (thousandths.cast("decimal(19,0)") / 1000).cast(kind)
