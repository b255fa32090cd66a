"""Repair line item amounts and recompute total and tax.

List price and discount are reliable but the source total is not, so the total is recomputed and the source
value is kept alongside it. Arithmetic is exact and rounds half to even.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import AMOUNT_TYPE
from tillhouse.schema import SALES_CLEAN, TAX_RATE

PARSED_AMOUNTS = (
    "quantity",
    "unit_price",
    "base_price",
    "discount_rate",
    "total_amount",
)

# The widest type for a total whose difference from a parsed amount still keeps all six decimal places.
_WIDE_TOTAL_TYPE = "decimal(31,2)"
_TOTAL_CEILING = Decimal(10**28)


def _round_to_cents(value: Column) -> Column:
    return F.bround(value, 2)


def _line_total(quantity: Column, price: Column) -> Column:
    """Return quantity times price, rounded to cents. Overflow is capped so it is still flagged as a mismatch."""
    # Spark reduces the scale of wide decimal products, so use them only for derived values that overflow AMOUNT_TYPE.
    exact_total = quantity.try_cast(AMOUNT_TYPE) * price.try_cast(AMOUNT_TYPE)
    wide_total = _round_to_cents(F.try_multiply(quantity, price)).try_cast(
        _WIDE_TOTAL_TYPE
    )
    capped_total = F.when(quantity.isNotNull() & price.isNotNull(), _TOTAL_CEILING)
    return F.coalesce(_round_to_cents(exact_total), wide_total, capped_total)


def impute_and_recompute(sales_df: DataFrame, tax_rate: Decimal) -> DataFrame:
    """Impute missing amounts, revert out-of-range discounts, and recompute total and tax.

    Adds `total_amount_raw` (source or imputed value), `tax_rate`, `tax_amount`, `repaired` and
    `discount_out_of_range`. Each step depends on the previous one, and all values keep their full precision.
    """
    quantity, price, list_price, discount_rate, total = map(F.col, PARSED_AMOUNTS)
    raw_total = F.col("total_amount_raw")
    is_invalid_discount = F.col("discount_out_of_range")
    non_null_count = (
        quantity.isNotNull().cast("int")
        + price.isNotNull().cast("int")
        + raw_total.isNotNull().cast("int")
    )
    line_total = _line_total(quantity, price)
    return (
        sales_df.withColumnRenamed("total_amount", "total_amount_raw")
        .withColumns(
            {
                "_known": non_null_count,
                "unit_price": F.coalesce(
                    price, _round_to_cents(list_price * (1 - discount_rate))
                ),
            }
        )
        .withColumn(
            "quantity",
            F.coalesce(quantity, F.bround(F.try_divide(raw_total, price), 0)),
        )
        .withColumns(
            {
                "total_amount_raw": F.coalesce(raw_total, line_total),
                "discount_out_of_range": discount_rate.isNotNull()
                & ~discount_rate.between(0, 1),
            }
        )
        .withColumns(
            {
                "repaired": non_null_count > F.col("_known"),
                "unit_price": F.when(is_invalid_discount, list_price).otherwise(price),
                "discount_rate": F.when(~is_invalid_discount, discount_rate),
            }
        )
        .withColumn("total_amount", line_total)
        .withColumns(
            {
                "tax_rate": F.lit(tax_rate).cast(TAX_RATE),
                "tax_amount": _round_to_cents(total * tax_rate),
            }
        )
        .drop("_known")
    )


def cast_to_staging_types(sales_df: DataFrame) -> DataFrame:
    """Cast repaired amounts to staging types: quantities truncate, money rounds half up, overflow becomes null."""
    amount_columns = (*PARSED_AMOUNTS, "total_amount_raw", "tax_amount")
    return sales_df.withColumns(
        {
            name: F.col(name).try_cast(SALES_CLEAN.columns[name])
            for name in amount_columns
        }
    )
