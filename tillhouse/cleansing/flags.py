"""Conditions that set each data quality flag on a sale."""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.identity import is_uuid
from tillhouse.functions.rules import COMPLETED, QualityFlag, has_status
from tillhouse.settings import Settings

# Totals may differ by this much through rounding alone.
TOTAL_TOLERANCE = Decimal("0.01")


def has_total_mismatch() -> Column:
    return F.abs(F.try_subtract("total_amount", "total_amount_raw")) > TOTAL_TOLERANCE


def quality_mask(settings: Settings) -> Column:
    """Build the `dq_flags` bitmask for a parsed, repaired sale before its amounts are cast to staging types.

    `QualityFlag.UNPARSED_DATE` is reserved: a record without a date is quarantined instead.
    """
    quantity = F.col("quantity")
    is_discounted = F.coalesce(F.col("discount_rate") > 0, F.lit(False))
    conditions = {
        QualityFlag.TOTAL_MISMATCH: has_total_mismatch(),
        QualityFlag.QUANTITY_OUTLIER: quantity
        > Decimal(str(settings.quantity_outlier_threshold)),
        QualityFlag.DISCOUNT_OUT_OF_RANGE: F.col("discount_out_of_range"),
        QualityFlag.NEGATIVE_QTY_COMPLETED: (quantity < 0) & has_status(COMPLETED),
        QualityFlag.PLACEHOLDER_STORE: (
            F.col("store_id").isin(*settings.placeholder_store_ids)
            | F.col("district_id").isin(*settings.placeholder_district_ids)
        ),
        QualityFlag.REPAIRED_FROM_NA: F.col("repaired"),
        QualityFlag.MISSING_CUSTOMER: F.col("customer_id").isNull(),
        QualityFlag.DISCOUNT_FLAG_CONFLICT: F.col("discount_applied") != is_discounted,
        QualityFlag.NON_UUID_TRANSACTION_ID: ~is_uuid(F.col("transaction_id")),
        QualityFlag.UNPARSEABLE_EMAIL_DOMAIN: F.col("email_is_broken"),
    }
    return reduce(
        operator.add,
        (
            F.when(condition, int(flag)).otherwise(0)
            for flag, condition in conditions.items()
        ),
    )
