"""The data quality bitmask and revenue rules shared by staging, the mart and the streaming jobs."""

from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "Completed"
RETURNED = "Returned"
CANCELED = "Canceled"


class QualityFlag(IntFlag):
    """The bits of `dq_flags`. Suspect sales are flagged rather than dropped; each report decides which to exclude."""

    TOTAL_MISMATCH = 1
    QUANTITY_OUTLIER = 2
    DISCOUNT_OUT_OF_RANGE = 4
    NEGATIVE_QTY_COMPLETED = 8
    PLACEHOLDER_STORE = 16
    REPAIRED_FROM_NA = 32
    MISSING_CUSTOMER = 64
    DISCOUNT_FLAG_CONFLICT = 128
    UNPARSED_DATE = 256
    NON_UUID_TRANSACTION_ID = 512
    UNPARSEABLE_EMAIL_DOMAIN = 1024

    @property
    def label(self) -> str:
        return self.name.lower()


# Rows with any of these flags are too unreliable to count as revenue.
NON_REVENUE_FLAGS = (
    QualityFlag.TOTAL_MISMATCH
    | QualityFlag.QUANTITY_OUTLIER
    | QualityFlag.DISCOUNT_OUT_OF_RANGE
    | QualityFlag.PLACEHOLDER_STORE
)


def has_flag(flags: QualityFlag) -> Column:
    """Return whether any of the given flags is set on the row."""
    return F.col("dq_flags").bitwiseAND(int(flags)) != 0


def has_status(*statuses: str) -> Column:
    return F.col("transaction_status").isin(*statuses)


def is_net_revenue() -> Column:
    """Return whether the row counts as net revenue: completed, with none of the `NON_REVENUE_FLAGS` set."""
    return has_status(COMPLETED) & ~has_flag(NON_REVENUE_FLAGS)
