"""Customer loyalty tier history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.rules import is_net_revenue
from tillhouse.mart.dimensions import MIN_VALID_DATE, MAX_VALID_DATE, UNKNOWN_TIER
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.schema import MONEY, UNKNOWN, Table

CUSTOMER_HISTORY = Table(
    "dim_customer_history",
    "mart",
    {
        "customer_id": "bigint",
        "version": "int",
        "loyalty_status": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
)
SALES_BY_VERSION = Table(
    "sales_by_customer_version",
    "mart",
    {
        "transaction_id": "string",
        "sale_date": "date",
        "customer_id": "bigint",
        "version": "int",
        "tier_at_sale": "string",
        "current_tier": "string",
        "net_amount": MONEY,
    },
)


def build_tier_history(customers: DataFrame, staged: DataFrame) -> DataFrame:
    """Build one version for each period in which a customer's tier is unchanged, with no gaps or overlaps.

    History starts with the tier in the dimension, or the first observed tier for new customers. The last sale of a day
    determines that day's tier, so each window partition has at most one row per day, regardless of sales volume.
    """
    tier = F.col("loyalty_status")
    sale_date = F.col("transaction_date")
    min_date = F.lit(MIN_VALID_DATE)
    has_tier = tier.isNotNull() & (sale_date > min_date)
    # Sales without a tier deduplicate to one null-dated row, which is only used if the customer has no other rows.
    observations = staged.dropna(subset="customer_id").withColumns(
        {
            "seen_on": F.when(has_tier, sale_date),
            "loyalty_status": F.when(has_tier, tier),
        }
    )
    latest_first = [F.desc_nulls_last("transaction_time"), F.desc("transaction_id")]
    daily_tiers = first_per_key(observations, ["customer_id", "seen_on"], latest_first)
    timeline = daily_tiers.select("customer_id", "seen_on", tier).union(
        customers.select("customer_id", min_date, tier)
    )

    customer_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("seen_on"), tier
    )
    is_first = F.row_number().over(customer_window) == 1
    next_change_date = F.lead("seen_on").over(customer_window)
    return (
        timeline.withColumn(
            "opens_version", is_first | (tier != F.lag(tier).over(customer_window))
        )
        .filter("opens_version")
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version"),
            F.coalesce(tier, F.lit(UNKNOWN_TIER)).alias("loyalty_status"),
            F.when(is_first, min_date).otherwise(F.col("seen_on")).alias("valid_from"),
            F.coalesce(F.date_sub(next_change_date, 1), F.lit(MAX_VALID_DATE)).alias(
                "valid_to"
            ),
            next_change_date.isNull().alias("is_current"),
        )
    )


def combine_staged_and_loaded_sales(
    staged: DataFrame, fact: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return the date, customer id and net amount of every staged or loaded sale. Staged rows take precedence."""
    net_amount = F.when(is_net_revenue(), F.col("total_amount")).alias("net_amount")
    staged_sales = staged.fillna({"customer_id": UNKNOWN}).withColumnRenamed(
        "transaction_date", "sale_date"
    )
    lookups = {"customer_key": customers.select("customer_key", "customer_id")}
    loaded_sales = (
        lookup_join(fact, lookups, spread_by="sale_key")
        .join(staged.select("transaction_id"), "transaction_id", "left_anti")
        .join(
            F.broadcast(dates.withColumnRenamed("full_date", "sale_date")),
            "date_key",
            "left",
        )
    )
    columns = ("transaction_id", "sale_date", "customer_id", net_amount)
    return staged_sales.select(*columns).union(loaded_sales.select(*columns))


def with_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add the `version` and `tier_at_sale` as of each `sale_date`, and the customer's `current_tier`.

    Each customer's versions (at most one per day) are collected into an array. This allows an equi-join lookup and
    avoids the fan-out of a range join.
    """
    versions = F.sort_array(
        F.collect_list(F.struct("version", "loyalty_status", "valid_from", "valid_to"))
    )
    versions_by_customer = history.groupBy("customer_id").agg(
        versions.alias("versions")
    )
    version_at_sale = F.get(
        F.filter(
            "versions", lambda v: F.col("sale_date").between(v.valid_from, v.valid_to)
        ),
        0,
    )
    return lookup_join(
        sales, {"customer_id": versions_by_customer}, spread_by="transaction_id"
    ).select(
        *sales.columns,
        version_at_sale["version"].alias("version"),
        version_at_sale["loyalty_status"].alias("tier_at_sale"),
        F.element_at("versions", -1)["loyalty_status"].alias("current_tier"),
    )
