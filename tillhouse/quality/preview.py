"""Preview the changes that the next load would make.

A load overwrites existing values, so these comparisons are only possible before it runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_amount_where, sum_money
from tillhouse.functions.rules import is_net_revenue
from tillhouse.mart.dates import get_calendar_dates, with_month
from tillhouse.mart.dimensions import ALL_DIMENSIONS, Dimension, get_staged_members
from tillhouse.operators.reshape import explode_measures, union_by_name
from tillhouse.schema import FACT_SALES, MONEY_TOTAL, SALES_CLEAN, UNKNOWN
from tillhouse.sources.warehouse import Warehouse


def preview_restatements(warehouse: Warehouse) -> DataFrame:
    """Return the monthly net revenue that staged corrections would remove from and add to the fact table.

    Staging retains rows after they are loaded, so a row only counts as a correction if its date or line values differ
    from the stored sale. A correction that moves a sale to another month is subtracted from the original month and
    added to the new one.
    """
    value_cols = [
        name
        for name in FACT_SALES.columns_except("transaction_id", "batch_id")
        if name in SALES_CLEAN.columns
    ]

    def select_version_struct(sales_df: DataFrame, alias: str) -> DataFrame:
        line_struct = F.struct(
            "date_key", is_net_revenue().alias("is_net"), "total_amount"
        )
        row_hash = F.md5(F.to_json(F.struct("date_key", *value_cols)))
        return sales_df.select(
            "transaction_id", line_struct.withField("digest", row_hash).alias(alias)
        )

    dates_df = F.broadcast(
        get_calendar_dates(warehouse).withColumnRenamed("full_date", "transaction_date")
    )
    staged_df = (
        warehouse.read(SALES_CLEAN)
        .join(dates_df, "transaction_date", "left")
        .fillna({"date_key": UNKNOWN})
    )
    versions_df = (
        select_version_struct(warehouse.read(FACT_SALES), "stored")
        .join(select_version_struct(staged_df, "corrected"), "transaction_id")
        .filter(F.col("stored.digest") != F.col("corrected.digest"))
        .select(F.posexplode(F.array("stored", "corrected")))
        .select((F.col("pos") == 1).alias("is_correction"), "col.*")
    )
    is_correction = F.col("is_correction")
    is_net = F.col("is_net")
    return (
        with_month(versions_df, get_calendar_dates(warehouse))
        .groupBy("month")
        .agg(
            F.count_if(~is_correction).alias("lines_withdrawn"),
            F.count_if(is_correction).alias("lines_restated"),
            sum_amount_where(~is_correction & is_net).alias("revenue_withdrawn"),
            sum_amount_where(is_correction & is_net).alias("revenue_restated"),
        )
        .withColumn(
            "net_change",
            (F.col("revenue_restated") - F.col("revenue_withdrawn")).cast(MONEY_TOTAL),
        )
    )


def find_missing_members(warehouse: Warehouse) -> DataFrame:
    """Return staged natural keys missing from their dimension, with line count, total amount and first sale date."""

    def find_missing_in_dimension(dimension: Dimension) -> DataFrame:
        sales_by_member = (
            warehouse.read(SALES_CLEAN)
            .dropna(subset=dimension.id)
            .groupBy(dimension.id)
        )
        member_totals_df = sales_by_member.agg(
            F.count("*").alias("lines"),
            sum_money().alias("total_amount"),
            F.min("transaction_date").alias("first_sale"),
        )
        missing_df = member_totals_df.join(
            warehouse.read(dimension.table), dimension.id, "left_anti"
        )
        return missing_df.withColumnRenamed(dimension.id, "member_id").select(
            _dimension_name_column(dimension), "*"
        )

    return union_by_name(map(find_missing_in_dimension, ALL_DIMENSIONS))


def preview_attribute_changes(warehouse: Warehouse) -> DataFrame:
    """For each dimension attribute, count the values the next load would change and how many would become null."""

    def count_attribute_changes(dimension: Dimension) -> DataFrame:
        stored_df = warehouse.read(dimension.table).alias("stored")
        staged_df = get_staged_members(warehouse, dimension).alias("staged")
        count_exprs = {}
        for attribute in dimension.attributes:
            old_value = F.col(f"stored.{attribute}")
            new_value = F.col(f"staged.{attribute}")
            count_exprs[attribute] = {
                "members_staged": F.count("*"),
                "changed": F.count_if(~old_value.eqNullSafe(new_value)),
                "erased": F.count_if(old_value.isNotNull() & new_value.isNull()),
            }
        # A new supplier's surrogate key is not known until the load runs.
        count_exprs.pop("supplier_key", None)
        return stored_df.join(staged_df, dimension.id).agg(
            _dimension_name_column(dimension),
            explode_measures("attribute", count_exprs),
        )

    return union_by_name(map(count_attribute_changes, ALL_DIMENSIONS))


def _dimension_name_column(dimension: Dimension) -> Column:
    return F.lit(dimension.table.name).alias("dimension")
