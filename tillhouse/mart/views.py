"""Serving views that centralize the dimension joins and revenue rules shared by all reports."""

from collections.abc import Sequence
from itertools import filterfalse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import percent
from tillhouse.functions.rules import (
    COMPLETED,
    QualityFlag,
    has_flag,
    has_status,
    is_net_revenue,
)
from tillhouse.functions.temporal import hour_of
from tillhouse.mart.dates import get_calendar, get_date_keys, join_dates
from tillhouse.operators.lookup import filter_by_existing_keys, lookup_join
from tillhouse.operators.reshape import explode_measures
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    UNKNOWN,
    Table,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

ENRICHED_COLUMNS = (
    *("sale_key", "transaction_id", "invoice_number"),
    *(
        "full_date",
        "year",
        "quarter",
        "month",
        "month_name",
        "iso_week",
        "day_name",
        "is_weekend",
        "is_holiday",
    ),
    *("transaction_time", "hour_of_day", "transaction_status", "is_revenue_recognized"),
    *(
        "store_name",
        "store_type",
        "store_location",
        "district_name",
        "postal_code",
        "store_size_sqm",
    ),
    "store_is_placeholder",
    *(
        "product_name",
        "category",
        "subcategory",
        "brand",
        "department",
        "product_base_price",
        "supplier_name",
    ),
    *("customer_name", "email_domain", "loyalty_status", "is_walk_in"),
    *("payment_method", "sales_staff_name", "promotion_name"),
    *(
        "quantity",
        "unit_price",
        "discount_rate",
        "tax_amount",
        "total_amount",
        "total_amount_raw",
    ),
    *("dq_flags", "is_clean"),
)

_VIEW_COLUMN_ALIASES = {
    "is_placeholder": "store_is_placeholder",
    "base_price": "product_base_price",
}
# Flags that the scorecard reports under a different name.
_SCORECARD_ALIASES = {
    QualityFlag.NEGATIVE_QTY_COMPLETED.label: "negative_qty_on_completed"
}


def enriched(
    warehouse: Warehouse,
    columns: Sequence[str] = ENRICHED_COLUMNS,
    where: Column | None = None,
    joined_later: Table | None = None,
) -> DataFrame:
    """Return sales enriched with dimension attributes, excluding rows with an unmatched foreign key.

    Each dimension is pruned to `columns` before its size determines the join strategy. A dimension that contributes no
    columns is only used to check that the key exists. `where` filters the fact table. A report that pre-aggregates by
    a large dimension's key passes that dimension as `joined_later`, and must then join it to the aggregates itself.
    """

    def read_dimension(table: Table, *keys: str) -> DataFrame:
        renamed_df = warehouse.read(table).withColumnsRenamed(_VIEW_COLUMN_ALIASES)
        return renamed_df.selectExpr(
            *keys, *(name for name in renamed_df.columns if name in columns)
        )

    fact = warehouse.read(FACT_SALES)
    sales = fact if where is None else fact.filter(where)
    dimensions = {
        DIM_CUSTOMER: read_dimension(DIM_CUSTOMER, "customer_key"),
        DIM_STORE: read_dimension(DIM_STORE, "store_key"),
    }
    if joined_later is not DIM_PRODUCT:
        products = read_dimension(DIM_PRODUCT, "product_key", "supplier_key")
        suppliers = read_dimension(DIM_SUPPLIER, "supplier_key")
        dimensions[DIM_PRODUCT] = _join_suppliers(products, suppliers)
    sales = _join_dimensions(
        sales, *(df for table, df in dimensions.items() if table is not joined_later)
    )
    needs_calendar = any(name in DIM_DATE.columns for name in columns)
    derived_cols = {
        "hour_of_day": hour_of(F.col("transaction_time")),
        "is_revenue_recognized": has_status(COMPLETED),
        "is_walk_in": F.col("customer_key") == UNKNOWN,
        "is_clean": F.col("dq_flags") == 0,
    }
    sales = join_dates(
        sales, get_calendar(warehouse) if needs_calendar else get_date_keys(warehouse)
    )
    return sales.withColumns(derived_cols).selectExpr(*columns)


def _has_attributes(dimension: DataFrame) -> bool:
    return len(dimension.columns) > 1


def _join_suppliers(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Inner join products to their suppliers, so the fact table needs only one join for both dimensions."""
    if not _has_attributes(suppliers):
        joined_df = filter_by_existing_keys(
            products, suppliers, spread_by="product_key"
        )
    else:
        # Materialize because Spark's size estimate for a join result is too high to ever allow a broadcast.
        joined_df = materialize(
            lookup_join(
                products,
                {"supplier_key": suppliers},
                spread_by="product_key",
                how="inner",
            )
        )
    return joined_df.select(*products.columns, *suppliers.columns[1:]).drop(
        "supplier_key"
    )


def _join_dimensions(sales: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Inner join sales to each dimension, using the dimension's first column as the join key."""
    for keys_df in filterfalse(_has_attributes, dimensions):
        sales = filter_by_existing_keys(sales, keys_df, spread_by="sale_key")
    lookups = {
        dimension.columns[0]: dimension
        for dimension in filter(_has_attributes, dimensions)
    }
    return lookup_join(sales, lookups, spread_by="sale_key", how="inner")


def net_revenue(
    warehouse: Warehouse, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Return completed sales, excluding corrupt lines, outliers and placeholder stores. Use this view for reporting."""
    return enriched(warehouse, columns, where=is_net_revenue())


def not_recognized(
    warehouse: Warehouse, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Return sales with a non-revenue status, such as returns and cancellations, regardless of quality flags."""
    return enriched(warehouse, columns, where=~has_status(COMPLETED))


def flag_counts(sales: DataFrame) -> DataFrame:
    """Return `flag_name`, `rows_flagged` and `all_rows` for each quality flag, using a single scan of one column."""
    counts = {
        flag.label: {
            "rows_flagged": F.count_if(has_flag(flag)),
            "all_rows": F.count("*"),
        }
        for flag in QualityFlag
    }
    return sales.agg(explode_measures("flag_name", counts))


def quality_scorecard(warehouse: Warehouse) -> DataFrame:
    """Return the count and percentage of fact rows with each quality flag."""
    return (
        flag_counts(warehouse.read(FACT_SALES))
        .replace(_SCORECARD_ALIASES, subset="flag_name")
        .select(
            "flag_name",
            "rows_flagged",
            percent("rows_flagged", "all_rows").alias("pct_of_fact"),
        )
        .orderBy(F.desc("rows_flagged"))
    )


SERVING_VIEWS = {
    "vw_sales_enriched": enriched,
    "vw_net_revenue": net_revenue,
    "vw_returns_and_cancellations": not_recognized,
    "vw_dq_summary": quality_scorecard,
}
