"""Validation suite for a loaded mart. Every check returns a count, so a failed check never stops the others."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.identity import is_uuid
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.rules import QualityFlag, has_flag, is_net_revenue
from tillhouse.mart.dates import get_calendar
from tillhouse.mart.views import net_revenue
from tillhouse.operators.reshape import explode_measures, union_by_name
from tillhouse.quality.history import record_results
from tillhouse.quality.orphans import find_mart_orphans
from tillhouse.schema import DIM_PRODUCT, DIM_STORE, FACT_SALES, UNKNOWN
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.warehouse import Warehouse

ERROR = "error"
WARNING = "warning"

_ORPHAN_CHECKS = {
    "orphan_stores": "fact_sales.store_key",
    "orphan_products": "fact_sales.product_key",
    "orphan_customers": "fact_sales.customer_key",
    "orphan_dates": "fact_sales.date_key",
    "orphan_suppliers": "dim_product.supplier_key",
}


def define_check(
    detail: Column | str,
    observed: Column,
    expected: Column | int = 0,
    severity: str = ERROR,
) -> dict[str, Column]:
    """Define a check as aggregate expressions over a single table."""
    return {
        "severity": F.lit(severity),
        "observed": observed.cast("bigint"),
        "expected": F.lit(expected).cast("bigint"),
        "detail": F.lit(detail),
    }


def evaluate_checks(df: DataFrame, **checks: dict[str, Column]) -> DataFrame:
    """Evaluate all checks in a single scan and return one result row per check."""
    return df.agg(explode_measures("check_name", checks))


def cast_results_to_counts(results_df: DataFrame) -> DataFrame:
    count_cols = (F.col(name).cast("bigint") for name in ("observed", "expected"))
    return results_df.select("check_name", "severity", *count_cols, "passed", "detail")


def validate_mart(
    warehouse: Warehouse, settings: Settings = DEFAULTS, batch_id: int | None = None
) -> DataFrame:
    """Validate the mart's keys, calculated totals, value ranges, calendar and reporting view.

    The results are appended to the check history and returned.
    """
    result_dfs = [
        _orphan_checks(warehouse),
        *_fact_checks(warehouse),
        *_domain_checks(warehouse),
        _calendar_checks(warehouse, settings),
    ]
    return cast_results_to_counts(
        record_results(warehouse, union_by_name(result_dfs), batch_id)
    )


def _orphan_checks(warehouse: Warehouse) -> DataFrame:
    def count_orphan_rows(key: str) -> Column:
        return sum_or_zero(F.when(F.col("reference") == key, F.col("orphan_rows")))

    checks = {
        name: define_check(f"rows whose {key} names no member", count_orphan_rows(key))
        for name, key in _ORPHAN_CHECKS.items()
    }
    return evaluate_checks(find_mart_orphans(warehouse), **checks)


def _fact_checks(warehouse: Warehouse) -> list[DataFrame]:
    fact_df = warehouse.read(FACT_SALES)
    row_results_df = evaluate_checks(
        fact_df,
        revenue_identity=define_check(
            "rows whose total is not quantity times unit price",
            F.count_if(
                F.col("total_amount") != F.col("quantity") * F.col("unit_price")
            ),
        ),
        non_uuid_ids=define_check(
            "rows flagged for their id, against rows whose id is no UUID",
            F.count_if(has_flag(QualityFlag.NON_UUID_TRANSACTION_ID)),
            F.count_if(~is_uuid(F.col("transaction_id"))),
            WARNING,
        ),
        walk_ins=define_check(
            "rows on the walk-in member, against rows flagged as having no customer",
            F.count_if(F.col("customer_key") == UNKNOWN),
            F.count_if(has_flag(QualityFlag.MISSING_CUSTOMER)),
            WARNING,
        ),
    )
    uniqueness_results_df = evaluate_checks(
        fact_df.groupBy("transaction_id").count(),
        duplicate_transactions=define_check(
            "rows that repeat a transaction id", sum_or_zero(F.col("count") - 1)
        ),
    )
    view_rows_df = net_revenue(warehouse, ["is_revenue_recognized"]).select(
        F.lit(True).alias("in_view")
    )
    net_fact_rows_df = fact_df.filter(is_net_revenue()).select(F.lit(False))
    view_results_df = evaluate_checks(
        view_rows_df.union(net_fact_rows_df),
        net_view=define_check(
            "rows of the net revenue view, against net revenue rows of the fact",
            F.count_if("in_view"),
            F.count_if(~F.col("in_view")),
        ),
    )
    return [row_results_df, uniqueness_results_df, view_results_df]


def _domain_checks(warehouse: Warehouse) -> list[DataFrame]:
    base_price_check = define_check(
        "products with a negative list price", F.count_if(F.col("base_price") < 0)
    )
    store_size_check = define_check(
        "stores with a floor area of at most 0",
        F.count_if(F.col("store_size_sqm") <= 0),
    )
    return [
        evaluate_checks(
            warehouse.read(DIM_PRODUCT), negative_base_price=base_price_check
        ),
        evaluate_checks(warehouse.read(DIM_STORE), store_size=store_size_check),
    ]


def _calendar_checks(warehouse: Warehouse, settings: Settings) -> DataFrame:
    start = settings.calendar_start
    end = settings.calendar_end
    new_year = (
        start if (start.month, start.day) == (1, 1) else date(start.year + 1, 1, 1)
    )
    is_new_year_holiday = (F.col("full_date") == new_year) & F.col("is_holiday")
    return evaluate_checks(
        get_calendar(warehouse),
        calendar_rows=define_check(
            "one row per day and the Unknown member",
            F.count("*"),
            (end - start).days + 2,
        ),
        new_year_holiday=define_check(
            f"{new_year} is marked as a holiday",
            F.count_if(is_new_year_holiday),
            int(new_year <= end),
        ),
    )
