"""Validate declared not-null, uniqueness and range constraints on deliveries and warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.fields import typed_columns
from tillhouse.cleansing.quarantine import REQUIRED_COLUMNS
from tillhouse.functions.identity import content_hash
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.reshape import union_by_name
from tillhouse.quality.history import record_results
from tillhouse.quality.validation import (
    WARNING,
    cast_results_to_counts,
    define_check,
    evaluate_checks,
)
from tillhouse.schema import SALES_RAW, Table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def check_delivery_constraints(
    warehouse: Warehouse, delivery_df: DataFrame
) -> DataFrame:
    """Count violations per constraint in deduplicated records before any repair, and save them to the check history."""
    checked_columns = typed_columns(*REQUIRED_COLUMNS, "base_price", "store_size_sqm")
    deduplicated_df = delivery_df.select(
        F.unhex(content_hash()), *checked_columns
    ).distinct()
    violation_counts = {
        **{f"{name}_not_null": F.count_if(F.isnull(name)) for name in REQUIRED_COLUMNS},
        "transaction_id_unique": F.count("transaction_id")
        - F.count_distinct("transaction_id"),
        "base_price_not_negative": F.count_if(F.col("base_price") < 0),
        "store_size_positive": F.count_if(F.col("store_size_sqm") <= 0),
    }
    detail = F.format_string("of %d delivered records", F.count("*"))
    checks = {
        name: define_check(detail, count, severity=WARNING)
        | {"rows_checked": F.count("*")}
        for name, count in violation_counts.items()
    }
    results_df = materialize(evaluate_checks(deduplicated_df, **checks))
    record_results(warehouse, results_df)
    observed = F.col("observed")
    return results_df.select(
        "check_name",
        "rows_checked",
        observed.alias("violations"),
        (observed == 0).alias("passed"),
    )


def check_declared_constraints(
    warehouse: Warehouse, tables: Iterable[Table]
) -> DataFrame:
    """Validate each table's not-null and uniqueness constraints, and save the results to the check history."""
    result_dfs = []
    for table in tables:
        df = warehouse.read(table)
        not_null_checks = {
            f"{table.name}.{name}_not_null": define_check(
                "rows without a value", F.count_if(F.isnull(name))
            )
            for name in table.required
        }
        result_dfs.append(evaluate_checks(df, **not_null_checks))
        for name in table.unique:
            uniqueness_check = {
                f"{table.name}.{name}_unique": define_check(
                    "rows that repeat a value", sum_or_zero(F.col("count") - 1)
                )
            }
            # An externally produced raw layer has no stored hashes but may still contain duplicates.
            key = (
                F.coalesce(name, content_hash()) if table is SALES_RAW else F.col(name)
            )
            result_dfs.append(
                evaluate_checks(
                    df.groupBy(key.alias(name)).count().dropna(subset=name),
                    **uniqueness_check,
                )
            )
    return cast_results_to_counts(record_results(warehouse, union_by_name(result_dfs)))
