"""Reconcile ledger and actual row counts, source and recomputed totals, and gross and net revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.flags import has_total_mismatch
from tillhouse.functions.measures import sum_amount_where, sum_money, sum_or_zero
from tillhouse.functions.rules import COMPLETED, NON_REVENUE_FLAGS, has_flag, has_status
from tillhouse.mart.dates import with_month
from tillhouse.operators.reshape import explode_measures
from tillhouse.operators.running import running_min
from tillhouse.plans.ledger import FAILED, RUNNING, SUCCEEDED
from tillhouse.schema import FACT_SALES, LOAD_BATCH, RAW_REJECTS, SALES_CLEAN
from tillhouse.sources.warehouse import Warehouse


def audit_ledger(warehouse: Warehouse) -> DataFrame:
    """Compare each batch's recorded and actual row counts, and link unsuccessful batches to their successful retry."""
    status = F.col("status")
    state = (
        F.when(status.isin(SUCCEEDED, RUNNING), status)
        .when(status.startswith(FAILED), FAILED)
        .otherwise("other")
    )
    ledger_df = warehouse.read(LOAD_BATCH).select(
        "batch_id", "source_file", "status", "rows_staged", "rows_rejected"
    )
    with_next_success_df = running_min(
        ledger_df,
        ["source_file"],
        [F.desc("batch_id")],
        F.when(status == SUCCEEDED, F.col("batch_id")),
    )
    fact_df, staging_df = (
        warehouse.read(table).select("batch_id", "transaction_id")
        for table in (FACT_SALES, SALES_CLEAN)
    )
    staged_counts_df = (
        fact_df.union(staging_df)
        .groupBy("batch_id")
        .agg(F.count_distinct("transaction_id").alias("staged_found"))
    )
    rejected_counts_df = (
        warehouse.read(RAW_REJECTS)
        .groupBy("batch_id")
        .agg(F.count("*").alias("rejects_found"))
    )
    recorded_counts = F.array(
        F.zeroifnull("rows_staged"), F.zeroifnull("rows_rejected")
    )
    return (
        with_next_success_df.join(staged_counts_df, "batch_id", "left")
        .join(rejected_counts_df, "batch_id", "left")
        .fillna(0, ["staged_found", "rejects_found"])
        .select(
            "batch_id",
            state.alias("state"),
            "rows_staged",
            "rows_rejected",
            "staged_found",
            "rejects_found",
            (F.array("staged_found", "rejects_found") == recorded_counts).alias(
                "balanced"
            ),
            F.when(status != SUCCEEDED, F.col("running")).alias("retried_by"),
        )
    )


def reconcile_source_totals(fact_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Compare source and recomputed totals by store and month, summing only lines where both are non-null."""
    difference = F.col("total_amount_raw") - F.col("total_amount")
    is_comparable = difference.isNotNull()
    return (
        with_month(fact_df, dates_df)
        .groupBy("store_key", "month")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_comparable).alias("comparable_lines"),
            F.count_if(has_total_mismatch()).alias("mismatched_lines"),
            sum_money(F.when(is_comparable, F.col("total_amount_raw"))).alias(
                "delivered_total"
            ),
            sum_amount_where(is_comparable).alias("recomputed_total"),
            sum_money(difference).alias("net_difference"),
            sum_money(F.abs(difference)).alias("absolute_difference"),
        )
    )


def revenue_bridge(fact_df: DataFrame) -> DataFrame:
    """Build a gross-to-net revenue bridge over all loaded lines, with one step per exclusion rule.

    An excluded line is attributed to the first rule it violates.
    """
    bucket_conditions = {
        "not_completed": ~has_status(COMPLETED),
        **{flag.label: has_flag(flag) for flag in NON_REVENUE_FLAGS},
        "net_revenue": F.lit(True),
    }
    first_matching_step = F.coalesce(
        *(
            F.when(condition, step_number)
            for step_number, condition in enumerate(bucket_conditions.values(), 1)
        )
    )
    grouped_by_step = fact_df.groupBy(first_matching_step.alias("step"))
    step_totals_df = grouped_by_step.agg(
        F.count("*").alias("lines"), sum_money().alias("total_amount")
    )
    step, line_count = F.col("step"), F.col("lines")
    measures_by_bucket = {
        bucket: {
            "step": F.lit(step_number),
            "lines": sum_or_zero(F.when(step == step_number, line_count)),
            "amount": sum_amount_where(step == step_number),
            "lines_before": sum_or_zero(F.when(step >= step_number, line_count)),
            "amount_before": sum_amount_where(step >= step_number),
        }
        for step_number, bucket in enumerate(bucket_conditions, 1)
    }
    return step_totals_df.agg(explode_measures("bucket", measures_by_bucket))
