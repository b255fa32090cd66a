"""Persist data quality check results to a history table to track quality over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import generate_surrogate_key, max_key
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.running import running_sum
from tillhouse.schema import DQ_RESULT
from tillhouse.sources.warehouse import Warehouse


def record_results(
    warehouse: Warehouse, results_df: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Append check results to the history table with surrogate keys and a timestamp, and return the stored rows.

    `results_df` must have the columns `check_name`, `severity`, `observed`, `expected` and `detail`. A check passes
    if `observed` equals `expected`.
    """
    warehouse.create(DQ_RESULT)
    new_results_df = results_df.repartition(1).withColumns(
        {
            "dq_result_id": generate_surrogate_key(
                max_key(warehouse.read(DQ_RESULT), "dq_result_id")
            ),
            "batch_id": F.lit(batch_id),
            "passed": F.col("observed") == F.col("expected"),
            "checked_at": F.current_timestamp(),
        }
    )
    return warehouse.read(DQ_RESULT, warehouse.append(DQ_RESULT, new_results_df).paths)


def summarize_check_history(history_df: DataFrame) -> DataFrame:
    """Return the run count, failure count, latest result and failure streaks for each check.

    If a check ran more than once for the same batch, only its latest result counts.
    """
    order_cols = ("checked_at", "dq_result_id")
    results_df = history_df.withColumn(
        "without_batch", F.when(F.isnull("batch_id"), F.col("dq_result_id"))
    )
    deduplicated_df = first_per_key(
        results_df,
        ["check_name", "batch_id", "without_batch"],
        [*map(F.desc, order_cols)],
    )
    # Consecutive failures share the same running count of passes, so that count serves as the streak id.
    grouped_by_streak = running_sum(
        deduplicated_df.select("check_name", *order_cols, "passed", "observed"),
        group=["check_name"],
        order=order_cols,
        value=F.col("passed").cast("int"),
    ).groupBy("check_name", "running")
    streak_stats_df = grouped_by_streak.agg(
        F.count("*").alias("runs"),
        F.count_if(~F.col("passed")).alias("failures"),
        F.max(F.struct(*order_cols, "passed", "observed")).alias("last"),
    )
    return streak_stats_df.groupBy("check_name").agg(
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
        *(
            F.max("last")[name].alias(f"last_{name}")
            for name in ("checked_at", "passed", "observed")
        ),
        F.max("failures").alias("longest_failure_streak"),
        F.max_by("failures", "running").alias("current_failure_streak"),
    )
