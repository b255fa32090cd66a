"""Trace the lineage of source records through the raw, staging and mart layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.fields import typed, typed_columns
from tillhouse.cleansing.quarantine import REQUIRED_COLUMNS
from tillhouse.cleansing.staging import find_duplicate_ids, select_current_versions
from tillhouse.functions.identity import content_hash, is_uuid
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.rules import QualityFlag, has_flag
from tillhouse.functions.text import has_value
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.schema import (
    FACT_SALES,
    LINEAGE_FIELDS,
    LOAD_BATCH,
    RAW_REJECTS,
    SALES_CLEAN,
    SALES_RAW,
    UNKNOWN,
)
from tillhouse.sources.warehouse import Warehouse


def trace_sales_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each raw transaction's record and version counts, source locations, and staging and mart status."""
    versions_df = (
        warehouse.read(SALES_RAW)
        .filter(has_value(F.col("transaction_id")))
        .groupBy(
            typed("transaction_id").alias("transaction_id"), F.unhex(content_hash())
        )
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct(*LINEAGE_FIELDS)).alias("first"),
            F.max(F.struct(*LINEAGE_FIELDS)).alias("last"),
        )
    )
    sales_df = versions_df.groupBy("transaction_id").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("versions"),
        F.min("first")["source_file"].alias("first_file"),
        F.min("first")["source_line_no"].alias("first_line_no"),
        F.max("last")["source_file"].alias("last_file"),
        F.max("last")["source_line_no"].alias("last_line_no"),
    )
    staged_df = warehouse.read(SALES_CLEAN).select(
        "transaction_id", F.lit(True).alias("in_staging")
    )
    loaded_df = warehouse.read(FACT_SALES).select(
        "transaction_id", "sale_key", "batch_id"
    )
    batch_files_df = warehouse.read(LOAD_BATCH).select(
        "batch_id", F.col("source_file").alias("loaded_from")
    )
    loaded_df = lookup_join(
        loaded_df, {"batch_id": batch_files_df}, spread_by="sale_key"
    ).drop("batch_id")
    lineage_df = sales_df.join(staged_df, "transaction_id", "left").join(
        loaded_df, "transaction_id", "left"
    )
    return lineage_df.fillna({"in_staging": False})


def reconcile_delivered_records(
    source_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Reconcile record counts per source file against a warehouse loaded only from `source_df`.

    Each record is either a duplicate, quarantined, superseded by a later file, or loaded. The expected counts are
    recomputed from the raw layer and compared with the stored fact table.
    """
    raw_df = warehouse.read(SALES_RAW)
    expected_df = select_current_versions(
        raw_df.select(
            *LINEAGE_FIELDS, *typed_columns(*REQUIRED_COLUMNS, "customer_id")
        ),
        find_duplicate_ids(raw_df),
    )
    source_files_df = warehouse.read(SALES_CLEAN).select(
        "transaction_id", "source_file"
    )
    actual_df = warehouse.read(FACT_SALES).join(source_files_df, "transaction_id")
    counts_df = union_by_name(
        [
            source_df.groupBy("source_file").agg(F.count("*").alias("records")),
            raw_df.groupBy("source_file").agg(F.count("*").alias("landed")),
            warehouse.read(RAW_REJECTS)
            .groupBy("source_file")
            .agg(F.count("*").alias("quarantined")),
            expected_df.groupBy("source_file").agg(
                F.count("*").alias("due_rows"),
                F.count_if(~is_uuid(F.col("transaction_id"))).alias("due_non_uuid"),
                F.count_if(
                    F.isnull("customer_id") | (F.col("customer_id") == UNKNOWN)
                ).alias("due_walk_ins"),
            ),
            actual_df.groupBy("source_file").agg(
                F.count("*").alias("fact_rows"),
                F.count_if(has_flag(QualityFlag.NON_UUID_TRANSACTION_ID)).alias(
                    "non_uuid_rows"
                ),
                F.count_if(F.col("customer_key") == UNKNOWN).alias("walk_in_rows"),
            ),
        ]
    )
    file_counts_df = counts_df.groupBy("source_file").agg(
        *(sum_or_zero(name).alias(name) for name in counts_df.columns[1:])
    )
    actual_count_cols = ("fact_rows", "non_uuid_rows", "walk_in_rows")
    return file_counts_df.select(
        "source_file",
        "records",
        (F.col("records") - F.col("landed")).alias("repeats"),
        "quarantined",
        (F.col("landed") - F.col("quarantined") - F.col("due_rows")).alias(
            "superseded"
        ),
        *actual_count_cols,
        (
            F.array(*actual_count_cols)
            == F.array("due_rows", "due_non_uuid", "due_walk_ins")
        ).alias("passed"),
    )
