"""Streaming loads. Each function returns a writer, to which the caller adds a trigger before starting it.

Spark may replay a micro-batch after a failure. Batch commits are atomic and idempotent, which gives exactly-once
semantics. Records are deduplicated against the raw layer rather than in streaming state, so deduplication is not
limited by a watermark and also covers records ingested by batch jobs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.cleansing.staging import (
    cleanse,
    find_duplicate_ids,
    select_current_versions,
    filter_loadable,
    with_duplicate_flag,
)
from tillhouse.plans.load import upsert_fact
from tillhouse.plans.transform import (
    find_later_versions,
    store_rejects,
    store_sales,
    expand_to_full_files,
)
from tillhouse.schema import (
    DELIVERED_FIELDS,
    FACT_SALES,
    RAW_REJECTS,
    SALES_CLEAN,
    SALES_RAW,
)
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.raw import land
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse


def each_batch(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    store: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to `store` and checkpoints under the warehouse location.

    Scratch data is deleted at the end of each micro-batch.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.refresh()
        with scratch_scope():
            store(batch_df)

    writer = rows.writeStream.option(
        "checkpointLocation", f"{warehouse.location}/checkpoints/{name}"
    )
    return writer.foreachBatch(process_batch)


def landing_stream(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Ingest incoming records into the raw layer, converting empty strings to null and deduplicating by content."""
    warehouse.create(SALES_RAW)
    field_exprs = (f"nullif({name}, '') AS {name}" for name in DELIVERED_FIELDS)
    records = records.selectExpr(
        *SALES_RAW.columns_except(*DELIVERED_FIELDS), *field_exprs
    )
    return each_batch(warehouse, "landing", records, partial(land, warehouse))


def staging_stream(
    warehouse: Warehouse, records: DataFrame, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Ingest and cleanse incoming files, upserting the latest version of each sale into staging.

    Rows keep their own cleansed names until the next transform job picks canonical names by vote.
    """
    warehouse.create(SALES_RAW, SALES_CLEAN, RAW_REJECTS)

    def stage_batch(batch_df: DataFrame) -> None:
        with warehouse.transaction() as txn:
            result = land(txn, batch_df)
            if not result.rows:
                return
            file_records_df = expand_to_full_files(
                txn.read(SALES_RAW), txn.read(SALES_RAW, result.paths)
            )
            sales_df = _get_latest_sales(
                file_records_df,
                find_later_versions(txn.read(SALES_CLEAN), file_records_df),
                settings,
            )
            run_concurrently(
                warehouse.spark,
                partial(store_sales, txn, sales_df, batch_id=None),
                partial(store_rejects, txn, file_records_df, batch_id=None),
            )

    return each_batch(warehouse, "staging", records, stage_batch)


def _get_latest_sales(
    records: DataFrame, staged_versions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return each sale's latest version across incoming and staged records. Single-version sales are not shuffled."""
    staged_versions_df = materialize(staged_versions_df)
    flagged_df = with_duplicate_flag(
        records, find_duplicate_ids(records, staged_versions_df)
    )
    duplicates_df = cleanse(flagged_df.filter("contested"), settings).unionByName(
        staged_versions_df
    )
    return filter_loadable(
        cleanse(flagged_df.filter("NOT contested"), settings)
    ).unionByName(select_current_versions(duplicates_df))


def fact_stream(warehouse: Warehouse, staged: DataFrame) -> DataStreamWriter:
    """Upsert incoming staged sales into the fact table, flagging those with late-arriving dimension members."""
    warehouse.create(FACT_SALES)
    return each_batch(
        warehouse,
        "fact",
        staged,
        lambda batch_df: upsert_fact(warehouse, select_current_versions(batch_df)),
    )
