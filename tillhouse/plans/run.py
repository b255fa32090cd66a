"""The end-to-end pipeline, run as one ledger batch: ingest, transform, load."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.measures import sum_or_zero
from tillhouse.plans.extract import warn_about_files
from tillhouse.plans.ledger import Batch, open_batch
from tillhouse.plans.load import load_dimensions, load_fact
from tillhouse.plans.setup import prepare
from tillhouse.plans.stored_settings import resolve_settings
from tillhouse.plans.transform import transform
from tillhouse.quality.unknown_members import count_unknown_member_usage
from tillhouse.schema import FACT_SALES, MART_TABLES, SALES_CLEAN, SALES_RAW
from tillhouse.session import run_concurrently
from tillhouse.settings import Settings
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.raw import land
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RejectedDeliveryError(ValueError):
    """Raised when every file in a delivery is rejected."""


@dataclass(frozen=True)
class RunReport:
    """Load summary: batch metrics, the resulting mart row counts, and Unknown member counts per fact foreign key."""

    batch: Batch
    rows_landed: int
    refused_files: Sequence[str]
    mart_rows: Mapping[str, int]
    unknown_member_rows: Mapping[str, int]

    def __str__(self) -> str:
        lines = [f"{self.batch}; {self.rows_landed:,} of the records were new"]
        lines += [f"refused: {name}" for name in self.refused_files]
        lines += [f"{table}: {count:,} rows" for table, count in self.mart_rows.items()]
        lines += [
            f"{key} is Unknown in {count:,} fact rows"
            for key, count in self.unknown_member_rows.items()
            if count
        ]
        return "\n".join(lines)


def load_folder(
    spark: SparkSession,
    folder: str | PathLike,
    location: str | PathLike,
    settings: Settings | None = None,
    holidays: DataFrame | None = None,
) -> RunReport:
    """Load the CSV files in `folder` into the warehouse at `location`, creating it if it does not exist."""
    return load_delivery(
        Warehouse(spark, location),
        Delivery.from_folder(spark, folder),
        settings,
        holidays,
    )


def load_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    settings: Settings | None = None,
    holidays: DataFrame | None = None,
) -> RunReport:
    """Load a delivery through all layers. The load is idempotent: previously ingested records have no effect.

    `settings` defaults to the stored settings. If every file is rejected, the batch fails and nothing is loaded.
    """
    spark = warehouse.spark
    settings = resolve_settings(warehouse, settings)
    settings.require_salt()
    with open_batch(warehouse, delivery.name) as batch:
        _, rejected_files = run_concurrently(
            spark,
            partial(prepare, warehouse, settings, holidays),
            partial(warn_about_files, delivery),
        )
        [batch.rows_extracted] = (
            delivery.files().filter("accepted").agg(sum_or_zero("records")).first()
        )
        if not batch.rows_extracted:
            raise RejectedDeliveryError(
                f"every file was refused: {', '.join(rejected_files)}"
            )
        ingested = land(warehouse, delivery.records())
        _load_raw_to_mart(warehouse, batch, settings)
    row_counts, unknown_counts = run_concurrently(
        spark,
        warehouse.row_counts(MART_TABLES).collect,
        count_unknown_member_usage(warehouse.read(FACT_SALES)).collect,
    )
    report = RunReport(
        batch,
        ingested.rows,
        rejected_files,
        dict(row_counts),
        {row.dimension: row.unknown_rows for row in unknown_counts},
    )
    log.info("%s", report)
    return report


def refresh_staging_and_mart(
    warehouse: Warehouse,
    settings: Settings | None = None,
    *,
    rebuild: bool = False,
    before_fact: Callable[[], None] | None = None,
) -> Batch:
    """Refresh staging and the mart from the raw layer, which also completes an interrupted load.

    With `rebuild`, all records are reprocessed. The `before_fact` hook runs after the dimensions are committed and
    can abort the fact load by raising, for example when a data quality check fails.
    """
    settings = resolve_settings(warehouse, settings)
    with open_batch(warehouse, SALES_RAW.name) as batch:
        prepare(warehouse, settings)
        _load_raw_to_mart(warehouse, batch, settings, rebuild, before_fact)
    return batch


def _load_raw_to_mart(
    warehouse: Warehouse,
    batch: Batch,
    settings: Settings,
    rebuild: bool = False,
    before_fact: Callable[[], None] | None = None,
) -> None:
    report = transform(warehouse, batch.batch_id, settings, rebuild=rebuild)
    batch.rows_staged, batch.rows_rejected = report.staged, report.quarantined
    if not rebuild and warehouse.is_unchanged_since(SALES_CLEAN, settings.calendar):
        return
    load_dimensions(warehouse, settings, rebuild=rebuild)
    if before_fact:
        before_fact()
    load_fact(warehouse, settings, rebuild=rebuild)
