"""Extract job: ingest delivered CSV files into the raw layer."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import generate_surrogate_key, max_key
from tillhouse.plans.ledger import (
    FAILED,
    MAX_REASON_LENGTH,
    RUNNING,
    SUCCEEDED,
    failure_status,
)
from tillhouse.schema import LOAD_BATCH, SALES_RAW
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.raw import land
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """The ingested records and a per-file summary of batch ID, status and row counts."""

    landed: DataFrame
    files: DataFrame


def warn_about_files(delivery: Delivery) -> list[str]:
    """Log warnings for rejected files and ignored columns, and return the rejected file names."""
    rejected_files = []
    for file in (
        delivery.files()
        .filter("NOT accepted OR unexpected_columns != ''")
        .toLocalIterator()
    ):
        if file.accepted:
            log.warning(
                "%s: ignoring the columns %s", file.source_file, file.unexpected_columns
            )
        else:
            log.warning(
                "%s: refused as %s %s",
                file.source_file,
                file.verdict,
                file.missing_columns or "",
            )
            rejected_files.append(file.source_file)
    return sorted(rejected_files)


def run_extract(warehouse: Warehouse, delivery: Delivery) -> ExtractReport:
    """Ingest a delivery with one ledger batch per file. A rejected file fails only its own batch.

    All files are ingested in one pass. A duplicate record is attributed to the first file that contains it, as if the
    files were extracted sequentially. The records and the closed batches are committed atomically.
    """
    warehouse.create(SALES_RAW, LOAD_BATCH)
    warn_about_files(delivery)
    initial_write = warehouse.append(
        LOAD_BATCH, _build_running_batches(delivery.files(), warehouse.read(LOAD_BATCH))
    )
    batches = warehouse.read(LOAD_BATCH, initial_write.paths).withColumn(
        "finished_at", F.current_timestamp()
    )
    try:
        with warehouse.transaction() as txn:
            landed_df = txn.read(SALES_RAW, land(txn, delivery.records()).paths)
            txn.append(
                LOAD_BATCH,
                _build_closed_batches(batches, delivery.files()),
                instead_of=initial_write.paths,
            )
    except Exception as error:
        failed_batches = batches.withColumn("status", F.lit(failure_status(error)))
        warehouse.append(LOAD_BATCH, failed_batches, instead_of=initial_write.paths)
        raise
    closed_batches = warehouse.read(LOAD_BATCH).join(batches, "batch_id", "left_semi")
    return ExtractReport(
        landed_df, _summarize_file_outcomes(closed_batches, delivery.files(), landed_df)
    )


def _build_running_batches(files: DataFrame, ledger: DataFrame) -> DataFrame:
    return files.orderBy("source_file").withColumns(
        {
            "batch_id": generate_surrogate_key(max_key(ledger, "batch_id")),
            "started_at": F.current_timestamp(),
            "status": F.lit(RUNNING),
            **dict.fromkeys(
                ["finished_at", "rows_extracted", "rows_staged", "rows_rejected"],
                F.lit(None),
            ),
        }
    )


def _build_closed_batches(batches: DataFrame, files: DataFrame) -> DataFrame:
    is_accepted = F.col("accepted")
    reason = F.trim(F.concat_ws(" ", "verdict", "missing_columns")).substr(
        1, MAX_REASON_LENGTH
    )
    return batches.join(files, "source_file").withColumns(
        {
            "rows_extracted": F.when(is_accepted, F.col("records")),
            "rows_staged": F.when(is_accepted, 0),
            "rows_rejected": F.when(is_accepted, 0),
            "status": F.when(is_accepted, SUCCEEDED).otherwise(
                F.concat(F.lit(f"{FAILED}: "), reason)
            ),
        }
    )


def _summarize_file_outcomes(
    batches: DataFrame, files: DataFrame, landed_df: DataFrame
) -> DataFrame:
    is_accepted = F.col("accepted")
    rows_read = F.col("rows_extracted")
    rows_landed = F.when(is_accepted, F.coalesce("count", F.lit(0)))
    return (
        batches.join(files, "source_file")
        .join(landed_df.groupBy("source_file").count(), "source_file", "left")
        .select(
            "source_file",
            "batch_id",
            F.substring_index("status", ":", 1).alias("status"),
            F.when(~is_accepted, F.col("verdict")).alias("failure"),
            rows_read.alias("rows_read"),
            rows_landed.alias("rows_landed"),
            (rows_read - rows_landed).alias("rows_already_present"),
            (rows_landed == 0).alias("is_noop"),
        )
    )
