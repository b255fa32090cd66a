"""Batch audit ledger. Each batch is recorded as running before its work starts, so crashed loads remain visible."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.schema import LOAD_BATCH
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
MAX_REASON_LENGTH = 200


@dataclass
class Batch:
    """A running batch. The job sets the row counts, which are recorded when the batch succeeds."""

    batch_id: int
    source_file: str
    started_at: datetime
    rows_extracted: int = 0
    rows_staged: int = 0
    rows_rejected: int = 0

    def __str__(self) -> str:
        counts = f"{self.rows_extracted:,} extracted, {self.rows_staged:,} staged, {self.rows_rejected:,} quarantined"
        return f"batch {self.batch_id} ({self.source_file}): {counts}"


def failure_status(error: Exception) -> str:
    return f"{FAILED}: {str(error)[:MAX_REASON_LENGTH]}"


@contextmanager
def open_batch(warehouse: Warehouse, source: str) -> Iterator[Batch]:
    """Track a block as one batch, marking it succeeded on exit or failed with the error message if it raises."""
    warehouse.create(LOAD_BATCH)
    [last_id] = warehouse.read(LOAD_BATCH).agg(F.max("batch_id")).first()
    batch = Batch((last_id or 0) + 1, source, datetime.now(UTC))

    def build_entry(**values: object) -> DataFrame:
        base_fields = {
            "batch_id": batch.batch_id,
            "source_file": source,
            "started_at": batch.started_at,
        }
        return create_literal_df(
            warehouse.spark, LOAD_BATCH.columns, [base_fields | values]
        )

    initial_write = warehouse.append(LOAD_BATCH, build_entry(status=RUNNING))
    try:
        yield batch
    except Exception as error:
        failure_entry = build_entry(
            finished_at=datetime.now(UTC), status=failure_status(error)
        )
        warehouse.append(LOAD_BATCH, failure_entry, instead_of=initial_write.paths)
        raise
    success_entry = build_entry(
        **asdict(batch), finished_at=datetime.now(UTC), status=SUCCEEDED
    )
    warehouse.append(LOAD_BATCH, success_entry, instead_of=initial_write.paths)


def latest_batches(ledger: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` batches, ordered by descending batch ID."""
    batch_id_desc = F.desc("batch_id")
    position = F.row_number().over(Window.orderBy(batch_id_desc)).alias("position")
    latest_df = ledger.orderBy(batch_id_desc).limit(limit)
    return latest_df.select(
        "batch_id", position, "source_file", "started_at", "rows_extracted", "status"
    )
