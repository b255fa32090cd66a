"""Tests for streaming failure recovery and for late or duplicate input."""

from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    make_df,
    with_file_lineage,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    make_sale_id,
    make_staging_row,
)
from tillhouse import Warehouse
from tillhouse.plans.load import run_load
from tillhouse.plans.setup import prepare
from tillhouse.plans.transform import run_transform
from tillhouse.schema import FACT_SALES, RAW_REJECTS, SALES_CLEAN, SALES_RAW
from tillhouse.sources import scratch
from tillhouse.streaming import loads, monitors
from tillhouse.streaming.inbox import (
    backfill,
    run_available_now,
    read_inbox,
    assign_chunks_by_source_file,
)


@pytest.fixture
def deliver(spark, tmp_path, warehouse, monkeypatch):
    """Write rows to an inbox and run a stream twice. The first run fails between the write and the checkpoint commit."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    original_each_batch = loads.each_batch

    def failing_each_batch(target, name, df, write_batch):
        def write_then_fail(batch_df):
            write_batch(batch_df)
            raise OSError("power cut")

        return original_each_batch(target, name, df, write_then_fail)

    def run(build_stream, table, rows) -> Warehouse:
        pq.write_table(
            make_arrow_table(table, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(loads, "each_batch", failing_each_batch)
            patch.setattr(monitors, "each_batch", failing_each_batch)
            run_available_now(
                build_stream(
                    Warehouse(spark, warehouse.location),
                    read_inbox(spark, str(inbox), table),
                )
            )
        run_available_now(
            build_stream(
                Warehouse(spark, warehouse.location),
                read_inbox(spark, str(inbox), table),
            )
        )
        return Warehouse(spark, warehouse.location)

    return run


def test_landing_deduplicates_by_content(deliver):
    deliver(
        loads.landing_stream,
        SALES_RAW,
        with_file_lineage("a.csv", make_record(1, promotion_id=""), make_record(1)),
    )
    target = deliver(
        loads.landing_stream,
        SALES_RAW,
        with_file_lineage("b.csv", make_record(1), make_record(2)),
    )
    actual = collect_sorted_rows(
        target.read(SALES_RAW), "source_file", "transaction_id", "promotion_id"
    )
    assert actual == [
        ("a.csv", make_sale_id(1), None),
        ("b.csv", make_sale_id(2), None),
    ]


def test_stale_duplicates_and_late_files_do_not_overwrite_corrections(deliver):
    correction = with_file_lineage(
        "c.csv", make_record(1, quantity="5", store_name="HS")
    )
    initial_rows = (
        with_file_lineage("a.csv", make_record(1), make_record(2, product_id="?"))
        + correction
    )
    deliver(loads.staging_stream, SALES_RAW, initial_rows)
    stale_rows = with_file_lineage("d.csv", make_record(1))
    late_rows = with_file_lineage("b.csv", make_record(1, quantity="4"))
    target = deliver(loads.staging_stream, SALES_RAW, stale_rows + late_rows)
    assert collect_sorted_rows(
        target.read(SALES_CLEAN), "source_file", "quantity", "store_name"
    ) == [("c.csv", 5, "HS")]

    run_transform(target)
    assert collect_sorted_rows(
        target.read(SALES_CLEAN), "source_file", "quantity", "store_name"
    ) == [("c.csv", 5, "Harbour Store")]
    assert collect_sorted_rows(target.read(RAW_REJECTS), "transaction_id") == [
        (make_sale_id(2),)
    ]


def test_micro_batches_clean_up_scratch_files(tmp_path, monkeypatch, deliver):
    # Other applications may be using the session's checkpoint directory concurrently.
    checkpoint_dir = tmp_path / "checkpoints"
    monkeypatch.setattr(
        scratch, "_checkpoint_folder", lambda spark: str(checkpoint_dir)
    )
    assert (
        deliver(
            loads.staging_stream, SALES_RAW, with_file_lineage("a.csv", make_record(1))
        )
        .read(SALES_CLEAN)
        .count()
        == 1
    )
    assert checkpoint_dir.is_dir() and list(checkpoint_dir.iterdir()) == []


def test_late_arriving_dimension_members_are_resolved_on_next_load(
    spark, warehouse, deliver
):
    prepare(warehouse)
    target = deliver(loads.fact_stream, SALES_CLEAN, [make_staging_row(1)])
    assert collect_sorted_rows(
        target.read(FACT_SALES), "sale_key", "store_key", "awaits_member"
    ) == [(1, -1, True)]
    target.append(SALES_CLEAN, make_df(spark, SALES_CLEAN, [make_staging_row(1)]))
    run_load(target)
    assert collect_sorted_rows(
        target.read(FACT_SALES), "sale_key", "store_key", "awaits_member"
    ) == [(1, 1, False)]


def test_future_dated_sale_does_not_finalize_earlier_days(deliver):
    sale_date = date(2025, 3, 3)
    future_date = date(2031, 1, 1)
    event_dates = (sale_date, future_date, sale_date)
    sales = [
        make_staging_row(n, transaction_date=event_date, total_amount=Decimal(5))
        for n, event_date in enumerate(event_dates)
    ]
    deliver(monitors.daily_revenue_stream, SALES_CLEAN, sales[:2])
    target = deliver(monitors.daily_revenue_stream, SALES_CLEAN, sales[2:])
    assert collect_sorted_rows(
        target.read(monitors.DAILY_REVENUE), "transaction_date", "net_revenue"
    ) == [(sale_date, 10), (future_date, 5)]


def test_backfill_processes_whole_files_in_order(spark, warehouse):
    file_names = [f"{number}.csv" for number in range(6)]
    raw_df = make_raw_df(
        spark,
        *(
            with_file_lineage(name, make_record(1), make_record(2))
            for name in file_names
        ),
    ).repartition(5)
    batches = []

    def capture_batches(stream_df):
        source_files_df = stream_df.select("source_file")
        return loads.each_batch(
            warehouse,
            "watch",
            source_files_df,
            lambda batch_df: batches.append(collect_sorted_rows(batch_df)),
        )

    backfill(raw_df, SALES_RAW, assign_chunks_by_source_file(raw_df), capture_batches)
    assert [len(batch) for batch in batches] == [4, 4, 4]
    assert [name for batch in batches for [name] in batch] == sorted(file_names * 2)


def test_monitor_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, warehouse, configure
):
    configure("spark.sql.shuffle.partitions", 2000)
    monitor = partial(monitors.daily_revenue_stream, warehouse)
    backfill(
        make_df(spark, SALES_CLEAN, [make_staging_row(1)]),
        SALES_CLEAN,
        F.lit(0),
        monitor,
        state_partitions=2,
    )
    state_dir = Path(
        warehouse.location.removeprefix("file:"), "checkpoints/daily_revenue/state/0"
    )
    assert sorted(partition_dir.name for partition_dir in state_dir.glob("[0-9]*")) == [
        "0",
        "1",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
