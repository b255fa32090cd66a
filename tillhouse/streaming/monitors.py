"""Streaming aggregations that maintain running totals in warehouse tables.

There is no watermark, so late sales are always counted and clock skew on a till cannot finalize a day early. State
still stays small, with one entry per day, or per day and store. Only the totals that changed are upserted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.cleansing.fields import typed_columns
from tillhouse.functions.measures import sum_amount_where
from tillhouse.functions.rules import RETURNED, has_status, is_net_revenue
from tillhouse.functions.temporal import to_utc_date
from tillhouse.schema import MONEY_TOTAL, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.loads import each_batch

# Sufficient for state that grows with the number of days rather than with sales volume. Pass it to `read_inbox`.
STATE_PARTITIONS = 8

DAILY_REVENUE = Table(
    "daily_revenue",
    "mart",
    {
        "transaction_date": "date",
        **dict.fromkeys(("store_id", "lines", "returned_lines", "net_lines"), "bigint"),
        "net_revenue": MONEY_TOTAL,
    },
)
DELIVERY_QUALITY = Table(
    "delivery_quality",
    "meta",
    {
        "ingestion_date": "date",
        **dict.fromkeys(("records", "bad_dates", "missing_keys", "walk_ins"), "bigint"),
        **dict.fromkeys(("late_records", "future_records"), "bigint"),
    },
)


def daily_revenue_stream(warehouse: Warehouse, staged: DataFrame) -> DataStreamWriter:
    """Aggregate incoming staged sales into daily line counts, returns and net revenue per store."""
    group_cols = ("transaction_date", "store_id")
    totals_df = staged.groupBy(*group_cols).agg(
        F.count("*").alias("lines"),
        F.count_if(has_status(RETURNED)).alias("returned_lines"),
        F.count_if(is_net_revenue()).alias("net_lines"),
        sum_amount_where(is_net_revenue()).alias("net_revenue"),
    )
    return _build_upsert_writer(warehouse, DAILY_REVENUE, totals_df, group_cols)


def delivery_quality_stream(
    warehouse: Warehouse, records: DataFrame, late_after_days: int
) -> DataStreamWriter:
    """Count records, invalid dates, missing keys, walk-ins, and late and future-dated sales per UTC ingestion date."""
    required_keys = ("transaction_id", "product_id", "store_id")
    typed_df = records.select(
        to_utc_date(F.col("ingested_at")).alias("ingestion_date"),
        *typed_columns("transaction_date", "customer_id", *required_keys)
    )
    lag_days = F.datediff("ingestion_date", "transaction_date")
    totals_df = typed_df.groupBy("ingestion_date").agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("transaction_date")).alias("bad_dates"),
        F.count_if(F.greatest(*map(F.isnull, required_keys))).alias("missing_keys"),
        F.count_if(F.isnull("customer_id")).alias("walk_ins"),
        F.count_if(lag_days > late_after_days).alias("late_records"),
        F.count_if(lag_days < 0).alias("future_records"),
    )
    return _build_upsert_writer(
        warehouse, DELIVERY_QUALITY, totals_df, ["ingestion_date"]
    )


def _build_upsert_writer(
    warehouse: Warehouse, table: Table, totals_df: DataFrame, key: Sequence[str]
) -> DataStreamWriter:
    warehouse.create(table)
    writer = each_batch(
        warehouse,
        table.name,
        totals_df,
        lambda updates_df: warehouse.upsert(table, updates_df, key),
    )
    return writer.outputMode("update")
