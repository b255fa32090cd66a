"""The replay job: reprocess quarantined records after the validation rules have changed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.quarantine import (
    DUPLICATE_KEY,
    RECOVERED,
    record_key,
    revalidate,
)
from tillhouse.functions.identity import content_hash
from tillhouse.operators.lookup import lookup_join
from tillhouse.schema import RAW_RECOVERED, RAW_REJECTS, SALES_RAW
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import land
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# Placeholder source file for records without lineage. It sorts before real names, so it never overrides a correction.
UNKNOWN_ORIGIN = "(quarantine)"


def run_replay(warehouse: Warehouse) -> DataFrame:
    """Queue the records that now pass validation for the next transform, and return every record's outcome.

    Most are already in the raw layer, so they are queued explicitly in the transaction that removes them from quarantine.
    Rejects for a duplicate id within a file always stay quarantined, because a payload alone cannot rule out a duplicate.
    """
    rejects = warehouse.read(RAW_REJECTS)
    outcomes = materialize(revalidate(rejects))
    recovered = outcomes.filter(F.col("outcome") == RECOVERED)
    records = recovered.select(
        F.coalesce("source_file", F.lit(UNKNOWN_ORIGIN)).alias("source_file"),
        F.coalesce("source_line_no", "reject_id").alias("source_line_no"),
        "delivered.*",
    )
    rejects_with_outcome = lookup_join(
        rejects.withColumn("record", record_key()),
        {"record": recovered.select("record", "outcome")},
        spread_by="reject_id",
    )
    remaining_rejects = rejects_with_outcome.filter(
        F.col("outcome").isNull() | (F.col("reason_code") == DUPLICATE_KEY)
    )
    with warehouse.transaction() as txn:
        txn.create(SALES_RAW, RAW_RECOVERED)
        run_concurrently(
            warehouse.spark,
            partial(land, txn, records),
            partial(
                txn.append,
                RAW_RECOVERED,
                records.select(content_hash().alias("row_hash")),
            ),
            partial(txn.replace, RAW_REJECTS, remaining_rejects),
        )
    return outcomes.select(
        "reject_id",
        "entries",
        "transaction_id",
        "transaction_date",
        "product_id",
        "outcome",
    )
