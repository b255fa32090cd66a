"""The raw layer: unmodified source records, keyed by content hash to make ingestion idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.identity import (
    content_digest,
    content_hash,
    transaction_id_digest,
)
from tillhouse.operators.keys import (
    filter_new_rows,
    prefilter_by_keys,
    find_duplicate_digests,
    split_by_digest,
)
from tillhouse.operators.packing import pack_text_columns, unpack_text_columns
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.sizing import fits_broadcast, spread
from tillhouse.schema import DELIVERED_FIELDS, LINEAGE_FIELDS, SALES_RAW
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse, WriteResult

_CARRIED_FIELDS = tuple(name for name in DELIVERED_FIELDS if name != "transaction_id")


def read_raw_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw layer at a location, including duplicates."""
    return Warehouse(spark, location).read(SALES_RAW)


def repartition_by_lineage(records: DataFrame) -> DataFrame:
    return spread(records, *LINEAGE_FIELDS)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by content, keeping the first occurrence and adding its `row_hash`.

    For large inputs, only potential duplicates are shuffled.
    """
    if fits_broadcast(records):
        return _keep_first_per_hash(_with_row_hash(records))
    digest = content_digest()
    unique_df, duplicates_df = split_by_digest(
        records, digest, find_duplicate_digests(records.select(digest)).select("digest")
    )
    return _with_row_hash(unique_df).unionByName(
        _keep_first_per_hash(_with_row_hash(duplicates_df))
    )


def _with_row_hash(records: DataFrame) -> DataFrame:
    return records.withColumn("row_hash", content_hash())


def _keep_first_per_hash(hashed_df: DataFrame) -> DataFrame:
    return first_per_key(hashed_df, ["row_hash"], LINEAGE_FIELDS)


def count_occurrences_by_hash(records: DataFrame) -> DataFrame:
    """Return the first occurrence, occurrence count and file count for each content hash."""
    per_file_df = records.groupBy(content_hash().alias("row_hash"), "source_file").agg(
        F.min(F.struct(*LINEAGE_FIELDS, "transaction_id")).alias("first"),
        F.count("*").alias("copies"),
    )
    per_hash_df = per_file_df.groupBy("row_hash").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("files"),
    )
    return per_hash_df.select("row_hash", "first.*", "copies", "files")


@scratch_scope()
def land(warehouse: Warehouse, records: DataFrame) -> WriteResult:
    """Deduplicate records by content and append those that are not already in the raw layer."""
    if "ingested_at" not in records.columns:
        records = records.withColumn("ingested_at", F.current_timestamp())
    # Materialize, or every filter that Spark infers on the hash would re-parse each record once per field.
    hashed_df = materialize(
        pack_text_columns(_with_row_hash(records), _CARRIED_FIELDS).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    stored = _stored_hashes(warehouse, hashed_df)
    new_df = (
        filter_new_rows(_keep_first_per_hash(hashed_df), stored, ["row_hash"])
        if fits_broadcast(hashed_df)
        else _filter_new_records(hashed_df, stored)
    )
    return warehouse.append(SALES_RAW, unpack_text_columns(new_df, _CARRIED_FIELDS))


def _filter_new_records(hashed_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first record for each hash that is not in `stored`. Requires a unique `_row` ID.

    Deduplication uses only the hash and lineage, so the data columns of a redelivered file are not shuffled.
    """
    hashes_df = hashed_df.select("row_hash")
    digest = F.xxhash64("row_hash")
    existing_df = materialize(prefilter_by_keys(stored, hashes_df))
    unique_df, duplicates_df = split_by_digest(
        hashed_df,
        digest,
        find_duplicate_digests(hashes_df.union(existing_df).select(digest)).select(
            "digest"
        ),
    )
    deduped_df = _keep_first_per_hash(
        duplicates_df.select("row_hash", *LINEAGE_FIELDS, "_row")
    )
    new_row_ids_df = materialize(
        deduped_df.join(
            existing_df.distinct().hint("merge"), "row_hash", "left_anti"
        ).select("_row")
    )
    _, candidates_df = split_by_digest(
        hashed_df, F.xxhash64("_row"), new_row_ids_df.select(F.xxhash64("_row"))
    )
    return unique_df.unionByName(
        candidates_df.join(new_row_ids_df.hint("merge"), "_row")
    )


def key_by_content(warehouse: Warehouse) -> None:
    """Backfill `row_hash` and deduplicate an imported raw layer. Does nothing if every row already has a hash."""
    raw_df = warehouse.read(SALES_RAW)
    if not raw_df.filter(F.col("row_hash").isNull()).isEmpty():
        warehouse.replace(SALES_RAW, deduplicate_records(raw_df))


def _stored_hashes(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Return hashes of stored records, including at least all those that match an incoming record."""
    # Use two filtered scans instead of a coalesce to avoid reading the 38 fields where the hash is already stored.
    raw_df = warehouse.read(SALES_RAW)
    is_hashed = F.col("row_hash").isNotNull()
    hashes_df = raw_df.filter(is_hashed).select("row_hash")
    unhashed_df = raw_df.filter(~is_hashed)
    if fits_broadcast(raw_df):
        return hashes_df.union(unhashed_df.select(content_hash()))
    if unhashed_df.isEmpty():
        return hashes_df
    _, candidates_df = split_by_digest(
        unhashed_df,
        transaction_id_digest(),
        incoming_df.select(transaction_id_digest()),
    )
    return hashes_df.union(
        materialize(candidates_df.select(content_hash().alias("row_hash")))
    )
