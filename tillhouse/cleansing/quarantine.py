"""Quarantine records that cannot be loaded into staging, and revalidate them for reprocessing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillhouse.cleansing.fields import typed, typed_columns
from tillhouse.operators.keys import with_bloom_flag, find_duplicate_digests
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import filter_without_pushdown
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.schema import DELIVERED_FIELDS, LINEAGE_FIELDS
from tillhouse.sources.scratch import materialize

# Reason codes in order of precedence, each mapped to the typed columns that trigger it when null.
DEFECTS = {
    "UNPARSEABLE_DATE": ("transaction_date",),
    "MISSING_MANDATORY_KEY": ("transaction_id", "product_id"),
    "MISSING_REQUIRED_ATTRIBUTE": ("transaction_status", "store_id"),
}
DUPLICATE_KEY = "DUPLICATE_KEY"
UNREADABLE_PAYLOAD = "UNREADABLE_PAYLOAD"
RECOVERED = "RECOVERED"

REQUIRED_COLUMNS = tuple(name for names in DEFECTS.values() for name in names)


def defect() -> Column:
    """Return a typed record's rejection reason code, or null if it is valid. Anomalous amounts never cause rejection."""
    return F.coalesce(
        *(
            F.when(F.col(name).isNull(), code)
            for code, names in DEFECTS.items()
            for name in names
        )
    )


def rejects(raw_df: DataFrame) -> DataFrame:
    """Return the records that fail validation or repeat a transaction id within their file.

    Expects deduplicated, hashed input. The same id in a later file is a correction and is not rejected.
    `payload` holds all source values as JSON.
    """
    line_no = F.col("source_line_no")
    first_line_no = F.col("first_line_no")
    if not fits_broadcast(raw_df):
        raw_df = _find_reject_candidates(raw_df)
    parsed_df = raw_df.select(
        *LINEAGE_FIELDS,
        "row_hash",
        F.struct(*DELIVERED_FIELDS).alias("delivered"),
        *typed_columns(*REQUIRED_COLUMNS),
    ).withColumn(
        "sale",
        F.when(defect().isNull(), F.concat_ws("\n", "source_file", "transaction_id")),
    )
    duplicate_keys_df = materialize(
        parsed_df.groupBy("sale")
        .agg(F.min(line_no).alias("first_line_no"), F.count("sale").alias("records"))
        .filter(F.col("records") > 1)
        .drop("records")
    )
    null_column_names = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    )
    reason_detail = F.when(
        first_line_no.isNull(),
        F.format_string("line %d: %s not usable", line_no, null_column_names),
    ).otherwise(
        F.format_string(
            "line %d: transaction_id already used in line %d", line_no, first_line_no
        )
    )
    return (
        lookup_join(parsed_df, {"sale": duplicate_keys_df}, spread_by="row_hash")
        .withColumn(
            "reason_code",
            F.coalesce(defect(), F.when(line_no > first_line_no, DUPLICATE_KEY)),
        )
        .filter(F.col("reason_code").isNotNull())
        .select(
            *LINEAGE_FIELDS,
            "row_hash",
            "transaction_id",
            "reason_code",
            reason_detail.alias("reason_detail"),
            F.to_json("delivered", {"ignoreNullFields": "false"}).alias("payload"),
        )
    )


def _find_reject_candidates(raw_df: DataFrame) -> DataFrame:
    """Find records that fail validation or may have a duplicate id within their file, without shuffling full rows."""
    digest = F.xxhash64("source_file", typed("transaction_id"))
    flagged_df = with_bloom_flag(
        raw_df,
        "shares_id",
        digest,
        find_duplicate_digests(raw_df.select(digest)).select("digest"),
    ).select(
        F.struct(*raw_df.columns).alias("record"),
        "shares_id",
        *typed_columns(*REQUIRED_COLUMNS),
    )
    return materialize(
        filter_without_pushdown(
            flagged_df, F.col("shares_id") | defect().isNotNull()
        ).select("record.*")
    )


def record_key() -> Column:
    """Return the key that groups a record's quarantine entries: the row hash, or `reject_id` if the hash is null."""
    return F.coalesce(
        F.concat(F.lit("hash "), "row_hash"), F.col("reject_id").cast("string")
    )


def revalidate(quarantine_df: DataFrame) -> DataFrame:
    """Validate each quarantined record's latest payload against the current rules.

    Returns `record`, `reject_id`, `entries`, the lineage columns, the `delivered` struct, the typed keys and `outcome`.
    """
    latest_entry = F.max_by(
        F.struct("reject_id", *LINEAGE_FIELDS, "payload"), "reject_id"
    )
    by_record = quarantine_df.groupBy(record_key().alias("record"))
    latest_df = by_record.agg(
        latest_entry.alias("latest"), F.count("*").alias("entries")
    )
    payload = F.col("latest.payload")
    # Parse as a single-element array, since the parser would otherwise ignore trailing content after the object.
    payload_schema = ArrayType(
        StructType([StructField(name, StringType()) for name in DELIVERED_FIELDS])
    )
    parsed_payload = F.from_json(
        F.concat(F.lit("["), payload, F.lit("]")),
        payload_schema,
        {"allowSingleQuotes": "false"},
    )
    passthrough_columns = (
        "record",
        "reject_id",
        "entries",
        *LINEAGE_FIELDS,
        "delivered",
    )
    outcome = F.coalesce(
        F.when(F.col("delivered").isNull(), UNREADABLE_PAYLOAD),
        defect(),
        F.lit(RECOVERED),
    )
    return (
        latest_df.withColumn("objects", parsed_payload)
        .select(
            "record",
            "entries",
            "latest.*",
            F.when(F.size("objects") == 1, F.get("objects", 0)).alias("delivered"),
        )
        .select(*passthrough_columns, "delivered.*")
        .select(*passthrough_columns, *typed_columns(*REQUIRED_COLUMNS))
        .withColumn("outcome", outcome)
    )
