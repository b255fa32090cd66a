"""The cleansing pipeline: parse, repair, flag, cast to staging types, and deduplicate to each sale's current version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing import amounts
from tillhouse.cleansing.fields import FIELD_PARSERS, typed, typed_columns
from tillhouse.cleansing.flags import quality_mask
from tillhouse.cleansing.quarantine import defect
from tillhouse.functions.privacy import pseudonym
from tillhouse.operators.keys import with_bloom_flag, find_duplicate_digests
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.reshape import filter_without_pushdown
from tillhouse.schema import LINEAGE_FIELDS, SALES_CLEAN
from tillhouse.settings import DEFAULTS, Settings


def cleanse(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert every record, valid or not, to the staging schema. Requires no shuffle."""
    sales_df = amounts.impute_and_recompute(
        raw_df.select(*LINEAGE_FIELDS, *typed_columns(*FIELD_PARSERS)),
        settings.tax_rate,
    )
    sales_df = amounts.cast_to_staging_types(
        sales_df.withColumn("dq_flags", quality_mask(settings))
    )
    if settings.pseudonymize_customers:
        sales_df = sales_df.withColumn(
            "customer_name", pseudonym(F.col("customer_name"), settings.pseudonym_salt)
        )
    return sales_df.selectExpr(*SALES_CLEAN.columns_except("batch_id"))


def filter_loadable(sales_df: DataFrame) -> DataFrame:
    """Return the sales that are valid for staging. Equivalent to `select_current_versions` for unique transaction ids."""
    return filter_without_pushdown(sales_df, defect().isNull())


def find_duplicate_ids(
    raw_df: DataFrame, staged_df: DataFrame | None = None
) -> DataFrame:
    """Return the digests of transaction ids that occur more than once across `raw_df` and `staged_df`."""
    digests_df = raw_df.select(F.xxhash64(typed("transaction_id")))
    if staged_df is not None:
        digests_df = digests_df.union(staged_df.select(F.xxhash64("transaction_id")))
    return find_duplicate_digests(digests_df).select("digest")


def with_duplicate_flag(
    raw_df: DataFrame, duplicate_digests_df: DataFrame
) -> DataFrame:
    """Add a `contested` column that flags records whose transaction id digest may be in `duplicate_digests_df`.

    Uses a Bloom filter, so false positives are possible but false negatives are not.
    """
    return with_bloom_flag(
        raw_df, "contested", F.xxhash64(typed("transaction_id")), duplicate_digests_df
    )


def select_current_versions(
    sales_df: DataFrame, duplicate_digests_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by transaction id, keeping the current version among the records that are valid for staging.

    Later files supersede earlier ones; within a file, the first record is kept. If `duplicate_digests_df` (from
    `find_duplicate_ids`) is given, only the possible duplicates are shuffled.
    """
    if duplicate_digests_df is not None:
        flagged_df = with_bloom_flag(
            sales_df, "_contested", F.xxhash64("transaction_id"), duplicate_digests_df
        )
        unique_df = filter_without_pushdown(
            flagged_df, ~F.col("_contested") & defect().isNull()
        )
        return unique_df.unionByName(
            select_current_versions(
                filter_without_pushdown(flagged_df, F.col("_contested"))
            )
        ).drop("_contested")
    # Invalid records rank last and are dropped afterwards. Filtering first would parse the key fields twice.
    order_by = ["is_defective", F.desc("source_file"), "source_line_no"]
    deduplicated_df = first_per_key(
        sales_df.withColumn("is_defective", defect().isNotNull()),
        ["transaction_id"],
        order_by,
    )
    return deduplicated_df.filter("NOT is_defective").drop("is_defective")
