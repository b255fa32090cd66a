"""Entry points that apply individual cleansing steps to the raw layer. Each takes a session and a location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing import aliases, amounts
from tillhouse.cleansing.fields import typed, typed_columns
from tillhouse.cleansing.staging import cleanse
from tillhouse.functions.privacy import pseudonym
from tillhouse.schema import LINEAGE_FIELDS
from tillhouse.settings import DEFAULTS, Settings
from tillhouse.sources.raw import (
    deduplicate_records,
    read_raw_records,
    repartition_by_lineage,
)


def _typed_records(spark: SparkSession, location: str, *names: str) -> DataFrame:
    return read_raw_records(spark, location).select(
        *LINEAGE_FIELDS, *typed_columns(*names)
    )


def clean_text_fields(spark: SparkSession, location: str) -> DataFrame:
    """Normalize each record's free text: whitespace, null tokens, copy prefixes, department and postal code."""
    sale_columns = ("transaction_id", "invoice_number")
    store_columns = ("store_name", "store_location", "district_name", "postal_code")
    product_columns = (
        "product_name",
        "category",
        "subcategory",
        "brand",
        "department",
        "supplier_name",
    )
    other_columns = ("sales_staff_name", "promotion_name")
    return _typed_records(
        spark,
        location,
        *sale_columns,
        *store_columns,
        "customer_name",
        *product_columns,
        *other_columns,
    )


def standardize_labels(spark: SparkSession, location: str) -> DataFrame:
    """Map each record's status, store type, payment method and loyalty tier to canonical labels."""
    return _typed_records(
        spark,
        location,
        "transaction_status",
        "store_type",
        "payment_method",
        "loyalty_status",
    )


def parse_dates_times(spark: SparkSession, location: str) -> DataFrame:
    """Parse each record's date and time from the point-of-sale source formats."""
    return _typed_records(spark, location, "transaction_date", "transaction_time")


def parse_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Parse each record's ids, amounts and discount flag from German or English notation."""
    id_columns = ("store_id", "district_id", "customer_id", "product_id", "supplier_id")
    return _typed_records(
        spark,
        location,
        *id_columns,
        "store_size_sqm",
        *amounts.PARSED_AMOUNTS,
        "discount_applied",
    )


def resolve_aliases(spark: SparkSession, location: str) -> DataFrame:
    """Resolve canonical store, supplier and product names, and store types, by majority vote."""
    return aliases.summarize_votes(
        aliases.count_votes(deduplicate_records(read_raw_records(spark, location)))
    )


def repair_amounts(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute each record's missing amounts, revert out-of-range discounts, and recompute total and tax."""
    repaired_df = amounts.impute_and_recompute(
        _typed_records(spark, location, *amounts.PARSED_AMOUNTS), settings.tax_rate
    )
    amount_columns = (
        "quantity",
        "unit_price",
        "discount_rate",
        "total_amount_raw",
        "total_amount",
        "tax_amount",
    )
    return amounts.cast_to_staging_types(repaired_df).select(
        *LINEAGE_FIELDS, *amount_columns, "repaired", "discount_out_of_range"
    )


def quality_flags(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the quality bitmask of each record that has a transaction id, a date and a product."""
    sales_df = cleanse(
        repartition_by_lineage(read_raw_records(spark, location)), settings
    )
    valid_df = sales_df.dropna(
        subset=["transaction_id", "transaction_date", "product_id"]
    )
    return valid_df.select(*LINEAGE_FIELDS, "transaction_id", "dq_flags")


def protect_customer_data(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace each record's customer name with a salted pseudonym and its email address with the domain."""
    return read_raw_records(spark, location).select(
        *LINEAGE_FIELDS,
        pseudonym(F.col("customer_name"), settings.pseudonym_salt).alias(
            "customer_pseudonym"
        ),
        typed("email_domain").alias("email_domain"),
        (~typed("email_is_broken")).alias("email_parseable"),
    )
