"""Identity resolution: group customer ids linked by shared email addresses (duplicate accounts or households)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleansing.fields import typed
from tillhouse.functions.text import full_match, collapse_whitespace
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.raw import read_raw_records
from tillhouse.sources.scratch import materialize


def build_identity_groups(records_df: DataFrame) -> DataFrame:
    """Return each customer id with its group's minimum id and size. No raw email address is stored or returned.

    Ids that share an address are linked to the minimum id, so an address with n ids produces only n edges.
    """
    email = F.lower(collapse_whitespace(F.col("customer_email")))
    email_hash = F.when(full_match(email, "[^@]++@[^@]++"), F.sha2(email, 256))
    raw_emails_df = records_df.select("customer_id", "customer_email").distinct()
    hashed_emails_df = materialize(
        raw_emails_df.select(
            typed("customer_id").alias("customer_id"), email_hash.alias("address")
        ).distinct()
    )
    hashed_emails_df = hashed_emails_df.dropna(subset="customer_id")

    valid_emails_df = hashed_emails_df.dropna()
    min_ids_df = valid_emails_df.groupBy("address").agg(
        F.min("customer_id").alias("owner")
    )
    edges_df = lookup_join(
        valid_emails_df, {"address": min_ids_df}, spread_by="customer_id", how="inner"
    )
    roots_df = find_component_roots(edges_df.select("customer_id", "owner"))

    members_df = (
        hashed_emails_df.select("customer_id")
        .distinct()
        .join(roots_df, F.col("customer_id") == F.col("node"), "left")
    )
    members_df = members_df.select(
        "customer_id", F.coalesce("root", "customer_id").alias("group_id")
    )
    group_sizes_df = roots_df.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    result_df = lookup_join(
        members_df, {"group_id": group_sizes_df}, spread_by="customer_id"
    )
    return result_df.fillna({"group_size": 1}).select(
        "customer_id", "group_id", "group_size"
    )


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group the raw layer's customer ids by shared email addresses, including transitive links."""
    return build_identity_groups(read_raw_records(spark, location))
