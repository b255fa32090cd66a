"""Resolve one canonical name per store, supplier and product by majority vote.

Source ids are reliable but names are not. Voting avoids a manually maintained mapping table, and vote counts
are additive, so an incremental load only has to count its own records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleansing.fields import FIELD_PARSERS, typed_columns
from tillhouse.functions.numbers import parse_integer
from tillhouse.operators.keys import with_bloom_flag
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import explode_measures
from tillhouse.schema import LINEAGE_FIELDS, Table
from tillhouse.sources.scratch import materialize

# Attributes resolved by majority vote, keyed by entity id column.
ATTRIBUTES_BY_ENTITY = {
    "store_id": ("store_name", "store_type"),
    "supplier_id": ("supplier_name",),
    "product_id": ("product_name",),
}

_VOTE_COLUMNS = {
    "attribute": "string",
    "entity_id": "bigint",
    "value": "string",
    "votes": "bigint",
    "source_file": "string",
    "source_line_no": "bigint",
}
# One table per entity, so the small store table can still be broadcast when the product table is too large.
VOTE_TABLES = {
    entity: Table(f"{entity.removesuffix('_id')}_votes", "staging", _VOTE_COLUMNS)
    for entity in ATTRIBUTES_BY_ENTITY
}


def count_votes(
    raw_df: DataFrame, entities: Sequence[str] = tuple(ATTRIBUTES_BY_ENTITY)
) -> DataFrame:
    """Count already deduplicated records per attribute, id and cleaned value, keeping the first occurrence's lineage."""
    entity_by_attribute = {
        attribute: entity
        for entity in entities
        for attribute in ATTRIBUTES_BY_ENTITY[entity]
    }
    vote_fields = {
        name: {"id_text": F.col(key), "text": F.col(FIELD_PARSERS[name].field)}
        for name, key in entity_by_attribute.items()
    }
    # Pre-aggregate the raw values so each is cleaned once per file instead of once per record.
    raw_counts_df = (
        raw_df.select(*LINEAGE_FIELDS, explode_measures("attribute", vote_fields))
        .groupBy("attribute", "id_text", "text", "source_file")
        .agg(
            F.count("*").alias("votes"), F.min("source_line_no").alias("source_line_no")
        )
    )
    cleaned_value = F.coalesce(
        *(
            F.when(F.col("attribute") == name, FIELD_PARSERS[name].read(F.col("text")))
            for name in entity_by_attribute
        )
    )
    return merge_vote_counts(
        raw_counts_df.withColumns(
            {"entity_id": parse_integer(F.col("id_text")), "value": cleaned_value}
        )
    )


def merge_vote_counts(votes_df: DataFrame) -> DataFrame:
    """Sum vote counts per attribute, id and value, ignoring votes with a null id or value."""
    # A plain filter on the id and value would be pushed down to the scan, along with the cleaning expressions.
    valid_votes = F.when(
        F.col("entity_id").isNotNull() & F.col("value").isNotNull(), F.col("votes")
    )
    return (
        votes_df.groupBy("attribute", "entity_id", "value")
        .agg(
            F.sum(valid_votes).alias("votes"),
            F.min(F.struct(*LINEAGE_FIELDS)).alias("first"),
        )
        .filter(F.col("votes") > 0)
        .select("attribute", "entity_id", "value", "votes", "first.*")
    )


def _vote_rank_key() -> Column:
    """Build an ascending sort key: most votes, then longest value (full name over abbreviation), then first seen."""
    return F.struct(-F.col("votes"), -F.length("value"), *LINEAGE_FIELDS, "value")


def summarize_votes(votes_df: DataFrame) -> DataFrame:
    """Return the canonical value for each attribute and id, with vote and variant counts."""
    return votes_df.groupBy("attribute", "entity_id").agg(
        F.min(_vote_rank_key())["value"].alias("canonical_value"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
        F.count("*").alias("variants"),
    )


def get_canonical_values(votes_df: DataFrame, entity: str) -> DataFrame:
    """Return one row per id, with each attribute's canonical value as `voted_<attribute>`."""
    canonical_columns = (
        F.min(F.when(F.col("attribute") == name, _vote_rank_key()))["value"].alias(
            f"voted_{name}"
        )
        for name in ATTRIBUTES_BY_ENTITY[entity]
    )
    return votes_df.groupBy(F.col("entity_id").alias(entity)).agg(*canonical_columns)


def with_canonical_names(
    sales_df: DataFrame, canonical_by_entity: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each sale's names with their canonical values where available, and add a `renamed` flag."""
    attributes = [
        name for entity in canonical_by_entity for name in ATTRIBUTES_BY_ENTITY[entity]
    ]
    canonical_columns = {name: F.coalesce(f"voted_{name}", name) for name in attributes}
    is_renamed = F.array(*attributes) != F.array(*canonical_columns.values())
    joined_df = lookup_join(
        sales_df, canonical_by_entity, spread_by=F.struct(*LINEAGE_FIELDS)
    )
    return joined_df.withColumns({**canonical_columns, "renamed": is_renamed}).select(
        *sales_df.columns, "renamed"
    )


def with_alias_mismatch_flag(
    raw_df: DataFrame, flag_name: str, entity: str, canonical_df: DataFrame
) -> DataFrame:
    """Add the column `flag_name`, which is false only if `canonical_df` would leave the record's names unchanged.

    Only the distinct name variants are joined to the canonical values, so the records are not shuffled.
    """
    attributes = ATTRIBUTES_BY_ENTITY[entity]
    source_fields = [FIELD_PARSERS[name].field for name in (entity, *attributes)]
    digest = F.xxhash64(*source_fields)
    variants_df = (
        raw_df.select(*source_fields)
        .distinct()
        .select(digest.alias("digest"), *typed_columns(entity, *attributes))
    )
    joined_df = lookup_join(
        materialize(variants_df),
        {entity: canonical_df},
        spread_by="digest",
        how="inner",
    )
    mismatched_df = joined_df.filter(
        F.array(*attributes)
        != F.array(*(F.coalesce(f"voted_{name}", name) for name in attributes))
    )
    return with_bloom_flag(
        raw_df, flag_name, digest, materialize(mismatched_df.select("digest"))
    )
