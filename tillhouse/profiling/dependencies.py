"""Profile functional dependencies between ids and attributes to decide which attributes belong in a dimension."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_ratio
from tillhouse.functions.text import normalize_case
from tillhouse.operators.keys import (
    with_bloom_flag,
    find_duplicate_digests,
    split_by_digest,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import (
    fill_missing_labels,
    index_to_name,
    union_by_name,
)
from tillhouse.schema import DELIVERED_FIELDS
from tillhouse.sources.raw import repartition_by_lineage
from tillhouse.sources.scratch import materialize

Pair = tuple[str, str]

# The attributes that each id is expected to functionally determine.
EXPECTED_DEPENDENCIES = {
    "store_id": (
        "store_name",
        "store_location",
        "store_type",
        "store_size_sqm",
        "district_id",
    ),
    "district_id": ("district_name", "postal_code"),
    "product_id": (
        "product_name",
        "product_category",
        "product_subcategory",
        "product_brand",
        "product_department",
        "supplier_id",
        "base_price",
    ),
    "supplier_id": ("supplier_name",),
    "sales_staff_id": ("sales_staff_name",),
    "promotion_id": ("promotion_name",),
    "customer_id": ("customer_loyalty_status",),
}
EXPECTED_PAIRS = tuple(
    (key, name)
    for key, attributes in EXPECTED_DEPENDENCIES.items()
    for name in attributes
)
CANDIDATE_KEYS = ("invoice_number", *EXPECTED_DEPENDENCIES)

# Maximum number of records per key value to compare in memory.
RARE_KEY_RECORDS = 64
# Values in more than this fraction of records are common, so a field has fewer than 1 / COMMON_VALUE_FRACTION of them.
COMMON_VALUE_FRACTION = 0.0005
# Target number of records per task when aggregating rare keys and values, so each task's counts fit in memory.
RECORDS_PER_TASK = 20_000
# Safe as a delimiter because case-normalized values contain no uppercase letters.
_SEPARATOR = "X"


def pair_frequencies(records: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return `row_count` per `pair` index, `key_value` and `variant`, skipping null or empty keys and variants."""
    values = (
        F.struct(F.col(key).alias("key_value"), F.col(attribute).alias("variant"))
        for key, attribute in pairs
    )
    return _count_non_null_pairs(
        records.select(F.posexplode(F.array(*values)).alias("pair", "both")).select(
            "pair", "both.*"
        )
    )


def _count_non_null_pairs(pairs: DataFrame) -> DataFrame:
    non_empty = pairs.filter((F.col("key_value") != "") & (F.col("variant") != ""))
    return non_empty.groupBy("pair", "key_value", "variant").agg(
        F.count("*").alias("row_count")
    )


def _pair_names(pairs: Sequence[Pair]) -> list[Column]:
    keys, attributes = (index_to_name(names, "pair") for names in zip(*pairs))
    return [keys.alias("key_column"), attributes.alias("attribute")]


def filter_pair_frequencies(
    variants: DataFrame, all_pairs: Sequence[Pair], selected_pairs: Sequence[Pair]
) -> DataFrame:
    """Filter the `pair_frequencies` output for `all_pairs` to `selected_pairs` and reindex `pair` to match."""
    index_map = F.lit(
        [
            selected_pairs.index(pair) if pair in selected_pairs else -1
            for pair in all_pairs
        ]
    )
    return variants.withColumn("pair", index_map[F.col("pair")]).filter(
        F.col("pair") >= 0
    )


def check_dependencies(
    variants: DataFrame, pairs: Sequence[Pair] = EXPECTED_PAIRS
) -> DataFrame:
    """Count keys with multiple values in `pair_frequencies` output, and check if they differ beyond case and padding."""
    measures = F.count("*").alias("variants"), _has_aliases().alias("has_aliases")
    per_key = variants.groupBy("pair", "key_value").agg(*measures)
    per_pair = per_key.groupBy("pair").agg(
        F.max("variants").alias("max_variants"),
        F.count_if(F.col("variants") > 1).alias("keys_affected"),
        F.count_if("has_aliases").alias("alias_keys"),
    )
    conflict_type = F.when(F.col("alias_keys") == 0, "casing only").otherwise("alias")
    status = F.when(F.col("keys_affected") == 0, "clean").otherwise(conflict_type)
    return fill_missing_labels(per_pair, "pair", range(len(pairs))).select(
        *_pair_names(pairs),
        "max_variants",
        "keys_affected",
        "alias_keys",
        status.alias("status"),
    )


def find_alias_variants(
    variants: DataFrame, pairs: Sequence[Pair] = EXPECTED_PAIRS
) -> DataFrame:
    """Return all variants of each key whose values differ beyond case and padding.

    Expects materialized `pair_frequencies` output.
    """
    variants = variants.withColumn("subject", F.concat_ws(":", "pair", "key_value"))
    conflicting_keys = (
        variants.groupBy("subject")
        .agg(_has_aliases().alias("has_aliases"))
        .filter("has_aliases")
    )
    alias_variants = lookup_join(
        variants, {"subject": conflicting_keys}, spread_by="variant", how="inner"
    )
    return alias_variants.select(
        *_pair_names(pairs), "key_value", "variant", "row_count"
    )


def _has_aliases() -> Column:
    normalized = normalize_case(F.col("variant"))
    return F.min(normalized) != F.max(normalized)


def discover_functional_dependencies(
    records: DataFrame,
    keys: Sequence[str] = CANDIDATE_KEYS,
    fields: Sequence[str] = DELIVERED_FIELDS,
) -> DataFrame:
    """Measure the approximate functional dependency of every other field on each key, ignoring case and padding.

    `violating_rows` is the minimum number of records to remove for the dependency to hold: the g3 error of Kivinen and
    Mannila, "Approximate inference of functional dependencies from relations" (1995).
    """
    all_pairs = [(key, field) for key in keys for field in fields]
    tested_indices = [
        index for index, (key, field) in enumerate(all_pairs) if key != field
    ]
    values = (
        normalize_case(F.coalesce(name, F.lit(""))).alias(name) for name in fields
    )
    normalized = materialize(repartition_by_lineage(records).select(*values))
    total_rows = normalized.count()
    num_partitions = max(
        total_rows // RECORDS_PER_TASK,
        records.sparkSession.sparkContext.defaultParallelism,
    )
    digest_counts = find_duplicate_digests(
        _cells(normalized, fields).select(_digest(F.col("field_no"), "variant"))
    )
    frequent_digests = digest_counts.filter(F.col("count") > RARE_KEY_RECORDS).select(
        "digest"
    )
    common_digests = digest_counts.filter(
        F.col("count") > max(total_rows * COMMON_VALUE_FRACTION, RARE_KEY_RECORDS)
    ).select("digest")

    key_rows = normalized.select(
        "*", F.posexplode(F.array(*keys)).alias("key_no", "key_value")
    ).filter("key_value != ''")
    key_digest = _digest(
        F.lit([fields.index(key) for key in keys])[F.col("key_no")], "key_value"
    )
    infrequent_rows, _ = split_by_digest(key_rows, key_digest, frequent_digests)
    singleton_rows, rare_rows = split_by_digest(
        infrequent_rows, key_digest, digest_counts.select("digest")
    )
    cells = _cells(
        _with_frequent_keys(normalized, keys, frequent_digests), fields, "_keys"
    )
    per_key = union_by_name(
        [
            _singleton_key_agreement(singleton_rows, fields),
            _rare_key_agreement(rare_rows, fields, num_partitions),
            _frequent_key_agreement(cells, fields, common_digests, num_partitions),
        ]
    )
    per_pair = per_key.groupBy("pair").agg(
        F.sum("rows").alias("tested_rows"),
        F.count("*").alias("distinct_keys"),
        F.sum(F.col("rows") - F.col("agreeing")).alias("violating_rows"),
    )
    confidence = 1 - safe_ratio("violating_rows", "tested_rows")
    return fill_missing_labels(per_pair, "pair", tested_indices).select(
        *_pair_names(all_pairs),
        "tested_rows",
        "distinct_keys",
        "violating_rows",
        confidence.alias("confidence"),
    )


def _pair_index(fields: Sequence[str]) -> Column:
    return (F.col("key_no") * len(fields) + F.col("field_no")).alias("pair")


def _digest(field_no: Column, value_col: str) -> Column:
    return F.xxhash64(field_no, value_col)


def _cells(records: DataFrame, fields: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot `fields` into one (`field_no`, `variant`) row per non-empty value, keeping `id_cols`."""
    return records.select(
        *id_cols, F.posexplode(F.array(*fields)).alias("field_no", "variant")
    ).filter("variant != ''")


def _with_frequent_keys(
    normalized: DataFrame, keys: Sequence[str], frequent_digests: DataFrame
) -> DataFrame:
    """Return records with a key flagged as frequent, adding a `_keys` array in which other keys are empty strings."""
    fields = normalized.columns
    for index, key in enumerate(keys):
        normalized = with_bloom_flag(
            normalized,
            f"_frequent_{index}",
            _digest(F.lit(fields.index(key)), key),
            frequent_digests,
        )
    values = (
        F.when(F.col(f"_frequent_{index}"), F.col(key)).otherwise("")
        for index, key in enumerate(keys)
    )
    has_frequent_key = " OR ".join(f"_frequent_{index}" for index in range(len(keys)))
    return normalized.filter(has_frequent_key).select(
        *fields, F.array(*values).alias("_keys")
    )


def _singleton_key_agreement(key_rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute agreement counts for single-record keys. Each non-empty field trivially agrees, so no shuffle is needed."""
    one = F.lit(1).cast("bigint")
    return _cells(key_rows, fields, "key_no").select(
        _pair_index(fields), one.alias("rows"), one.alias("agreeing")
    )


def _frequent_key_agreement(
    cells: DataFrame,
    fields: Sequence[str],
    common_digests: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Count all `rows` and those `agreeing` with the mode, per pair and key value. Handles keys with any row count.

    The few common values are pre-aggregated map-side. Every other value is shuffled once, with all its record's keys.
    """

    def count_variants(df: DataFrame, keys: Column) -> DataFrame:
        pairs = df.select(
            "field_no", "variant", F.posexplode(keys).alias("key_no", "key_value")
        )
        return pairs.filter("key_value != ''").groupBy(*pairs.columns).count()

    uncommon_cells, common_cells = split_by_digest(
        cells, _digest(F.col("field_no"), "variant"), common_digests
    )
    by_value = uncommon_cells.withColumn(
        "_keys", F.concat_ws(_SEPARATOR, "_keys")
    ).repartition(num_partitions, "field_no", "variant")
    counts = count_variants(common_cells, F.col("_keys")).union(
        count_variants(by_value, F.split("_keys", _SEPARATOR))
    )
    per_key = counts.groupBy(_pair_index(fields), "key_value")
    return per_key.agg(
        F.sum("count").alias("rows"), F.max("count").alias("agreeing")
    ).drop("key_value")


def _rare_key_agreement(
    key_rows: DataFrame, fields: Sequence[str], num_partitions: int
) -> DataFrame:
    """Compute agreement counts for keys with few records, whose values rarely repeat.

    Each record is shuffled as a single delimited string rather than once per field.
    """
    packed = key_rows.select(
        "key_no", "key_value", F.concat_ws(_SEPARATOR, *fields).alias("record")
    )
    by_key = packed.repartition(num_partitions, "key_no", "key_value").groupBy(
        "key_no", "key_value"
    )
    unpacked = F.transform(
        F.collect_list("record"), lambda record: F.split(record, _SEPARATOR)
    )
    collected = by_key.agg(
        F.transform(unpacked, partial(_array_to_struct, fields)).alias("records")
    )
    exploded_fields = F.posexplode(
        F.array(*(f"records.{name}" for name in fields))
    ).alias("field_no", "column")
    values, size = F.col("values"), F.size("values")
    counts = F.transform(
        F.array_distinct(values),
        lambda value: size - F.size(F.array_remove(values, value)),
    )
    mode_count = F.when(size == 1, 1).otherwise(F.array_max(counts))
    return (
        collected.select("key_no", exploded_fields)
        .withColumn("values", F.array_remove("column", ""))
        .filter(size > 0)
        .select(
            _pair_index(fields),
            size.cast("bigint").alias("rows"),
            mode_count.alias("agreeing"),
        )
    )


def _array_to_struct(fields: Sequence[str], values: Column) -> Column:
    return F.struct(*(values[index].alias(name) for index, name in enumerate(fields)))
