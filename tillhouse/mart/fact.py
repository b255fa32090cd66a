"""Transform staged sales into fact table rows. The grain is one row per line item."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.mart.dimensions import Dimension
from tillhouse.operators.keys import generate_surrogate_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import cluster_for_write
from tillhouse.schema import FACT_SALES, UNKNOWN


def resolve_keys(
    staged: DataFrame, dimensions: Mapping[Dimension, DataFrame], dates: DataFrame
) -> DataFrame:
    """Look up dimension keys for staged sales and return all fact columns except `sale_key`. No rows are dropped.

    Null or unmatched ids get the Unknown key. `awaits_member` flags sales with an id that is not yet in its dimension.
    """
    lookups = {
        dimension.id: dimension.keys_by_id(members)
        for dimension, members in dimensions.items()
    }
    unmatched = (
        F.col(dimension.id).isNotNull() & F.col(dimension.key).isNull()
        for dimension in dimensions
    )
    return (
        lookup_join(staged, lookups, spread_by="transaction_id")
        .join(
            F.broadcast(dates), F.col("transaction_date") == F.col("full_date"), "left"
        )
        .withColumns(
            {
                "awaits_member": reduce(operator.or_, unmatched),
                "loaded_at": F.current_timestamp(),
            }
        )
        .selectExpr(*FACT_SALES.columns_except("sale_key"))
        .fillna(
            dict.fromkeys(
                ["date_key", *(dimension.key for dimension in dimensions)], UNKNOWN
            )
        )
    )


def fact_rows(
    staged: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    dates: DataFrame,
    stored: DataFrame,
    highest_key: Column,
) -> DataFrame:
    """Build fact rows from staged sales. Corrections keep their existing `sale_key`; new sales get a generated one."""
    existing_keys = stored.select("transaction_id", "sale_key")
    sales = resolve_keys(staged, dimensions, dates).join(
        existing_keys, "transaction_id", "left"
    )
    sales = cluster_for_write(sales, "date_key", source=staged)
    # Generate surrogate keys after the last shuffle: a retried map task could number its rows differently.
    return sales.withColumn(
        "sale_key", F.coalesce("sale_key", generate_surrogate_key(highest_key))
    )
