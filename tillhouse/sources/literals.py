"""Build small DataFrames from Python values, passed as a single JSON literal to avoid starting Python workers."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession,
    column_types: Mapping[str, str],
    rows: Sequence[Mapping[str, Any]],
) -> DataFrame:
    """Create a DataFrame from `rows` with the given column types. Columns missing from a row are null."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    rows_json = json.dumps(rows, default=lambda dt: dt.isoformat())
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    df = spark.range(1, numPartitions=1).select(F.inline(parsed))
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
    return df if rows else df.limit(0)
