"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key, with a 1-based row number in `position`.

    Spark applies the limit within each task before the shuffle (a partial `WindowGroupLimit`), so even a heavily
    skewed key sends only `limit` rows per task to its reducer.
    """
    position = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order`."""
    return top_per_key(df, key_cols, order, 1).drop("position")


def with_examples(
    summary_df: DataFrame, df: DataFrame, key_col: str, order: Sequence[str], limit: int
) -> DataFrame:
    """Add an ordered `examples` array to `summary_df`, containing the `value` of each key's first `limit` rows."""
    sorted_values = F.sort_array(F.collect_list(F.struct("position", "value")))["value"]
    examples_df = (
        top_per_key(df, [key_col], order, limit)
        .groupBy(key_col)
        .agg(sorted_values.alias("examples"))
    )
    return summary_df.join(examples_df, key_col, "left").withColumn(
        "examples", F.coalesce("examples", F.array())
    )
