"""Reshaping helpers that unpivot columns into rows, so many columns can be aggregated in one scan."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.literals import create_literal_df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_measures(
    label_col: str, measures: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator expression that emits one row per entry, with its name in `label_col` and a column per measure.

    Inside `agg`, this computes all entries in one pass and emits a row even for entries with no matching input.
    """
    structs = (
        F.struct(
            F.lit(name).alias(label_col),
            *(value.alias(column) for column, value in values.items())
        )
        for name, values in measures.items()
    )
    return F.inline(F.array(*structs))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, which would make Spark compute the referenced columns twice."""
    return df.select(
        "*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept")
    ).drop("_kept")


def index_to_name(names: Sequence[str], index_col: str) -> Column:
    """Map an index column to its entry in `names`. Deferring this lookup until the end keeps shuffled rows narrow."""
    return F.from_json(F.lit(json.dumps(list(names))), "array<string>")[
        F.col(index_col)
    ]


def count_rows(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per DataFrame, with its name in `label_col` and its `row_count`."""
    return union_by_name(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def fill_missing_labels(
    counts_df: DataFrame, label_col: str, labels: Sequence[str | int]
) -> DataFrame:
    """Return one row per label, with 0 in the bigint columns of missing labels. Labels in `counts_df` must be unique."""
    schema = {label_col: dict(counts_df.dtypes)[label_col]}
    labels_df = create_literal_df(
        counts_df.sparkSession, schema, [{label_col: value} for value in labels]
    )
    count_cols = [name for name, dtype in counts_df.dtypes if dtype == "bigint"]
    return labels_df.join(F.broadcast(counts_df), label_col, "left").fillna(
        0, count_cols
    )
