"""Helpers for temporary columns that avoid name collisions with input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return a column name for each base name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def cast_to_stored_type(key: Column, stored_df: DataFrame, name: str) -> Column:
    """Cast and alias a struct key to match a stored column, whose fields have all become nullable.

    Otherwise a join would cast the key implicitly, and could not share its shuffle with a window over the same key.
    """
    return key.cast(stored_df.schema[name].dataType).alias(name)


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct once."""
    [temp_name] = unique_column_names(df, "fields")
    return (
        df.withColumn(temp_name, struct)
        .withColumns({field: F.col(temp_name)[field] for field in fields})
        .drop(temp_name)
    )


def with_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and keep `n_chars` in sync, if present."""
    [temp_name] = unique_column_names(docs_df, "edited")
    updates = {"text": F.col(temp_name)}
    if "n_chars" in docs_df.columns:
        length = F.length(temp_name).cast(docs_df.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            F.col(temp_name) != F.col("text"), length
        ).otherwise(F.col("n_chars"))
    return docs_df.withColumn(temp_name, text).withColumns(updates).drop(temp_name)
