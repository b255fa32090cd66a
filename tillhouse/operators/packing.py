"""Pack short string columns into one column to reduce per-column overhead in shuffles and scratch files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"


def pack_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Pack `text_cols` into a delimited string, falling back to an array for rows that would not round-trip."""
    if not text_cols:
        return df
    concatenated = F.concat_ws("", *text_cols)
    values = F.array(*text_cols)
    is_packable = ~concatenated.contains(_SEPARATOR) & ~concatenated.contains(
        _NULL_SENTINEL
    )
    packed = F.when(
        is_packable,
        F.try_validate_utf8(F.array_join(values, _SEPARATOR, _NULL_SENTINEL)),
    )
    return (
        df.withColumn("_joined", packed)
        .withColumn("_apart", F.when(F.isnull("_joined"), values))
        .drop(*text_cols)
    )


def unpack_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_text_columns`, placing them after the other columns."""
    if not text_cols:
        return df
    values = F.transform(
        F.split("_joined", _SEPARATOR),
        lambda text: F.when(text != _NULL_SENTINEL, text),
    )
    unpack_exprs = (
        f"get(_apart, {index}) AS `{name}`" for index, name in enumerate(text_cols)
    )
    return (
        df.withColumn("_apart", F.coalesce("_apart", values))
        .selectExpr("*", *unpack_exprs)
        .drop("_joined", "_apart")
    )
