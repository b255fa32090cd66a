"""Helpers for running Python code on executors in bounded-size chunks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def iter_chunks(texts: pa.Array, *extra_cols: pa.Array) -> Iterator[list[list]]:
    """Yield a batch's columns as Python lists, in chunks of about `CHUNK_BYTES` of text. Texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield [column[start:stop].to_pylist() for column in (texts, *extra_cols)]


def map_texts(
    func: Callable[..., Sequence],
    return_type: str,
    text: Column | str = "text",
    *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF. It takes lists and returns one value per UTF-8 encoded text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(*chunk), arrow_type) for chunk in iter_chunks(*columns)]
        )

    return F.arrow_udf(apply, spark_type)(encode_utf8(text), *extra_cols)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch input sorted by `key_cols` so that no key spans two batches. Groups must be of bounded size."""
    pending: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        if pending:
            columns = {
                name: np.concatenate([pending[name], values])
                for name, values in columns.items()
            }
        last_group_start = np.argmax(
            np.logical_and.reduce(
                [columns[name] == columns[name][-1] for name in key_cols]
            )
        )
        pending = {name: values[last_group_start:] for name, values in columns.items()}
        if last_group_start:
            yield {name: values[:last_group_start] for name, values in columns.items()}
    if pending:
        yield pending


class _PickleByValue:
    """Unpickles as the wrapped value, even where its class cannot be imported."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model to the executors. The caller must ensure it is small enough."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
