"""Size-based broadcast and partitioning decisions. These use Spark's plan statistics and do not trigger a job."""

from pyspark.sql import DataFrame

from tillhouse.operators.packing import pack_text_columns, unpack_text_columns

# Inputs in this size range benefit from parallelism but may be a single Parquet row group, read by one task.
SPREAD_BYTES = range(256 << 10, 128 << 20)
# Smaller writes produce so few files that rewriting all of them later is cheaper than a shuffle now.
CLUSTER_FROM_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are never shuffled."""
    if estimated_bytes(df) not in SPREAD_BYTES:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def cluster_for_write(df: DataFrame, cluster_col: str, source: DataFrame) -> DataFrame:
    """Cluster `df` by `cluster_col` if its `source` is large, so each output file holds few distinct values.

    Filters on the column can then skip most of the data, and upserts of a few values rewrite only the affected files.
    Adaptive query execution splits skewed partitions.
    """
    if estimated_bytes(source) < CLUSTER_FROM_BYTES:
        return df
    text_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name != cluster_col
    ]
    clustered_df = (
        pack_text_columns(df, text_cols)
        .hint("rebalance", cluster_col)
        .sortWithinPartitions(cluster_col)
    )
    return unpack_text_columns(clustered_df, text_cols).select(*df.columns)
