"""Streaming file source for an inbox: a folder that receives each delivery as a subfolder of Parquet files.

A delivery is written elsewhere and then renamed into the inbox, so a micro-batch never reads a partial delivery.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schema import Table
from tillhouse.sources.files import FileSystem
from tillhouse.sources.scratch import create_scratch_folder

BACKFILL_CHUNKS = 3

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    table: Table,
    state_partitions: int | None = None,
) -> DataFrame:
    """Read the inbox as a streaming DataFrame with the table's declared schema.

    Each state partition writes several files per micro-batch, and Spark creates one per shuffle partition.
    Setting `state_partitions` caps their number by running the stream in its own copy of the session.
    """
    if state_partitions:
        parent_conf = spark.conf
        spark = spark.newSession()
        for key, value in parent_conf.getAll.items():
            if parent_conf.isModifiable(key):
                spark.conf.set(key, value)
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            min(int(parent_conf.get(_SHUFFLE_PARTITIONS)), state_partitions),
        )
    return (
        spark.readStream.schema(table.ddl)
        .option("recursiveFileLookup", "true")
        .parquet(inbox_path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    df: DataFrame,
    table: Table,
    chunk_id: Column,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    state_partitions: int | None = None,
) -> None:
    """Replay stored rows through a stream in `chunk_id` order, restarting it from its checkpoint between chunks."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    fs = FileSystem(spark, folder)
    outbox_path = f"{folder}/outbox"
    inbox_path = f"{folder}/inbox"
    df.withColumn("wave", F.format_string("%06d", chunk_id)).write.partitionBy(
        "wave"
    ).parquet(outbox_path)
    fs.make_folder(inbox_path)
    writer = build_writer(read_inbox(spark, inbox_path, table, state_partitions))
    for index, chunk_path in enumerate(fs.entries(outbox_path)):
        fs.rename(chunk_path, f"{inbox_path}/{index}")
        run_available_now(writer)


def assign_chunks_by_key(*key_cols: str, num_chunks: int = BACKFILL_CHUNKS) -> Column:
    """Hash-partition rows into evenly sized chunks, for streams whose result does not depend on arrival order."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_chunks))


def assign_chunks_by_source_file(
    df: DataFrame, num_chunks: int = BACKFILL_CHUNKS
) -> Column:
    """Range-partition rows into chunks of whole source files, preserving delivery order."""
    files_df = (
        df.select("source_file")
        .distinct()
        .repartitionByRange(num_chunks, "source_file")
    )
    upper_bounds = (
        files_df.groupBy(F.spark_partition_id()).agg(F.max("source_file")).collect()
    )
    return sum(
        ((F.col("source_file") > bound).cast("int") for _, bound in upper_bounds),
        F.lit(0),
    )
