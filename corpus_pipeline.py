"""Pipeline that turns raw documents into training shards. Entry point for the `tillhouse.llm` subpackage.

Each stage takes a Spark session, the output of the previous stage, and the directory of the input tables. Stages
process the full text, pass all other columns through regardless of name, and return no rows for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.mixing import assign_cyclic_weights, mix
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    train_quality_classifier,
    read_table,
)
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.files import FileSystem
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects. Null text is treated as empty, and duplicate rows get the same result."""
    return filter_by_quality(docs, train_quality_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null texts and texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item. Null and empty texts are kept."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source to its target share of words. Null counts as its own source."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates and nulls, a `shard` and a unique `slot` within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sharded training mix from `documents` in `sf_dir`, keeping all columns. Empty input returns no rows.

    Each stage writes its output as Parquet to the shared checkpoint folder, where the next stage reads it.
    """
    return run_with_checkpoints(spark, sf_dir, create_scratch_folder(spark))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like `run`, but keep each stage's output in `checkpoint_dir`/<stage> and skip stages already completed there.

    An interrupted run resumes where it stopped, so different input tables need a different `checkpoint_dir`. Output
    from failed attempts is never read. A stage's scratch tables are released as soon as its output is written.
    """
    fs = FileSystem(spark, checkpoint_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = fs.entries(f"{checkpoint_dir}/{name}")
        output_path = next(
            (attempt for attempt in attempts if fs.exists(f"{attempt}/_SUCCESS")), None
        )
        if output_path is None:
            output_path = f"{checkpoint_dir}/{name}/{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
