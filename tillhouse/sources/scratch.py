"""Store intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import FileSystem

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing `scratch_scope` exits or, without one, on application exit."""
    folder = generate_scratch_path(spark, "tillhouse")
    cleanup = FileSystem(spark, folder).make_temporary_folder(folder)
    if scope := _SCOPE.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. DataFrames backed by them must not be used afterwards."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to Parquet and reading it back.

    Unlike caching, this truncates the lineage, allows column pruning in later scans, and gives
    the optimizer accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
