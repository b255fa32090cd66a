"""A warehouse of versioned Parquet tables with atomic commits, so readers never see a partial write.

Plain Parquet supports neither MERGE nor transactions, so each write goes to a new folder and nothing is overwritten.
A change is committed when the next version file lists that folder. Each table supports one writer at a time.
"""

import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, replace
from os import PathLike

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keys import prefilter_by_keys, sparse_join
from tillhouse.operators.reshape import count_rows
from tillhouse.schema import Table
from tillhouse.sources.files import FileSystem, base_name, path_of_uri
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope
from tillhouse.sources.versions import Contents, Versions

SMALL_WRITE_BYTES = 32 << 20
# Hex-encoded hashes and IDs make up most of a stored row, and Snappy, the default codec, does not compress them.
COMPRESSION = "zstd"


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class EmptyLayerError(RuntimeError):
    """Raised when a job's input layer has no rows."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified a table while a change to it was being prepared."""


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: output paths, number of rows written, and number of existing rows updated."""

    paths: tuple[str, ...]
    rows: int
    updated: int = 0

    @property
    def inserted(self) -> int:
        return self.rows - self.updated


@dataclass(frozen=True)
class KeyOverlap:
    """The data files that contain any of a set of keys, and the number of keys matched."""

    files: Sequence[str] = ()
    keys: int = 0


class Warehouse:
    """A snapshot of the tables at a location. It advances on each commit made through it, or on `refresh`.

    A plain folder of `<table>.parquet` files is treated as a warehouse at version 0.
    """

    def __init__(self, spark: SparkSession, location: str | PathLike):
        self.spark = spark
        self._files = FileSystem(spark, str(location))
        self.location = self._files.qualified(str(location))
        self.version = 0
        self._versions = Versions(self._files, self.location)
        self._lock = threading.RLock()
        self._is_draft = False
        parquet_paths = (
            path
            for path in self._files.entries(self.location)
            if path.endswith(".parquet")
        )
        self._tables = {
            base_name(path).removesuffix(".parquet"): Contents((path,))
            for path in parquet_paths
        }
        self.refresh()

    def refresh(self) -> None:
        """Advance the snapshot to the latest committed version."""
        with self._lock:
            latest_version = self._versions.latest(self.version)
            if latest_version > self.version:
                self.version, self._tables = latest_version, self._versions.read(
                    latest_version
                )

    def branch(
        self,
        tables: Iterable[Table] | None = None,
        location: str | PathLike | None = None,
    ) -> "Warehouse":
        """Create a shallow clone of the given tables (default: all), sharing their files. The source is not modified.

        Without a location, the branch is created in scratch space and lasts until the application exits.
        """
        branch = Warehouse(self.spark, location or create_scratch_folder(self.spark))
        if branch._tables:
            raise FileExistsError(f"{branch.location} already holds a warehouse")
        # A bookmark also depends on the state of other tables, so keep bookmarks only when cloning all tables.
        cloned_tables = (
            self._tables
            if tables is None
            else {table.name: Contents(self.paths(table)) for table in tables}
        )
        branch._publish(cloned_tables, based_on={})
        return branch

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def paths(self, table: Table) -> tuple[str, ...]:
        return self._contents(table).paths

    def read(self, table: Table, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given paths. Declared columns missing from older files are null."""
        paths = self.paths(table) if paths is None else paths
        if not paths:
            return create_literal_df(self.spark, table.columns, [])
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def split(self, table: Table, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split the table into the rows at the given paths (e.g. from one write) and the remaining rows."""
        return self.read(table, paths), self.read(
            table, self._paths_without(table, paths)
        )

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return `table_name` and `row_count` for each table, reading only Parquet footers."""
        return count_rows(
            "table_name", {table.name: self.read(table) for table in tables}
        )

    def require_rows(self, table: Table) -> None:
        if table not in self or self.read(table).isEmpty():
            raise EmptyLayerError(
                f"{table.layer}.{table.name} is empty; run the job that fills it first"
            )

    def create(self, *tables: Table) -> None:
        """Create each table, empty, if it does not exist."""
        self._publish(
            {table.name: Contents() for table in tables if table not in self},
            based_on={},
        )

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        snapshot = self._tables
        result = self._write(table, df)
        self._publish({table.name: Contents(result.paths)}, snapshot)
        return result

    def append(
        self, table: Table, df: DataFrame, instead_of: Sequence[str] = ()
    ) -> WriteResult:
        """Append `df`, optionally replacing an earlier append whose paths are given in `instead_of`."""
        before = self._contents(table)
        retained_paths = self._paths_without(table, instead_of)
        result = self._write(table, df)
        self._change(table, before, before.changed(retained_paths, result.paths))
        return result

    def overlap(self, table: Table, keys_df: DataFrame) -> KeyOverlap:
        """Find the files that contain any of the keys. Scans only key columns and collects one row per file."""
        if not self.paths(table):
            return KeyOverlap()
        existing_df = prefilter_by_keys(
            self.read(table).select(*keys_df.columns, "_metadata.file_path"), keys_df
        )
        match_counts = (
            existing_df.join(keys_df.hint("merge"), keys_df.columns, "left_semi")
            .groupBy("file_path")
            .count()
            .collect()
        )
        return KeyOverlap(
            [path_of_uri(uri) for uri, _ in match_counts],
            sum(count for _, count in match_counts),
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key_cols: Sequence[str],
        overlap: KeyOverlap | None = None,
    ) -> WriteResult:
        """Upsert `df` into the table on `key_cols`. Keys must be unique within `df`.

        Only files with both matched and unmatched keys are rewritten. Pass `overlap` if it is already computed.
        """
        before = self._contents(table)
        result = self._write(table, df)
        keys_df = self.read(table, result.paths).select(*key_cols)
        overlap = overlap or self.overlap(table, keys_df)
        retained_paths = self._paths_without(table, overlap.files)
        if (
            overlap.files
            and (affected_df := self.read(table, overlap.files)).count() > overlap.keys
        ):
            with scratch_scope():
                retained_paths += self._write(
                    table, sparse_join(affected_df, keys_df, key_cols, "left_anti")
                ).paths
        self._change(table, before, before.changed(retained_paths, result.paths))
        return replace(result, updated=overlap.keys)

    def compact(self, table: Table) -> None:
        """Compact the small files written by streams and the ledger. Rows are unchanged and jobs see no new data."""
        before = self._contents(table)
        small_paths = [
            path
            for path in before.paths
            if sum(self._files.sizes(path).values()) < SMALL_WRITE_BYTES
        ]
        if len(small_paths) > 1:
            result = self._write(table, self.read(table, small_paths).hint("rebalance"))
            self._change(
                table,
                before,
                before.changed(
                    [*self._paths_without(table, small_paths), *result.paths]
                ),
            )

    def set_bookmark(self, table: Table, bookmark: str) -> None:
        """Record that the downstream job has processed the table's current contents."""
        before = self._contents(table)
        self._change(table, before, Contents(before.paths, bookmark))

    def written_since(self, table: Table, bookmark: str) -> Sequence[str] | None:
        """Return the folders appended or upserted since the bookmark, or None if the table lacks that bookmark."""
        contents = self._contents(table)
        return contents.since_bookmark if contents.bookmark == bookmark else None

    def is_unchanged_since(self, table: Table, bookmark: str) -> bool:
        return self.written_since(table, bookmark) == ()

    @contextmanager
    def transaction(self) -> Iterator["Warehouse"]:
        """Yield a warehouse whose changes are committed atomically on exit, or discarded if the block raises."""
        txn = copy(self)
        txn._is_draft = True
        snapshot = txn._tables
        yield txn
        self._publish(
            {
                name: contents
                for name, contents in txn._tables.items()
                if contents != snapshot.get(name)
            },
            snapshot,
        )

    def _contents(self, table: Table) -> Contents:
        if table not in self:
            raise MissingTableError(f"{self.location} holds no table {table.name}")
        return self._tables[table.name]

    def _write(self, table: Table, df: DataFrame) -> WriteResult:
        folder = f"{self.location}/{table.layer}/{table.name}/{uuid.uuid4().hex}"
        typed_df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            )
        )
        observation = Observation()
        typed_df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(
            folder, compression=COMPRESSION
        )
        row_count = observation.get["rows"]
        return WriteResult((folder,) if row_count else (), row_count)

    def _paths_without(self, table: Table, excluded_paths: Sequence[str]) -> list[str]:
        """Return the table's paths minus `excluded_paths`, expanding partly excluded folders into individual files."""
        excluded = set(excluded_paths)
        parent_folders = {
            path[:end]
            for path in excluded
            for end, char in enumerate(path)
            if char == "/"
        }
        expanded_paths = (
            (
                map(path_of_uri, self.read(table, [path]).inputFiles())
                if path in parent_folders
                else [path]
            )
            for path in self.paths(table)
        )
        return [
            path for paths in expanded_paths for path in paths if path not in excluded
        ]

    def _change(self, table: Table, before: Contents, after: Contents) -> None:
        self._publish({table.name: after}, based_on={table.name: before})

    def _publish(
        self, changes: Mapping[str, Contents], based_on: Mapping[str, Contents]
    ) -> None:
        with self._lock:
            while True:
                if conflicts := [
                    name
                    for name in changes
                    if self._tables.get(name) != based_on.get(name)
                ]:
                    raise ConcurrentWriteError(
                        f"somebody else has changed {', '.join(conflicts)}; repeat the job"
                    )
                tables = {**self._tables, **changes}
                if self._is_draft or tables == self._tables:
                    break
                if self._versions.write(self.version + 1, tables):
                    self.version += 1
                    break
                self.refresh()
            self._tables = tables
