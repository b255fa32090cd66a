"""Tests for table storage: atomic commits and immutable data files."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import collect_sorted_rows, write_tables
from tillhouse import Warehouse
from tillhouse.schema import Table
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.warehouse import ConcurrentWriteError, MissingTableError

NOTES = Table("notes", "meta", {"id": "bigint", "note": "string"})
OTHERS = Table("others", "meta", NOTES.columns)


@pytest.fixture
def notes(spark):
    def make_notes_df(ids: range, note_expr: str = "'old'", files: int = 1):
        return spark.range(ids.start, ids.stop, numPartitions=files).selectExpr(
            "id", f"{note_expr} AS note"
        )

    return make_notes_df


def read_committed_rows(warehouse: Warehouse, table: Table = NOTES) -> list[tuple]:
    """Reopen the warehouse and return the table's committed rows."""
    return collect_sorted_rows(
        Warehouse(warehouse.spark, warehouse.location).read(table)
    )


@pytest.mark.parametrize("folder", ["plain", "with space+plus%20ü"])
def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path, notes, folder):
    warehouse = Warehouse(spark, tmp_path / folder)
    warehouse.replace(NOTES, notes(range(8), files=4))
    files_before = set(warehouse.read(NOTES).inputFiles())
    upsert_result = warehouse.upsert(NOTES, notes(range(7, 10), "'new'"), ["id"])
    assert (upsert_result.inserted, upsert_result.updated) == (2, 1)
    assert len(files_before & set(warehouse.read(NOTES).inputFiles())) == 3

    warehouse.upsert(NOTES, notes(range(1), "NULL"), ["id"])
    assert read_committed_rows(warehouse) == [
        (0, None),
        *((n, "old") for n in range(1, 7)),
        *((n, "new") for n in range(7, 10)),
    ]


def test_reader_keeps_snapshot_after_replace(warehouse, notes):
    warehouse.replace(NOTES, notes(range(2)))
    snapshot_df = warehouse.read(NOTES)
    warehouse.replace(NOTES, snapshot_df.filter("id = 1"))
    assert (snapshot_df.count(), read_committed_rows(warehouse)) == (2, [(1, "old")])


def test_failed_write_leaves_table_unchanged(warehouse, notes):
    warehouse.replace(NOTES, notes(range(1)))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(
            NOTES,
            notes(range(8), "IF(id = 7, raise_error('disk on fire'), 'new')", files=4),
        )
    assert read_committed_rows(warehouse) == [(0, "old")]


def test_transaction_commits_atomically(warehouse, notes):
    warehouse.create(NOTES, OTHERS)
    with pytest.raises(KeyError), warehouse.transaction() as txn:
        txn.append(NOTES, notes(range(5)))
        raise KeyError
    with warehouse.transaction() as txn:
        txn.append(NOTES, notes(range(1)))
        txn.append(OTHERS, txn.read(NOTES))
        assert read_committed_rows(warehouse) == []
    assert (
        read_committed_rows(warehouse)
        == read_committed_rows(warehouse, OTHERS)
        == [(0, "old")]
    )


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse, notes):
    warehouse.create(NOTES, OTHERS)
    same_table_writer = Warehouse(spark, warehouse.location)
    other_table_writer = Warehouse(spark, warehouse.location)
    warehouse.append(NOTES, notes(range(1)))
    other_table_writer.append(OTHERS, notes(range(1)))
    with pytest.raises(ConcurrentWriteError):
        same_table_writer.append(NOTES, notes(range(5)))
    assert (
        read_committed_rows(warehouse)
        == read_committed_rows(warehouse, OTHERS)
        == [(0, "old")]
    )


def test_copied_warehouse_reads_its_own_files(spark, tmp_path, notes):
    Warehouse(spark, tmp_path / "original").replace(NOTES, notes(range(1)))
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    [file] = Warehouse(spark, tmp_path / "copy").read(NOTES).inputFiles()
    assert "/copy/" in file


def test_compaction_preserves_rows_and_bookmarks(warehouse, notes):
    warehouse.replace(NOTES, notes(range(2), files=2))
    warehouse.set_bookmark(NOTES, "reader")
    append_result = warehouse.append(NOTES, notes(range(2, 3)))
    warehouse.compact(NOTES)
    assert len(warehouse.read(NOTES).inputFiles()) == 1
    assert read_committed_rows(warehouse) == [(0, "old"), (1, "old"), (2, "old")]
    assert warehouse.written_since(NOTES, "reader") == append_result.paths


def test_branch_does_not_modify_source(spark, tmp_path, notes):
    source = Warehouse(
        spark,
        write_tables(
            tmp_path, {NOTES: [{"id": 0, "note": "given"}, {"id": 1, "note": "given"}]}
        ),
    )
    contents_before = {path: path.read_bytes() for path in tmp_path.rglob("*")}
    branch = source.branch()
    branch.upsert(NOTES, notes(range(1), "'new'"), ["id"])
    assert read_committed_rows(branch) == [(0, "new"), (1, "given")]
    assert {path: path.read_bytes() for path in tmp_path.rglob("*")} == contents_before
    with pytest.raises(FileExistsError):
        branch.branch(location=tmp_path)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(NOTES)


def test_bookmarks_track_incremental_writes(warehouse, notes):
    warehouse.replace(NOTES, notes(range(3)))
    assert warehouse.written_since(NOTES, "reader") is None
    warehouse.set_bookmark(NOTES, "reader")
    warehouse.upsert(NOTES, notes(range(1), "'new'"), ["id"])
    assert collect_sorted_rows(
        warehouse.read(NOTES, warehouse.written_since(NOTES, "reader"))
    ) == [(0, "new")]
    assert warehouse.written_since(NOTES, "reader with other settings") is None


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
