"""Test that shards are balanced, complete and deterministic."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.queries import document_shards, read_table
from tillhouse.llm.sharding import assign_shards, write_shards


def size_of(text: str | None) -> int:
    return len((text or "").encode()) + 1


def shard_sizes(assignments: list[tuple]) -> list[int]:
    """Return each shard's size in bytes from `(shard, slot, text)` rows, asserting that slots are contiguous."""
    slots, sizes = defaultdict(list), Counter()
    for shard, slot, text in assignments:
        slots[shard].append(slot)
        sizes[shard] += size_of(text)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [sizes[shard] for shard in sorted(sizes)]


def test_splits_skewed_duplicate_group_and_colocates_small_groups(spark):
    rng = random.Random(1)
    texts = [prose(rng, int(rng.paretovariate(2) * 8)) for _ in range(3000)] * 2 + [
        prose(rng, 20)
    ] * 3000
    docs = make_documents_df(spark, enumerate(texts))
    assignments = collect_sorted_rows(
        assign_shards(docs, 5, tolerance=0.05), "shard", "slot", "text"
    )
    sizes = shard_sizes(assignments)
    assert sizes == pytest.approx([sum(map(size_of, texts)) / 5] * 5, rel=0.05)
    shards_per_text = Counter(
        text for _, text in {(shard, text) for shard, _, text in assignments}
    )
    assert [
        text for text, shard_count in shards_per_text.items() if shard_count > 1
    ] == [texts[-1]]
    assert (
        collect_sorted_rows(
            assign_shards(docs.repartition(3), 5, tolerance=0.05),
            "shard",
            "slot",
            "text",
        )
        == assignments
    )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    docs = make_documents_df(spark, make_edge_case_rows())
    sharded_df = assign_shards(
        with_clashing_columns(docs).withColumn("slot", docs.text), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df, *docs.columns) == collect_sorted_rows(docs)
    assert sum(
        shard_sizes(collect_sorted_rows(stored_df, "shard", "slot", "text"))
    ) == sum(size_of(row[1]) for row in make_edge_case_rows())
    assert_clashing_columns_kept(stored_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_fewer_documents_than_shards(spark, rows):
    assert collect_sorted_rows(
        assign_shards(make_documents_df(spark, rows), 8), "slot"
    ) == [(0,)] * len(rows)


def test_shard_manifest_on_sample_data(spark, test_data):
    location = str(test_data / "sf0.01")
    texts = dict(
        collect_sorted_rows(read_table(spark, location, "documents"), "doc_id", "text")
    )
    manifest = document_shards(spark, location).collect()
    expected = [
        (doc_id, size_of(text), zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in manifest) == expected
    sizes = shard_sizes([(row.shard, row.slot, texts[row.doc_id]) for row in manifest])
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=max(row.size for row in manifest)
    )
