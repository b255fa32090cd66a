"""Test SimHash fingerprints and groups against brute force, and the Golay shared-key guarantee exhaustively."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    reference_components,
    with_clashing_columns,
    tokenize,
)
from tests.support import get_query_plan, collect_sorted_rows
from tillhouse.llm.golay import fuzzy_keys, nearby_indices
from tillhouse.llm.groups import SpanningForest
from tillhouse.llm.queries import read_table, simhash_groups
from tillhouse.llm.simhash import (
    find_spanning_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = tokenize(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: dict, max_distance: int = 3) -> dict:
    def is_near_duplicate(pair: tuple) -> bool:
        return (
            (fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64
        ).bit_count() <= max_distance

    return reference_components(
        fingerprints, filter(is_near_duplicate, combinations(fingerprints, 2))
    )


def to_signed_int64(numbers: list[int]) -> np.ndarray:
    return np.array(numbers, np.uint64).view(np.int64)


def test_each_word_has_one_or_six_nearby_codewords():
    indices = nearby_indices(np.random.default_rng(0).integers(1 << 23, size=2000))
    assert {len(set(row)) for row in indices.tolist()} == {
        1,
        6,
    } and indices.max() < 4096


@pytest.mark.parametrize(
    "base", [0, 2**64 - 1, *(random.Random(seed).getrandbits(64) for seed in range(4))]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(base):
    error_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    keys, neighbours = fuzzy_keys(
        to_signed_int64([base ^ mask for mask in error_masks])
    )
    assert len(
        np.unique(neighbours[np.isin(keys, fuzzy_keys(to_signed_int64([base]))[0])])
    ) == len(error_masks)


def test_spanning_forest_preserves_connected_components():
    endpoints = np.random.default_rng(1).integers(-300, 300, size=(2, 400))
    forest = SpanningForest()
    forest.add(*endpoints)
    expected = reference_components(range(-300, 300), endpoints.T.tolist())
    assert dict(zip(*forest.links())) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 512), (3, 1), (2, 5)])
def test_oversized_buckets_preserve_connectivity(spark, max_distance, max_bucket):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < 600:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    nodes = to_signed_int64(fingerprints).tolist()
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"print": nodes})), max_distance, max_bucket
    )
    assert reference_components(nodes, edges_df.collect()) == reference_groups(
        dict(zip(nodes, nodes)), max_distance
    )


def test_edge_case_rows(spark, no_broadcasts):
    rows = [*make_edge_case_rows(), (7, "Two  words"), (8, "two\twords")]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    components = [-3, -3, -3, -4, -5, -5, -5, None, -3, 2**63 - 1, 7, 7]
    fingerprints = to_signed_int64(
        [reference_fingerprint(row[1]) for row in rows]
    ).tolist()
    expected = zip((row[0] for row in rows), fingerprints, components)
    assert sorted(
        map(repr, collect_sorted_rows(near_duplicate_groups(docs)))
    ) == sorted(map(repr, expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert get_query_plan(deduplicated_df).count("hashpartitioning") == 2
    assert [doc_id for [doc_id] in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -5,
        -5,
        -4,
        -3,
        7,
        2**63 - 1,
    ]
    assert (
        set(collect_sorted_rows(deduplicated_df)) <= set(collect_sorted_rows(docs))
        and deduplicated_df.columns == docs.columns
    )


def test_empty_tables(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_groups_match_reference_on_sample_data(spark, test_data):
    location = str(test_data / "sf0.01")
    texts = collect_sorted_rows(
        read_table(spark, location, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_groups(fingerprints).items()
    ]
    assert collect_sorted_rows(simhash_groups(spark, location)) == expected
