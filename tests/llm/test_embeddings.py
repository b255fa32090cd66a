"""Test cover tree invariants and check similarity results against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import reference_components, with_clashing_columns
from tests.support import collect_sorted_rows
from tillhouse.llm.cover_tree import (
    COVERING_RADII,
    CoverTree,
    DualTraversal,
    build_tree_layout,
)
from tillhouse.llm.embeddings import similar_vector_groups
from tillhouse.llm.groups import SpanningForest
from tillhouse.llm.queries import embedding_groups, read_table


def make_embeddings_df(spark, ids, vectors):
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table(list(columns), ["vec_id", "embedding"]))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(dimensions: int, count: int) -> np.ndarray:
    """Generate clustered vectors, with noise ranging from zero (exact duplicates) to beyond the similarity threshold.

    About a third of the vectors share one centre.
    """
    rng = np.random.default_rng(dimensions)
    centres = normalize_vectors(rng.normal(size=(30, dimensions)))[
        rng.integers(-15, 30, size=count).clip(0)
    ]
    noise_scale = rng.choice([0, 1e-9, 0.01, 0.2, 0.35, 0.6], size=(count, 1))
    return (
        centres + noise_scale * normalize_vectors(rng.normal(size=centres.shape))
    ) * rng.choice([1, 3], size=(count, 1))


def brute_force_groups(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= min_cosine
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    return [
        (vec_id, is_similar[vec_id].sum() - 1, component_ids[vec_id])
        for vec_id in component_ids
    ]


def tree_of(vectors: np.ndarray) -> CoverTree:
    order, levels = build_tree_layout(vectors)
    return CoverTree(
        order,
        vectors[order],
        np.zeros(len(order)),
        np.ones(len(order), np.int64),
        levels,
    )


def test_each_level_satisfies_covering_and_separation_invariants():
    tree = tree_of(normalize_vectors(generate_clustered_vectors(5, 500)))
    nodes = tree.root()
    for level, radius in enumerate(COVERING_RADII[1:], start=1):
        nodes = tree.nodes(level, nodes.starts, nodes.sizes)
        assert nodes.sizes.sum() == 500 and nodes.radii.max() <= radius + 1e-9
        centres = tree.vectors[nodes.starts]
        siblings = np.triu(nodes.parents[:, None] == nodes.parents, 1)
        assert (
            np.linalg.norm(centres[:, None] - centres, axis=2)[siblings] > radius - 1e-9
        ).all()


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("min_cosine", [-0.2, 0.9, 0.999])
def test_traversal_counts_all_similar_pairs(dimensions, min_cosine):
    left, right = map(
        tree_of,
        np.split(normalize_vectors(generate_clustered_vectors(dimensions, 700)), [300]),
    )
    is_similar = left.vectors @ right.vectors.T >= min_cosine
    traversal = DualTraversal(left, right, min_cosine, SpanningForest())
    assert [counts.tolist() for counts in traversal.partners] == [
        is_similar.sum(axis=1).tolist(),
        is_similar.sum(axis=0).tolist(),
    ]
    assert not len(traversal.undecided[0])


@pytest.mark.parametrize("dimensions", [3, 64, 1536])
def test_resolves_pairs_within_float32_error_of_threshold(dimensions):
    vectors, orthogonal = np.split(
        normalize_vectors(np.random.default_rng(0).normal(size=(400, dimensions))), 2
    )
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    cosines = 0.9 + np.resize([1e-12, -1e-12], (200, 1))
    left = tree_of(vectors)
    right = tree_of(cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal)
    is_similar = left.vectors @ right.vectors.T >= 0.9
    assert is_similar.sum() >= 100
    assert (
        DualTraversal(left, right, 0.9, SpanningForest()).partners[0].tolist()
        == is_similar.sum(axis=1).tolist()
    )


@pytest.mark.parametrize(("dimensions", "tree_size"), [(6, 16), (64, 200)])
def test_matches_brute_force_regardless_of_tier_count(
    spark, no_broadcasts, dimensions, tree_size
):
    vectors = generate_clustered_vectors(dimensions, 800)
    groups_df = similar_vector_groups(
        make_embeddings_df(spark, range(800), vectors.tolist()), tree_size=tree_size
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(vectors, 0.9)


def test_cluster_spanning_multiple_trees_forms_one_component(spark):
    vectors = 1 + np.random.default_rng(0).normal(0, 0.01, size=(64, 8))
    groups_df = similar_vector_groups(
        make_embeddings_df(spark, range(64), vectors.tolist()), tree_size=4
    )
    assert collect_sorted_rows(groups_df) == [(vec_id, 63, 0) for vec_id in range(64)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, np.nan],
        [1, np.inf],
    ]
    valid_vectors = [
        [1, 0],
        [1, 0],
        [1e300, 0],
        [1e-300, 1e-301],
        [0, 1],
        [1, 0, 0, 0],
        [3, 1, 0],
        [3, 0, 1],
    ]
    ids = [*range(8), 10, 10, 11, None, None, 12, 13, 14]
    groups_df = similar_vector_groups(
        with_clashing_columns(
            make_embeddings_df(spark, ids, invalid_vectors + valid_vectors)
        )
    )
    expected_valid = [
        (10, 3, 10),
        (10, 3, 10),
        (11, 3, 10),
        (12, 0, 12),
        (13, 1, 13),
        (14, 1, 13),
    ]
    assert collect_sorted_rows(groups_df) == [
        (None, 0, None),
        (None, 3, 10),
        *((n, 0, n) for n in range(8)),
        *expected_valid,
    ]


def test_handles_empty_tables(spark):
    assert similar_vector_groups(make_embeddings_df(spark, [], [])).collect() == []


def test_groups_match_brute_force_on_sample_data(spark, test_data):
    sf_dir = str(test_data / "sf0.001")
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, sf_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    expected = [(*row, row[0] == row[2]) for row in brute_force_groups(vectors, 0.9)]
    assert collect_sorted_rows(embedding_groups(spark, sf_dir)) == expected
