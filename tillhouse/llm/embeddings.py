"""Find near-duplicate embeddings (all pairs that meet a cosine threshold) by dual traversal of cover trees.

Nearby vectors are partitioned into trees of bounded size. The bounding balls of those trees are then indexed the same
way, recursively, until one tree remains. Traversing a tier yields the candidate tree pairs for the tier below.
Candidate pairs are partitioned into square tiles, so each tree is shuffled once per tile rather than once per pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.cover_tree import CoverTree, DualTraversal, build_tree_layout
from tillhouse.llm.groups import SpanningForest, with_component_id, with_group
from tillhouse.llm.tasks import broadcast, iter_chunks
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.operators.running import running_sum
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

MIN_COSINE = 0.9
NUM_LANDMARKS = 2048
# Maximum bytes of vector data along one side of a tile, unless a single tree is larger.
TILE_SIDE_BYTES = 64 << 20
# Each finding describes one ball. Its value is a neighbor count, a linked ball's id, or a candidate ball's id.
_PARTNERS, _LINK, _UNDECIDED = range(3)
_FINDING_COLUMNS = {"kind": "bigint", "id": "bigint", "value": "bigint"}
_TREE_SCHEMA = (
    "cell bigint, id bigint, vector binary, radius double, weight bigint, tree struct<ids: array<bigint>,"
    " vectors: binary, radii: array<double>, weights: array<bigint>, levels: array<bigint>>"
)


def similar_vector_groups(
    embeddings_df: DataFrame, min_cosine: float = MIN_COSINE, tree_size: int = 4096
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each input row (`vec_id`, `embedding`).

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`. `n_links` is a row's exact
    link count, and `component_id` is the minimum id in its connected component. Identical vectors are deduplicated
    before the search, and tight clusters are counted per tree node, so their pairs are never enumerated. A tree has at
    most `tree_size` vectors, and a task holds the trees of one tile at a time (see `TILE_SIDE_BYTES`). Sampling only
    affects how vectors are assigned to trees. The cost is nearly linear for vectors of low intrinsic dimensionality. If
    they are spread evenly over many dimensions, covering radii prune nothing and the cost is quadratic.

    Vectors that are null, empty or zero, or that contain a null or non-finite component, have no links. Vectors of
    different dimensions are never linked. Duplicate rows are linked to each other, and rows with a null id are treated
    like any other. Other input columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1 or tree_size < 2:
        raise ValueError(
            "min_cosine must lie between -1 and 1, and a tree must hold at least two vectors"
        )
    vectors_df = embeddings_df.select(
        "vec_id", _encode_unit_vector("embedding").alias("vector")
    )
    vectors_df = materialize(vectors_df.withColumn("digest", F.md5("vector")))
    points_df = materialize(
        vectors_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("weight"))
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "radius": F.lit(0.0),
                "bytes": F.length("vector"),
            }
        )
    )
    result_dfs = [
        _search_similar_pairs(
            points_df.filter(F.col("bytes") == num_bytes),
            count,
            num_bytes,
            min_cosine,
            tree_size,
        )
        for num_bytes, count in points_df.groupBy("bytes").count().collect()
    ]
    findings_df = union_by_name(
        [
            create_literal_df(embeddings_df.sparkSession, _FINDING_COLUMNS, []),
            *result_dfs,
        ]
    )

    # Neighbor counts include the vector itself, so `n_links` subtracts one.
    counts_df = points_df.join(_count_neighbors(findings_df), "id").select(
        "digest", F.col("id").alias("node"), "partners"
    )
    members_df = materialize(
        lookup_join(
            vectors_df.drop("vector"),
            {"digest": materialize(counts_df)},
            spread_by="vec_id",
        )
    )
    grouped_df = materialize(
        with_group(members_df, "vec_id", _filter_by_kind(findings_df, _LINK))
    )
    n_links = F.coalesce(F.col("partners") - 1, F.lit(0))
    return with_component_id(grouped_df, "vec_id").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )


def _encode_unit_vector(embedding_col: str) -> Column:
    """L2-normalize the embedding and encode it as bytes, or return null if it cannot be normalized."""

    def normalize(vector: pa.ListScalar) -> bytes | None:
        values = (
            vector.values.to_numpy(zero_copy_only=False)
            if vector.is_valid
            else np.zeros(0)
        )
        if not values.any() or not np.isfinite(values).all():
            return None
        scaled = values / np.abs(values).max()
        return (scaled / np.linalg.norm(scaled)).tobytes()

    def normalize_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(map(normalize, vectors), pa.binary())

    return F.arrow_udf(normalize_batch, "binary")(
        F.col(embedding_col).cast("array<double>")
    )


def _decode_vectors(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def _filter_by_kind(findings_df: DataFrame, kind: int) -> DataFrame:
    return findings_df.filter(F.col("kind") == kind).select("id", "value")


def _count_neighbors(findings_df: DataFrame) -> DataFrame:
    return (
        _filter_by_kind(findings_df, _PARTNERS)
        .groupBy("id")
        .agg(F.sum("value").alias("partners"))
    )


def _search_similar_pairs(
    balls: DataFrame,
    num_balls: int,
    vector_bytes: int,
    min_cosine: float,
    tree_size: int,
) -> DataFrame:
    """Recursively search all pairs of `balls` (`id`, `vector`, `radius`, `weight`) and return the findings."""
    balls = balls.select("id", "vector", "radius", "weight")
    if num_balls <= tree_size:
        root_df = (
            balls.withColumn("cell", F.lit(0).cast("long"))
            .groupBy("cell")
            .applyInArrow(_build_tree, _TREE_SCHEMA)
        )
        root_tile_df = root_df.select(
            F.col("cell").alias("tile"), "id", F.array("id").alias("against"), "tree"
        )
        return materialize(_traverse_tiles(root_tile_df, min_cosine))

    num_trees = -(-num_balls // tree_size)
    trees_df = materialize(
        balls.join(_cells(balls, tree_size), "id")
        .groupBy("cell")
        .applyInArrow(_build_tree, _TREE_SCHEMA)
    )
    tree_findings_df = _search_similar_pairs(
        trees_df, num_trees, vector_bytes, min_cosine, tree_size
    )
    # The square root gives about half as many tiles as trees, so even a small search runs in parallel.
    band_size = max(
        min(math.isqrt(num_trees), TILE_SIDE_BYTES // (tree_size * vector_bytes)), 1
    )
    tiles_df = _assign_tiles(
        _filter_by_kind(tree_findings_df, _UNDECIDED), trees_df, band_size
    )
    # Propagate matches accepted for a whole tree to each of its balls.
    children_df = (
        _count_neighbors(tree_findings_df)
        .join(trees_df, "id")
        .select("id", "partners", F.explode("tree.ids").alias("ball"))
    )
    inherited_df = children_df.select(F.lit(_PARTNERS), "ball", "partners").union(
        children_df.select(F.lit(_LINK), "ball", "id")
    )
    tree_links_df = tree_findings_df.filter(F.col("kind") == _LINK)
    return materialize(
        _traverse_tiles(tiles_df, min_cosine).union(inherited_df).union(tree_links_df)
    )


def _assign_tiles(
    pairs_df: DataFrame, trees_df: DataFrame, band_size: int
) -> DataFrame:
    """Return one row per `tile` and required `tree`, with the tree's `id` and the ids to compare it `against`.

    A tile contains the candidate pairs between two bands of `band_size` adjacent trees.
    """
    bands_df = trees_df.select(
        "id", F.call_function("div", "cell", F.lit(band_size)).alias("band")
    )
    banded_pairs_df = pairs_df.join(bands_df, "id").join(
        bands_df.toDF("value", "other_band"), "value"
    )
    tiled_pairs_df = banded_pairs_df.select(
        F.sort_array(F.array("band", "other_band")).alias("tile"), "id", "value"
    )
    required_trees_df = tiled_pairs_df.union(
        tiled_pairs_df.select("tile", "value", F.lit(None))
    )
    comparisons_df = required_trees_df.groupBy("tile", "id").agg(
        F.collect_list("value").alias("against")
    )
    return comparisons_df.join(trees_df.select("id", "tree"), "id")


def _cells(balls: DataFrame, tree_size: int) -> DataFrame:
    """Assign each `id` to a `cell` by nearest landmarks, filling cells to `tree_size` regardless of local density."""
    sample = (
        balls.orderBy(F.xxhash64("vector"))
        .limit(NUM_LANDMARKS)
        .select("vector")
        .toArrow()
    )
    vectors = _decode_vectors(sample["vector"].to_pylist())
    landmarks_bc = broadcast(
        balls.sparkSession, vectors[build_tree_layout(vectors)[0]].T.astype(np.float32)
    )

    def compute_sort_keys(chunk: list[bytes]) -> np.ndarray:
        """Encode the two nearest landmarks as a sort key. Outliers sort last, so they cannot widen a tight cell."""
        cosines = _decode_vectors(chunk).astype(np.float32) @ landmarks_bc.value
        nearest = cosines.argmax(axis=1)
        is_outlier = cosines.max(axis=1) < 0.9
        cosines[np.arange(len(chunk)), nearest] = -2
        return (is_outlier * NUM_LANDMARKS + nearest) * NUM_LANDMARKS + cosines.argmax(
            axis=1
        )

    def compute_batch_keys(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([compute_sort_keys(chunk) for [chunk] in iter_chunks(batch)])
        )

    keyed_df = materialize(
        balls.select(
            "id", F.arrow_udf(compute_batch_keys, "bigint")("vector").alias("address")
        )
    )
    ranked_df = running_sum(keyed_df, [], ["address", "id"], F.lit(1))
    return ranked_df.select(
        "id",
        F.call_function("div", F.col("running") - 1, F.lit(tree_size)).alias("cell"),
    )


def _build_tree(balls: pa.Table) -> pa.Table:
    """Build the cover tree for one cell and return it with its bounding ball."""
    vectors = _decode_vectors(balls["vector"].to_pylist())
    order, levels = build_tree_layout(vectors)
    ids, radii, weights = (
        balls[name].to_numpy()[order] for name in ("id", "radius", "weight")
    )
    tree = CoverTree(ids, vectors[order], radii, weights, levels)
    root = tree.root()
    fields = vars(tree) | {"vectors": tree.vectors.tobytes()}
    bounding_ball = {
        "id": ids[:1],
        "vector": [tree.vectors[0].tobytes()],
        "radius": root.radii,
        "weight": root.weights,
    }
    tree_struct = pa.StructArray.from_arrays(
        [[value] for value in fields.values()], list(fields)
    )
    return pa.table({"cell": balls["cell"][:1], **bounding_ball, "tree": tree_struct})


def _deserialize_tree(tree_struct: pa.StructScalar) -> CoverTree:
    fields = {
        name: tree_struct[name].values.to_numpy()
        for name in ("ids", "radii", "weights", "levels")
    }
    return CoverTree(
        vectors=np.frombuffer(tree_struct["vectors"].as_py()).reshape(
            len(fields["ids"]), -1
        ),
        **fields
    )


def _traverse_tiles(tiles_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return each tile's findings, with neighbor counts summed per ball and links reduced to a spanning forest."""

    def build_findings(
        kind: int, ids: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [np.full(len(ids), kind), ids, values], list(_FINDING_COLUMNS)
        )

    def traverse_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_struct_array()]
        trees = {row["id"].as_py(): _deserialize_tree(row["tree"]) for row in rows}
        neighbor_counts = {
            tree_id: np.zeros(len(tree.ids), np.int64)
            for tree_id, tree in trees.items()
        }
        forest = SpanningForest()
        for left_id, right_id in (
            (row["id"].as_py(), right_id)
            for row in rows
            for right_id in row["against"].as_py()
        ):
            traversal = DualTraversal(
                trees[left_id], trees[right_id], min_cosine, forest
            )
            left_candidates, right_candidates = traversal.undecided
            neighbor_counts[left_id] += traversal.partners[0]
            # Comparing a tree with itself visits every pair in both orders, so avoid double counting.
            if left_id != right_id:
                neighbor_counts[right_id] += traversal.partners[1]
            dedup_mask = (left_id != right_id) | (left_candidates <= right_candidates)
            yield build_findings(
                _UNDECIDED, left_candidates[dedup_mask], right_candidates[dedup_mask]
            )
        for tree_id, counts in neighbor_counts.items():
            yield build_findings(
                _PARTNERS, trees[tree_id].ids[counts > 0], counts[counts > 0]
            )
        yield build_findings(_LINK, *forest.links())

    return tiles_df.groupBy("tile").applyInArrow(
        traverse_tile, ", ".join(map(" ".join, _FINDING_COLUMNS.items()))
    )
