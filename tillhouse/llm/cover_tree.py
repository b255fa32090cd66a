"""Cover trees over balls on the unit sphere, with dual-tree traversal to find all pairs within a cosine threshold.

A ball is a vector together with everything it represents: its duplicates, or an entire lower-tier tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    change_mask,
    sequence_indices,
    concat_ranges,
)
from tillhouse.llm.groups import SpanningForest

# The root covers the sphere, whose diameter is 2. Below the smallest radius, every ball is a leaf node.
COVERING_RADII = tuple(2.0 / 2**level for level in range(8))
LEAF_LEVEL = len(COVERING_RADII)
# Safety margin around the threshold, because distances derived from dot products are only accurate to about 1e-8.
DISTANCE_MARGIN = 1e-6
# Tolerance for rounding error in the cosine similarity of two unit vectors.
COSINE_TOLERANCE = 1e-15
ROWS_PER_BATCH = 128


def build_tree_layout(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors' depth-first cover tree order and, in that order, the level where each becomes a centre.

    A node's children are greedily selected centres that are more than the next radius apart and cover it within that
    radius. Its own centre is its first child, so levels are nested and a node is a range starting at its centre.
    """
    centres = np.zeros((LEAF_LEVEL + 1, len(vectors)), np.intp)
    centres[1:] = np.arange(len(vectors))
    for level, radius in enumerate(COVERING_RADII[1:], start=1):
        by_parent = np.argsort(centres[level - 1], kind="stable")
        for members in np.split(
            by_parent, np.flatnonzero(change_mask(centres[level - 1, by_parent]))[1:]
        ):
            if len(members) > 1:
                centres[level, members] = members[_greedy_net(vectors[members], radius)]
    order = np.lexsort(centres[::-1])
    return order, np.argmax(centres[:, order] == order, axis=0)


def _greedy_net(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each vector to the first centre within `radius`, or make it a new centre if there is none."""
    assignments = np.full(len(vectors), -1)
    for index in range(len(vectors)):
        if assignments[index] < 0:
            remaining = assignments[index:]
            remaining[
                (remaining < 0)
                & (vectors[index:] @ vectors[index] >= 1 - radius**2 / 2)
            ] = index
    return assignments


@dataclass(frozen=True)
class _Nodes:
    """A subset of the nodes at one level. Each is a contiguous range of balls; `parents` indexes the expanded nodes."""

    starts: np.ndarray
    sizes: np.ndarray
    parents: np.ndarray
    radii: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class CoverTree:
    """Balls with the order and levels returned by `build_tree_layout`. A ball's weight is its vector count."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def root(self) -> _Nodes:
        return self.nodes(0, np.zeros(1, np.intp), np.array([len(self.ids)]))

    def nodes(self, level: int, starts: np.ndarray, sizes: np.ndarray) -> _Nodes:
        """Return the nodes at `level` in the given ranges, with measured radii tighter than the covering radius."""
        ball_indices = concat_ranges(starts, sizes)
        node_starts = np.flatnonzero(self.levels[ball_indices] <= level)
        node_sizes = np.diff(node_starts, append=len(ball_indices))
        offsets = (
            self.vectors[ball_indices]
            - self.vectors[np.repeat(ball_indices[node_starts], node_sizes)]
        )
        radii = np.maximum.reduceat(
            np.linalg.norm(offsets, axis=1) + self.radii[ball_indices], node_starts
        )
        weights = np.add.reduceat(self.weights[ball_indices], node_starts)
        return _Nodes(
            ball_indices[node_starts],
            node_sizes,
            sequence_indices(lengths_to_bounds(sizes))[node_starts],
            radii,
            weights,
        )


def _overlap_factors(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a float32 row for each ball in two sets, such that a negative dot product rules out an overlap.

    Balls of radii a and b overlap if cosine - 1 + (a + b)^2 / 2 >= 0, which is a dot product with three extra terms.
    Near zero, the magnitudes of its terms sum to at most 4, which bounds the rounding error.
    """
    error_bound = 4 * (centres.shape[1] + 5) * float(np.finfo(np.float32).eps)
    left = np.column_stack(
        [centres, radii, np.ones_like(radii), radii**2 / 2 - 1 + error_bound]
    )
    right = np.column_stack(
        [other_centres, other_radii, other_radii**2 / 2, np.ones_like(other_radii)]
    )
    return left.astype(np.float32), right.astype(np.float32)


class DualTraversal:
    """Level-by-level traversal of two trees, or of one tree against itself.

    A node pair is pruned if its distance bounds put all vector pairs outside the threshold, and accepted if they put
    all within it. Only the remaining pairs are expanded. After the traversal:

    * `partners` counts, for each ball of either tree, the vectors in the other tree that match the entire ball;
    * `forest` has the same connectivity as the accepted pairs;
    * `undecided` holds the ids of ball pairs that can only be resolved by comparing their contents.
    """

    def __init__(
        self,
        first: CoverTree,
        other: CoverTree,
        min_cosine: float,
        forest: SpanningForest,
    ):
        self._trees = (first, other)
        self._min_cosine = min_cosine
        self._forest = forest
        self.partners = [np.zeros(len(tree.ids), np.int64) for tree in self._trees]
        rows = first.root()
        columns = other.root()
        is_candidate = np.ones((1, 1), bool)
        for level in range(LEAF_LEVEL + 1):
            if level:
                active_rows = np.flatnonzero(is_candidate.any(axis=1))
                active_columns = np.flatnonzero(is_candidate.any(axis=0))
                # Large-radius nodes have many candidates. Batch them together so they add no work for small nodes.
                active_rows = active_rows[
                    np.argsort(rows.radii[active_rows], kind="stable")
                ]
                rows = first.nodes(
                    level, rows.starts[active_rows], rows.sizes[active_rows]
                )
                columns = other.nodes(
                    level, columns.starts[active_columns], columns.sizes[active_columns]
                )
                is_candidate = is_candidate.take(
                    active_columns[columns.parents], axis=1
                )[active_rows[rows.parents]]
            self._accept((rows, columns), self._settle(rows, columns, is_candidate))
            if not is_candidate.any():
                break
        row, column = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        self.undecided = first.ids[rows.starts[row]], other.ids[columns.starts[column]]

    def _settle(
        self, rows: _Nodes, columns: _Nodes, is_candidate: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Clear pruned and accepted pairs from `is_candidate` in place, and yield the accepted pairs."""
        first, other = self._trees
        max_distance = np.sqrt(2 - 2 * self._min_cosine)
        row_centres = first.vectors[rows.starts]
        column_centres = other.vectors[columns.starts]
        left, right = _overlap_factors(
            row_centres,
            rows.radii + max_distance + DISTANCE_MARGIN,
            column_centres,
            columns.radii,
        )
        for batch_start in range(0, len(is_candidate), ROWS_PER_BATCH):
            batch = slice(batch_start, batch_start + ROWS_PER_BATCH)
            candidate_columns = np.flatnonzero(is_candidate[batch].any(axis=0))
            may_overlap = left[batch] @ right.take(candidate_columns, axis=0).T >= 0
            overlap_indices = np.flatnonzero(may_overlap.any(axis=0))
            candidate_columns = candidate_columns[overlap_indices]
            row, candidate_index = np.nonzero(
                may_overlap[:, overlap_indices] & is_candidate[batch, candidate_columns]
            )
            is_candidate[batch] = False
            cosine = (row_centres[batch] @ column_centres[candidate_columns].T)[
                row, candidate_index
            ]
            row = batch_start + row
            column = candidate_columns[candidate_index]
            distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
            radius_sum = rows.radii[row] + columns.radii[column]
            all_within_threshold = (
                distance + radius_sum <= max_distance - DISTANCE_MARGIN
            )
            accepted = np.where(
                radius_sum == 0,
                cosine >= self._min_cosine - COSINE_TOLERANCE,
                all_within_threshold,
            )
            is_candidate[row, column] = (
                ~accepted
                & (radius_sum > 0)
                & (distance - radius_sum <= max_distance + DISTANCE_MARGIN)
            )
            yield row[accepted], column[accepted]

    def _accept(
        self,
        nodes: tuple[_Nodes, _Nodes],
        pairs: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        match_counts = [np.zeros(len(side.starts), np.int64) for side in nodes]
        for pair in pairs:
            np.add.at(match_counts[0], pair[0], nodes[1].weights[pair[1]])
            np.add.at(match_counts[1], pair[1], nodes[0].weights[pair[0]])
            self._forest.add(
                *(
                    tree.ids[side.starts[indices]]
                    for tree, side, indices in zip(self._trees, nodes, pair)
                )
            )
        for tree, side, counts, partners in zip(
            self._trees, nodes, match_counts, self.partners
        ):
            starts = side.starts[counts > 0]
            sizes = side.sizes[counts > 0]
            ball_indices = concat_ranges(starts, sizes)
            partners[ball_indices] += np.repeat(counts[counts > 0], sizes)
            self._forest.add(tree.ids[ball_indices], np.repeat(tree.ids[starts], sizes))
