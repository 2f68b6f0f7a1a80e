"""Spatial partitioning and search for an exact range self-join of low-dimensional points with integer coordinates.

A coarse grid partitions points across tasks. Each cell boundary replicates points, so the grid has only as many cells
as task sizing requires. Within a task, where pruning needs no shuffle, a k-d tree narrows down the candidate pairs.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

from starsift.llm.arrays import segment_ids, concat_ranges, splitmix64

_LEAF_SIZE = 160
_QUERY_BATCH_SIZE = 2048


def assign_grid_cells(
    points: np.ndarray, radius: float, stddev: float, halvings: int
) -> tuple[np.ndarray, ...]:
    """Return ``point_idx, cell, is_home`` for each point's home cell and the cells it is replicated to.

    The ``2 ** halvings`` cells are balanced if coordinates are normal with standard deviation ``stddev``. For two
    points within ``radius`` that have different home cells, exactly one is replicated to the other's home cell.
    """
    n_points, n_dims = points.shape
    point_idx = np.arange(n_points)
    remaining_sq = np.full(n_points, radius**2 + 1.0)
    cell = home_cell = np.zeros(n_points, np.int64)
    for axis in range(min(n_dims, halvings)):
        n_bins = 1 << len(range(axis, halvings, n_dims))
        edges = np.array(
            [
                -np.inf,
                *(NormalDist(0, stddev).inv_cdf(i / n_bins) for i in range(1, n_bins)),
                np.inf,
            ]
        )
        home_cell = (
            home_cell * n_bins + np.searchsorted(edges, points[:, axis], "right") - 1
        )
        coords = points[point_idx, axis].astype(np.float64)
        axis_radius = np.sqrt(np.maximum(remaining_sq, 0))
        first_bin = np.searchsorted(edges, coords - axis_radius, "right") - 1
        bins_spanned = np.searchsorted(edges, coords + axis_radius, "right") - first_bin
        rows = segment_ids(bins_spanned)
        bins = concat_ranges(first_bin, bins_spanned)
        gap = coords[rows] - np.clip(coords[rows], edges[bins], edges[bins + 1])
        point_idx = point_idx[rows]
        cell = cell[rows] * n_bins + bins
        remaining_sq = remaining_sq[rows] - gap**2
    # Hash each pair of cells to choose the replication direction, so replicas are spread roughly evenly.
    home_cell = home_cell[point_idx]
    mask = (cell == home_cell) | (
        (cell > home_cell) == (splitmix64(cell + home_cell) & np.uint64(1))
    )
    return point_idx[mask], cell[mask], (cell == home_cell)[mask]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, which are exact as long as the sums are integers the dtype can represent."""
    sq_distances = left @ (-2 * right).T
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right)
    return sq_distances


def _kd_tree_leaves(
    points: np.ndarray, tree_idx: np.ndarray, query_idx: np.ndarray, sq_radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each k-d tree leaf with the query points within squared distance ``sq_radius`` of its bounding box."""
    by_axis = np.ascontiguousarray(points.T)
    stack = [(tree_idx, query_idx)] if len(tree_idx) else []
    while stack:
        left, right = stack.pop()
        node_coords = by_axis.take(left, axis=1)
        deltas = by_axis.take(right, axis=1)
        deltas -= np.clip(
            deltas,
            node_coords.min(axis=1, keepdims=True),
            node_coords.max(axis=1, keepdims=True),
        )
        right = right[np.einsum("ij,ij->j", deltas, deltas) <= sq_radius]
        if len(left) <= _LEAF_SIZE:
            yield left, right
        elif len(right):
            order = np.argpartition(
                node_coords[node_coords.var(axis=1).argmax()], len(left) // 2
            )
            stack += [(child, right) for child in np.array_split(left[order], 2)]


def find_pairs_within_radius(
    points: np.ndarray, tree_idx: np.ndarray, query_idx: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of tree indices, query indices and a match matrix. Each pair within ``radius`` appears once."""
    sq_radius = math.floor(radius**2)
    sq_norms = (points**2).sum(axis=1)
    # The dot product of these terms is the squared radius minus the squared distance.
    tree_terms = np.column_stack(
        [2 * points, sq_radius - sq_norms, np.ones_like(sq_norms)]
    )
    query_terms = np.column_stack([points, np.ones_like(sq_norms), -sq_norms])
    for left, candidates in _kd_tree_leaves(points, tree_idx, query_idx, sq_radius):
        for start in range(0, len(candidates), _QUERY_BATCH_SIZE):
            right = candidates[start : start + _QUERY_BATCH_SIZE]
            within_radius = tree_terms[left] @ query_terms.take(right, axis=0).T >= 0
            matched = np.flatnonzero(within_radius.any(axis=0))
            if len(matched):
                yield left, right[matched], within_radius.take(matched, axis=1)
