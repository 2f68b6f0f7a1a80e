"""Tests for grid partitioning and k-d tree radius search against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from starsift.llm.range_join import find_pairs_within_radius, assign_grid_cells


def normal_points(n_points, n_dims, std_dev):
    return np.rint(
        np.random.default_rng(n_dims).normal(0, std_dev, (n_points, n_dims))
    ).astype(np.float32)


def pairwise_within_radius(points, radius):
    return sum((coords[:, None] - coords) ** 2 for coords in points.T) <= radius**2


@pytest.mark.parametrize(
    "axes, halvings, reach", [(1, 4, 3), (3, 0, 5), (3, 7, 5), (8, 5, 25), (8, 11, 25)]
)
def test_grid_compares_each_pair_within_radius_in_exactly_one_cell(
    axes, halvings, reach
):
    points = normal_points(500, axes, 10)
    point_ids, cell_ids, is_primary = assign_grid_cells(points, reach, 10, halvings)
    assert point_ids[is_primary].tolist() == list(range(len(points)))
    primary_cells = cell_ids[is_primary]
    replicas = np.zeros((len(points), 2**halvings), int)
    np.add.at(replicas, (point_ids[~is_primary], cell_ids[~is_primary]), 1)
    pair_counts = (
        replicas[:, primary_cells]
        + replicas[:, primary_cells].T
        + (primary_cells[:, None] == primary_cells)
    )
    assert (pair_counts[pairwise_within_radius(points, reach)] == 1).all()


def test_cells_are_balanced_with_low_replication():
    points = normal_points(20_000, 8, 128)
    cell_sizes = np.bincount(assign_grid_cells(points, 117, 128, halvings=8)[1])
    assert (
        len(cell_sizes) == 256
        and cell_sizes.max() < 2 * cell_sizes.mean()
        and cell_sizes.sum() < 17 * len(points)
    )


@pytest.mark.parametrize("reach", [0, 5, 100])
def test_returns_each_pair_within_radius_once(reach):
    points = normal_points(3000, 4, 10)
    left_ids = np.arange(700)
    right_ids = np.arange(300, 3000)
    pair_counts = np.zeros((3000, 3000), np.int8)
    for left, right, within_radius in find_pairs_within_radius(
        points, left_ids, right_ids, reach
    ):
        pair_counts[np.ix_(left, right)] += within_radius
    expected = pairwise_within_radius(points, reach)[:700, 300:]
    assert (
        pair_counts[:700, 300:] == expected
    ).all() and pair_counts.sum() == expected.sum()


def test_returns_no_pairs_when_either_side_is_empty():
    points = normal_points(400, 2, 10)
    empty_ids = np.arange(0)
    assert not list(find_pairs_within_radius(points, empty_ids, np.arange(400), 5))
    assert not list(find_pairs_within_radius(points, np.arange(400), empty_ids, 5))
