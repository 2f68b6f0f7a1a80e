"""Tests for the pigeonhole similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from starsift.llm.embeddings import embedding_classes
from tests.llm.corpora import min_component_ids
from tests.support import assert_rows


@pytest.fixture
def vectors(frame):
    def build_df(rows, element_type=FloatType()):
        schema = (
            StructType()
            .add("vec_id", "long")
            .add("embedding", ArrayType(element_type))
            .add("vector", "string")
        )
        return frame(schema, [(*row, "clash") for row in rows]).repartition(3)

    return build_df


def check_clusters(vectors, dimensions, threshold, tile_vectors):
    """Compare clusters with brute force on vectors whose cosine similarities straddle the threshold.

    The data includes exact duplicates and one skewed cluster holding a third of the rows.
    """
    rng = np.random.default_rng(dimensions)
    centres = rng.standard_normal((60, dimensions))[
        np.r_[rng.integers(0, 60, 400), [0] * 200]
    ]
    points = (
        centres + rng.standard_normal(centres.shape) * np.sqrt(1 / threshold - 1)
    ).astype(np.float32)
    points = np.concatenate([points, points[:20], points[:5] * 4])
    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(points), dtype=bool
    )
    ids = rng.permutation(len(points)).tolist()
    min_ids = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = [
        (vec_id, int(row.sum()), min_id, vec_id == min_id)
        for vec_id, row, min_id in zip(ids, adjacency, min_ids)
    ]
    assert_rows(
        embedding_classes(vectors(zip(ids, points.tolist())), threshold, tile_vectors),
        expected,
    )


@pytest.mark.parametrize(
    "dimensions, threshold, tile_vectors",
    [(64, 0.95, 16_384), (13, 0.9, 40), (300, 0.95, 400)],
)
def test_clusters_match_brute_force(vectors, dimensions, threshold, tile_vectors):
    check_clusters(vectors, dimensions, threshold, tile_vectors)


def test_tiled_cells_count_each_edge_once(vectors, without_broadcasts):
    check_clusters(vectors, 64, 0.95, 100)


def test_uses_exact_cosine_within_quantisation_error_of_threshold(vectors):
    rng = np.random.default_rng(1)
    rows = []
    expected = []
    for pair in range(60):
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        degree = pair % 2
        cosine = 0.95 + (1 if degree else -1) * 10.0 ** -(3 + pair // 6)
        rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, base.tolist()), (2 * pair + 1, rotated.tolist())]
        expected += [
            (2 * pair, degree, 2 * pair, True),
            (2 * pair + 1, degree, 2 * pair + 1 - degree, not degree),
        ]
    assert_rows(
        embedding_classes(vectors(rows, DoubleType()), 0.95, tile_vectors=20), expected
    )


def test_edge_case_vectors(vectors):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1e300, 0.0]),
        (11, [1e-300, 0.0]),
        (None, [1.0, 0.01]),
        (12, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (13, [0.0, 1.0]),
        (13, [0.0, 1.0]),
        (None, [-1.0, 0.0]),
        (14, [2.0]),
        (15, [3.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 12, None)
    ] + [(13, 1, 13, True)] * 2
    expected += [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (None, 2, 10, False),
        (14, 1, 14, True),
        (15, 1, 14, False),
    ]
    assert_rows(embedding_classes(vectors(rows, DoubleType())), expected)


def test_empty_input(vectors):
    assert embedding_classes(vectors([])).collect() == []
