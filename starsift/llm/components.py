"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.arrays import splitmix64
from starsift.llm.plans import stored
from starsift.plans.sizing import join_lookup

EDGES_PER_TASK = 500_000

# Per-task output of a similarity join, emitted instead of pairs: each matched node, a root node in the same component
# and the number of documents that the node matched.
LOCAL_COMPONENTS_SCHEMA = "node long, root long, links long"


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs ``left[i], right[i]`` and return the smallest member of each node's set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def build_components_table(
    nodes: np.ndarray, root_indices: np.ndarray, link_counts: np.ndarray
) -> pa.Table:
    """Build a task's ``LOCAL_COMPONENTS_SCHEMA`` table, omitting nodes with no links."""
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[root_indices[has_links]],
            "links": link_counts[has_links],
        }
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Contract each component within a partition to a star graph rooted at the node with the lowest seeded hash."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        endpoints = np.concatenate(endpoints, axis=1).ravel()
        hashes, first_indices, inverse = np.unique(
            splitmix64(splitmix64(endpoints) + np.uint64(seed)),
            return_index=True,
            return_inverse=True,
        )
        roots = merge_roots(np.arange(len(hashes)), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {
                "node": endpoints[first_indices],
                "root": endpoints[first_indices[roots]],
                "lot": hashes[roots].astype(np.float64),
            }
        )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, label`` for each endpoint of the ``node, root`` edges, with one label per connected component.

    Edges are repartitioned evenly, regardless of their endpoints, and each task contracts its partition. A node that
    appears in several partitions connects their local roots, and those edges form the next, smaller graph. Reseeding
    the hash each iteration keeps the iteration count logarithmic even on long chains. Self-loops are ignored.
    """
    edges_df = stored(
        edges_df.filter("node != root").select("node", "root").distinct(), "edges"
    )
    levels = []
    while edge_count := edges_df.count():
        stars_df = edges_df.repartition(
            math.ceil(edge_count / edges_per_task)
        ).mapInArrow(
            partial(_contract_edges, seed=len(levels)),
            "node long, root long, lot double",
        )
        min_root = F.min(F.struct("lot", "root")).over(Window.partitionBy("node"))[
            "root"
        ]
        stars_df = stored(
            stars_df.select("node", "root", min_root.alias("label")), "stars"
        )
        levels.append(stars_df.select("node", "label").distinct())
        edges_df = (
            stars_df.filter("root != label")
            .select(F.col("label").alias("node"), "root")
            .distinct()
        )
    labels_df = levels.pop() if levels else edges_df.withColumnRenamed("root", "label")
    for level_df in reversed(levels):
        parent_labels_df = stored(labels_df.toDF("label", "above"), "labels")
        labels_df = join_lookup(
            level_df, parent_labels_df, ["label"], ["node"]
        ).selectExpr("node", "coalesce(above, label) as label")
    return labels_df


def with_components(items_df: DataFrame, local_components_df: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``leads`` to the distinct items of a similarity join.

    Each item is a ``node`` representing ``copies`` identical rows whose minimum id is ``first_id``. ``leads`` flags
    the component's representative: the item with the smallest ``first_id``, with nulls sorted last.
    """
    local_components_df = stored(local_components_df, "findings")
    degrees_df = local_components_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = (
        connected_components(local_components_df)
        .join(degrees_df, "node")
        .join(items_df.select("node", "first_id"), "node")
    )
    linked_df = stored(linked_df, "linked")
    representative = F.min(
        F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "node")
    ).alias("leader")
    representatives_df = (
        linked_df.groupBy("label")
        .agg(representative)
        .selectExpr("label", "leader.first_id as least", "leader.node as head")
    )
    linked_df = join_lookup(
        linked_df.drop("first_id"), representatives_df, ["label"], ["node"]
    )
    return items_df.join(linked_df, "node", "left").select(
        *items_df.columns,
        F.expr("copies - 1 + coalesce(links, 0) as n_links"),
        F.expr("coalesce(least, first_id) as component_id"),
        F.expr("coalesce(head, node) = node as leads"),
    )
