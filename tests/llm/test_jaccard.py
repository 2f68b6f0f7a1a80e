"""Tests for the Jaccard similarity join and connected components against a brute-force reference."""

import itertools
import random
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import pytest

from starsift.llm import jaccard
from starsift.llm.components import connected_components
from starsift.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm.corpora import EDGE_CASE_ROWS, edited, generate_text, min_component_ids
from tests.support import assert_rows, collect_rows


def brute_force_clusters(rows, width, threshold):
    shingle_sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(itertools.chain(*edges))
    return [
        (ids[i], len(shingle_sets[i]), min_id, degrees[i])
        for i, min_id in enumerate(min_component_ids(ids, edges))
    ]


def make_near_duplicates():
    """Build near-duplicate clusters of varying size, with similarities around the thresholds.

    Also includes a chain of successive edits, short texts and a passage shared by many documents.
    """
    texts = [
        edited(generate_text(cluster, 40 + 9 * cluster), i, i % 5)
        for cluster in range(12)
        for i in range(cluster)
    ]
    texts += [edited(generate_text(99, 120), i, i % 4) for i in range(150)]
    texts += list(
        itertools.accumulate(
            range(25),
            lambda text, seed: edited(text, seed, 1),
            initial=generate_text(98, 100),
        )
    )
    texts += [
        generate_text(97, 60) + " " + generate_text(seed, seed % 30)
        for seed in range(100, 160)
    ]
    texts += [
        "One",
        "ONE",
        "one two",
        "one\ttwo\n",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a",
    ]
    return [(1000 - i, text, "web") for i, text in enumerate(texts)] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "width, threshold, shard_bytes", [(3, 0.9, 8 << 20), (5, 0.8, 150_000)]
)
def test_clusters_match_brute_force(documents, width, threshold, shard_bytes):
    rows = make_near_duplicates()
    assert_rows(
        jaccard_components(documents(rows), width, threshold, shard_bytes),
        brute_force_clusters(rows, width, threshold),
    )


@pytest.mark.usefixtures("losing_executors")
def test_clusters_are_correct_after_shuffle_output_loss(documents):
    rows = make_near_duplicates()
    assert_rows(
        jaccard_components(documents(rows), shard_bytes=1 << 20),
        brute_force_clusters(rows, 5, 0.8),
    )


def test_candidate_filters_keep_pairs_at_threshold(documents, without_broadcasts):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmn", k=rng.randint(1, 9))), None)
        for doc_id in range(250)
    ]
    assert_rows(
        jaccard_components(documents(rows), 1, 0.75, 300_000),
        brute_force_clusters(rows, 1, 0.75),
    )


def test_keeps_exactly_one_row_per_cluster(documents):
    docs = documents(
        [
            *EDGE_CASE_ROWS,
            (9, generate_text(4) + " more", "c"),
            (0, generate_text(5).upper().replace("É", "é"), "c"),
        ]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(collect_rows(deduped_df, "doc_id")) == Counter(
        (i,) for i in (1, 2, 3, None, 4, 5, 6, 0, -7, 8, None)
    )
    assert set(collect_rows(deduped_df)) <= set(collect_rows(docs))


def test_merging_large_near_duplicate_cluster_preserves_connectivity(documents):
    large_cluster = [
        (2000 + i, edited(generate_text(96, 100), i, 1 + i % 7 // 3), "web")
        for i in range(700)
    ]
    rows = [
        row for row in make_near_duplicates() if row[0] and row[0] > 100
    ] + large_cluster
    expected = {(min_id,) for _, _, min_id, _ in brute_force_clusters(rows, 5, 0.8)}
    with patch.object(jaccard, "_tie_crowds", wraps=jaccard._tie_crowds) as merge_spy:
        assert_rows(
            collect_rows(
                drop_near_duplicates(documents(rows), shard_bytes=120_000), "doc_id"
            ),
            list(expected),
        )
    assert merge_spy.called


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_empty_input_and_blank_texts(documents, texts):
    assert_rows(
        jaccard_components(documents(texts)),
        [(doc_id, 0, doc_id, 0) for doc_id in range(len(texts))],
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(-1, -i) for i in range(2, 100)]
        + [(500, 501), (501, 500), (7, 7)]
    )
    labels = dict(
        collect_rows(
            connected_components(
                spark.createDataFrame(edges, "node long, root long"), 40
            )
        )
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }
    assert components == {
        frozenset(range(151)),
        frozenset(range(-99, 0)),
        frozenset((500, 501)),
    }
