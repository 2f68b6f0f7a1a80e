"""Tests for mixing targets, checked with exact fractions, and for the guarantees of systematic sampling."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from starsift.llm.mixing import Mixture, mix_documents, mixing_plan
from starsift.llm.plans import with_exclusive_prefix_sum
from tests.llm.corpora import EDGE_CASE_ROWS, split_words
from tests.support import assert_rows, collect_rows

MIXTURE = Mixture((5, 2, 1), volume=1.5, max_epochs=2)


def skewed_rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "😀", "\uff5e", "", None], [30, 10, 10, 10, 2, 5, 20], k=900
    )
    return [
        (100 + i, "w " * rng.randint(0, 300), source)
        for i, source in enumerate(sources)
    ] + EDGE_CASE_ROWS[:10]


def exact_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while capped := [
        name
        for name in weights
        if remaining * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name], remaining = 2 * sizes[name], remaining - 2 * sizes[name]
            del weights[name]
    return targets | {
        name: remaining * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def test_every_source_meets_its_target_within_one_document(documents):
    rows = skewed_rows() + [(0, None, "wordless")]
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = exact_targets(sizes)
    plan = mixing_plan(documents(rows), MIXTURE).collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_rows([tuple(row[:4]) for row in plan], expected)
    for row in plan:
        rate = row.target / (row.source_size or 1)
        assert (
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 2
            and row.taken == row.copies * row["size"]
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 300 for source, target in targets.items()
    )


def test_sample_depends_on_seed_but_not_partitioning(documents, without_broadcasts):
    rows = skewed_rows()
    baseline = Counter(collect_rows(mixing_plan(documents(rows, 1), MIXTURE)))
    assert baseline == Counter(
        collect_rows(mixing_plan(documents(rows[::-1], 5), MIXTURE))
    )
    assert baseline != Counter(
        collect_rows(mixing_plan(documents(rows), Mixture((5, 2, 1), 1.5, 2, seed=1)))
    )


@pytest.mark.parametrize(
    "rows", [skewed_rows()[:200], EDGE_CASE_ROWS, []], ids=["plain", "odd", "empty"]
)
def test_document_copy_counts_match_plan(documents, rows):
    docs = documents(rows)
    expected = [
        (row.doc_id, row.source)
        for row in mixing_plan(docs, MIXTURE).collect()
        for _ in range(row.copies)
    ]
    mixed_df = mix_documents(docs, MIXTURE)
    assert_rows(collect_rows(mixed_df, "doc_id", "source"), expected)
    assert mixed_df.dtypes == docs.dtypes and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs)
    )


def test_named_weights_with_unreachable_volume_are_capped_at_max_epochs(documents):
    docs = documents([(1, "a b", "books"), (2, "c", None), (3, "d e f", "spam")])
    plan = mixing_plan(docs, Mixture({"books": 1, None: 3}, volume=10, max_epochs=3))
    assert_rows(
        collect_rows(plan, "doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 3.0, 3), (3, 0.0, 0)],
    )


def test_distributed_prefix_sums_match_sequential_sums(spark):
    df = spark.range(200).selectExpr(
        "id", "id % 2 as line", "id div 50 as upper", "id div 7 as lower", "id as value"
    )
    result_df = with_exclusive_prefix_sum(
        df, "line", ["upper", "lower"], ["id"], "value", "before"
    )
    assert_rows(
        collect_rows(result_df, "id", "before"),
        [(i, sum(range(i % 2, i, 2))) for i in range(200)],
    )
