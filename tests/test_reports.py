"""Tests for cleaning, themes and reports against hand-computed values, and for approximations against exact results."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift import schemas
from starsift.operators import (
    cleaning,
    distributions,
    insights,
    profiling,
    theme_reports,
    themes,
)
from starsift.queries import insights as queries
from starsift.sources.tables import table
from tests.support import assert_rows, read_report, collect_rows, run_duckdb


@pytest.fixture
def final(frame):
    """Return a factory that builds a final-stage DataFrame from lists of column values, defaulting to one bank."""

    def build(**columns):
        rows = [
            dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
        ]
        return frame(
            schemas.ANALYZED,
            [{"ingest_seq": seq, "bank": "A", **row} for seq, row in enumerate(rows)],
        )

    return build


def test_cleaning_deduplicates_before_dropping_incomplete_rows(frame):
    rows = [
        ("a", None, 5),
        ("a", "x", 5),
        ("b", "y", None),
        ("c", "z", 4),
        (None, "u", 3),
        (None, "v", 2),
    ]
    raw_df = frame(
        schemas.RAW, [(seq, *row, None, None, None) for seq, row in enumerate(rows)]
    )
    assert_rows(
        collect_rows(
            cleaning.clean_reviews(raw_df, frame(schemas.TRANSLATIONS, [])), "review"
        ),
        [("z",), ("u",)],
    )
    assert collect_rows(cleaning.cleaning_audit(raw_df)) == [(6, 2, 2, 2)]


def test_theme_rules_match_substrings_in_priority_order(frame, texts):
    rules = [
        ("Alder Bank", 2, "Looks", ["design", "NICE"]),
        ("Alder Bank", 1, "Access", ["otp", "sign"]),
    ]
    actual = themes.explain_themes(
        texts(["Nice DESIGN", "NICE", None]), frame(schemas.THEME_RULES, rules)
    )
    assert_rows(
        collect_rows(
            actual, "ingest_seq", "identified_theme", "priority", "matched_keyword"
        ),
        [(0, "Access", 1, "sign"), (1, "Other", None, None), (2, "Other", None, None)],
    )


def test_score_summary_and_box_plot_stats(final):
    summary = distributions.score_summary(
        final(vader_score=[1.0, 2.0, 4.0, 5.0, float("nan")])
    )
    expected = [
        ("vader", 4, 3.0, (10 / 3) ** 0.5, 1.0, 1.75, 3.0, 4.25, 5.0),
        ("distilbert", 0, *[None] * 7),
    ]
    assert_rows(summary, expected)
    assert_rows(
        distributions.compute_box_plot_stats(
            final(rating=[1, 4, 4, 5, 5, 5, 5]), "rating"
        ),
        [("A", 7, 4, 5, 5, 4, 5, 1)],
    )


def test_histogram_includes_upper_edge_and_expands_zero_width_range(final):
    histogram = distributions.score_histogram(
        final(vader_score=[-1.0, 1.0], distilbert_score=[0.5, 0.5])
    )
    nonempty_bins = collect_rows(
        histogram.filter("review_count > 0"),
        "model",
        "bin",
        "bin_start",
        "review_count",
    )
    assert_rows(
        nonempty_bins,
        [
            ("vader", 1, -1.0, 1),
            ("vader", 30, 0.933333333, 1),
            ("distilbert", 16, 0.5, 2),
        ],
    )


def test_score_density_matches_exact_kde_including_tails(final):
    scores = np.concatenate([np.random.default_rng(1).normal(0.8, 0.02, 5000), [-1.0]])
    actual = distributions.score_density(
        final(vader_score=scores.tolist(), distilbert_score=[0.5] * len(scores))
    )
    bandwidth = scores.std(ddof=1) * len(scores) ** -0.2
    distances = (
        np.linspace(scores.min(), scores.max(), 200)[:, None] - scores
    ) / bandwidth
    exact_kde = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    expected = [
        ("vader", point, float(density * (density >= 1e-12)))
        for point, density in enumerate(exact_kde)
    ]
    assert_rows(collect_rows(actual, "model", "point_no", "density"), expected)


def test_null_labels_count_as_disagreement(final):
    reviews = final(
        vader_label=["positive", "neutral", None, "Negative "],
        distilbert_label=["positive", "positive", None, "negative"],
    )
    assert_rows(
        insights.label_agreement(reviews),
        [("bank", "A", 4, 2, 0.5), ("all", None, 4, 2, 0.5)],
    )


def test_theme_ties_are_broken_alphabetically(final):
    reviews = final(
        identified_theme=["b", "a", "b", "a", None, None, None],
        vader_label=["negative"] * 7,
    )
    assert insights.bank_report(reviews).first().top_theme == "a"
    expected = [("A", "pain_point", 1, "a", 2), ("A", "pain_point", 2, "b", 2)]
    assert_rows(theme_reports.drivers_pain_points(reviews), expected)


def test_trend_reports_100_percent_drop_when_complaints_stop(final):
    january = datetime.date(2025, 1, 1)
    april = datetime.date(2025, 4, 1)
    reviews = final(
        identified_theme=["Access", "Other"],
        vader_label=["negative", "positive"],
        review_date=[january, april],
    )
    expected = [
        ("A", "Access", january, 1, 0, None),
        ("A", "Access", april, 0, 1, -100.0),
    ]
    assert_rows(theme_reports.complaint_trend(reviews), expected)


def test_reports_are_exported_rounded_and_returned_unrounded(
    spark, awkward_dir, tmp_path
):
    returned = (
        queries.bank_report(spark, awkward_dir, str(tmp_path))
        .filter("bank = 'Alder Bank'")
        .first()
    )
    exported = next(
        row
        for row in read_report(tmp_path, "bank_report")
        if row["bank"] == "Alder Bank"
    )
    for column, digits in {
        "avg_rating": 2,
        "pct_positive": 1,
        "avg_vader_score": 3,
    }.items():
        assert (
            float(exported[column])
            == round(returned[column], digits)
            != returned[column]
        )


def test_approx_distinct_is_exact_at_low_cardinality(spark, awkward_dir):
    counts_sql = "count(*), count(DISTINCT id), count(DISTINCT review) FROM raw_reviews"
    sql = f"SELECT 'all', NULL, {counts_sql} UNION ALL SELECT 'bank', bank, {counts_sql} WHERE bank NOTNULL GROUP BY bank"
    estimates = profiling.approx_distinct_reviews(
        table(spark, awkward_dir, "raw_reviews")
    )
    assert_rows(estimates, run_duckdb(awkward_dir, sql)[1])


def test_approx_distinct_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    raw_df = spark.range(300_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 'A', 'B') as bank",
        "string(id % 90000) as review",
        "string(id) as id",
    )
    estimates = collect_rows(
        profiling.approx_distinct_reviews(raw_df), "bank", "approx_ids", "approx_texts"
    )
    exact_counts = {
        "A": (100_000, 30_000),
        "B": (200_000, 60_000),
        None: (300_000, 90_000),
    }
    assert {
        bank: pytest.approx(tuple(counts), rel=0.03) for bank, *counts in estimates
    } == exact_counts
    estimates_with_duplicates = profiling.approx_distinct_reviews(
        raw_df.unionAll(raw_df).repartition(5)
    )
    assert_rows(
        collect_rows(estimates_with_duplicates, "bank", "approx_ids", "approx_texts"),
        estimates,
    )


def test_approx_quantile_rank_error_is_within_one_percent(final):
    rng = random.Random(8)
    scores = {
        "A": [rng.betavariate(0.3, 0.3) for _ in range(20_000)],
        "B": [0.4],
        "C": [0.1, 0.2, 0.2, 0.9],
    }
    banks = [bank for bank, values in scores.items() for _ in values]
    reviews = final(
        bank=banks + ["A", None],
        distilbert_score=sum(scores.values(), []) + [float("nan"), 0.5],
    )
    actual = distributions.approx_score_quantiles(
        reviews.repartition(7, F.rand(1))
    ).collect()
    assert len(actual) == 15
    for bank, pct, count, estimate in actual:
        values = scores[bank]
        assert count == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= count * (pct + 1) / 100
        assert sum(value <= estimate for value in values) >= count * (pct - 1) / 100
