"""Reports on satisfaction drivers and pain points, based on the themes in the final stage.

Window functions here run over aggregates per bank and theme, never over individual reviews.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.numbers import percent
from starsift.functions.text import has_text
from starsift.operators.insights import (
    aggregate_by_bank,
    mean_of,
    get_reviews_with_theme,
)
from starsift.plans.ranking import top_per_group
from starsift.plans.sizing import broadcast_if_measured_small

TOP_THEMES = 7
TOP_PER_KIND = 2
EXAMPLES_PER_THEME = 3
TREND_MONTHS = 3


def aggregate_by_theme(final: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`~starsift.operators.insights.aggregate_by_bank` per non-null theme. Supports streaming input."""
    return aggregate_by_bank(
        final.filter("identified_theme is not null"), "identified_theme", *keys
    )


def _theme_counts(final: DataFrame) -> DataFrame:
    return aggregate_by_theme(final).selectExpr(
        "bank", "identified_theme", "tallied as review_count"
    )


def _get_top_themes(counts: DataFrame, keys: list[str], limit: int) -> DataFrame:
    ranked = top_per_group(
        counts, keys, [F.desc("review_count"), "identified_theme"], limit, "theme_rank"
    )
    return ranked.select(*keys, "theme_rank", "identified_theme", "review_count")


def theme_distribution(final: DataFrame) -> DataFrame:
    """Count reviews per bank and theme, most frequent first."""
    return _theme_counts(final).orderBy(
        "bank", F.desc("review_count"), "identified_theme"
    )


def top_themes(final: DataFrame, limit: int = TOP_THEMES) -> DataFrame:
    """Return each bank's most frequent themes, breaking ties alphabetically."""
    return _get_top_themes(_theme_counts(final), ["bank"], limit)


def theme_sentiment(final: DataFrame) -> DataFrame:
    """Return each theme's mean lexicon score, lowest first.

    A theme is a pain point if its mean is below 0, and a satisfaction driver otherwise.
    """
    # Scores that cancel out leave floating-point error, which must not affect the classification.
    denoised = F.expr("if(abs(avg_vader_score) <= 1e-12, 0D, avg_vader_score)")
    kind = F.expr(
        "case when avg_vader_score < 0 then 'pain_point' when avg_vader_score >= 0 then 'driver' end"
    )
    return (
        aggregate_by_theme(final)
        .select("bank", "identified_theme", mean_of("vader_score"))
        .withColumn("avg_vader_score", denoised)
        .withColumn("kind", kind)
        .orderBy("bank", F.asc_nulls_last("avg_vader_score"), "identified_theme")
    )


def theme_evidence(final: DataFrame) -> DataFrame:
    """Return each theme's count, share and mean score, overall (scope ``theme``) and per label (scope ``label``)."""
    scoped = (
        aggregate_by_theme(final, "vader_label")
        .selectExpr(
            "*", "stack(2, 'theme', null, 'label', vader_label) as (scope, label)"
        )
        .filter("scope = 'theme' or label is not null")
    )
    group_total = F.sum("tallied").over(Window.partitionBy("bank", "scope", "label"))
    return aggregate_by_theme(scoped, "scope", "label").select(
        "bank",
        "identified_theme",
        "scope",
        F.col("label").alias("vader_label"),
        F.col("tallied").alias("review_count"),
        percent(F.col("tallied"), group_total).alias("share_pct"),
        mean_of("vader_score"),
    )


def drivers_pain_points(final: DataFrame, limit: int = TOP_PER_KIND) -> DataFrame:
    """Return each bank's top themes among positive reviews (``kind`` driver) and negative reviews (pain_point)."""
    stack_expr = (
        "stack(2, 'driver', positive, 'pain_point', negative) as (kind, review_count)"
    )
    counts = (
        aggregate_by_theme(final)
        .selectExpr("bank", "identified_theme", stack_expr)
        .filter("review_count > 0")
    )
    return _get_top_themes(counts, ["bank", "kind"], limit)


def summarize_banks(comparison: DataFrame, ranked_themes: DataFrame) -> DataFrame:
    """Return one row per bank in ``comparison``, with its top two satisfaction drivers and pain points."""
    pivot_columns = [
        F.expr(
            f"max(identified_theme) filter (where kind = '{kind}' and theme_rank = {rank}) as {kind}_{rank}"
        )
        for kind in ("driver", "pain_point")
        for rank in (1, 2)
    ]
    metrics = comparison.select(
        "bank",
        "bank_short",
        "total_reviews",
        "avg_rating",
        "avg_vader_score",
        "pct_positive",
        "pct_negative",
    )
    return metrics.join(
        ranked_themes.groupBy("bank").agg(*pivot_columns), "bank", "left"
    )


def theme_example_reviews(
    final: DataFrame, limit: int = EXAMPLES_PER_THEME
) -> DataFrame:
    """Return the most positive and most negative reviews per bank and theme, deduplicated by text.

    Reviews are pre-filtered so that only those that can rank in the top ``limit`` are shuffled. Texts in different
    hash buckets are distinct, so the best scores of ``limit`` buckets come from ``limit`` distinct texts, and any
    review with weaker sentiment than all of them can be dropped.
    """
    keys = ["bank", "identified_theme", "vader_label"]
    candidates = (
        get_reviews_with_theme(final)
        .filter(has_text("review"))
        .filter("vader_score is not null and vader_label in ('positive', 'negative')")
        .withColumn(
            "mildness",
            F.expr("if(vader_label = 'positive', -vader_score, vader_score)"),
        )
    )
    bucket = F.pmod(F.xxhash64("review"), F.lit(4 * limit))
    cutoffs = (
        candidates.groupBy(*keys, bucket)
        .agg(F.min("mildness").alias("best"))
        .groupBy(*keys)
        .agg(F.expr(f"get(sort_array(collect_list(best)), {limit - 1}) as cutoff"))
    )
    pruned = candidates.join(broadcast_if_measured_small(cutoffs), keys).filter(
        "cutoff is null or mildness <= cutoff"
    )
    best_row = F.min(F.struct("mildness", "ingest_seq", "vader_score")).alias("first")
    deduplicated = (
        pruned.groupBy(*keys, "review").agg(best_row).select(*keys, "review", "first.*")
    )
    ranked = top_per_group(
        deduplicated, keys, ["mildness", "ingest_seq"], limit, "example_rank"
    )
    return ranked.select(*keys, "example_rank", "ingest_seq", "review", "vader_score")


def complaint_trend(final: DataFrame, lag_months: int = TREND_MONTHS) -> DataFrame:
    """Compare monthly negative review counts per bank and theme with those ``lag_months`` earlier.

    A theme appears in every month in which its bank has reviews, so complaints that have stopped show as 0.
    """
    monthly = aggregate_by_theme(final, "year_month").filter("year_month is not null")
    histories = (
        monthly.withColumn(
            "bank_months", F.collect_set("year_month").over(Window.partitionBy("bank"))
        )
        .groupBy("bank", "identified_theme")
        .agg(
            F.expr("any_value(bank_months) as bank_months"),
            F.expr(
                "map_from_entries(collect_list(struct(year_month, negative))) as history"
            ),
            F.expr("sum(negative) as total"),
        )
        .filter("total > 0")
    )
    comparison = histories.selectExpr(
        "*", "explode(bank_months) as year_month"
    ).selectExpr(
        "bank",
        "identified_theme",
        "year_month",
        "coalesce(history[year_month], 0) as negative_count",
        f"coalesce(history[add_months(year_month, -{lag_months})], 0) as earlier_count",
    )
    change_pct = percent(
        F.col("negative_count") - F.col("earlier_count"), F.col("earlier_count")
    )
    return comparison.withColumn("change_pct", change_pct)
