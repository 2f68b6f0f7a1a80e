"""Reports that compare banks by sentiment, built from the scored or final stage.

Each report scans a few columns once and pre-aggregates them, so it is not affected by data skew across banks. Results
are unrounded; rounding is applied on export.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import finite_or_null, pearson, percent, round_half_even
from starsift.functions.text import normalize_label, strip_whitespace
from starsift.plans.sizing import broadcast_if_small
from starsift.plans.tallies import (
    is_aggregated,
    per_bank_and_overall,
    aggregate_measures,
)

MODELS = ("vader", "distilbert")
LABELS = ("positive", "neutral", "negative")
STARS = (1, 2, 3, 4, 5)

_MEASURES = {
    "texts": ("review", "count(review)"),
    "ids": ("review_id", "count(review_id)"),
    **{
        f"{name}_count": (name, f"count({name})")
        for name in ("rating", "vader_score", "distilbert_score")
    },
    **{
        f"{name}_sum": (name, f"sum({name})")
        for name in ("rating", "vader_score", "distilbert_score")
    },
    **{
        label: ("vader_label", f"count_if(vader_label = '{label}')") for label in LABELS
    },
}


def prepare_insights(reviews: DataFrame) -> DataFrame:
    """Trim bank names, normalise labels, null out non-finite scores and add ``year_month``, for the columns present."""
    column_exprs = {"bank": strip_whitespace("bank")}
    for model in MODELS:
        if f"{model}_label" in reviews.columns:
            column_exprs[f"{model}_label"] = normalize_label(f"{model}_label")
        if f"{model}_score" in reviews.columns:
            column_exprs[f"{model}_score"] = finite_or_null(f"{model}_score")
    if "review_date" in reviews.columns:
        column_exprs["year_month"] = F.trunc("review_date", "month")
    return reviews.withColumns(column_exprs)


def get_reviews_with_bank(reviews: DataFrame) -> DataFrame:
    """Return prepared reviews with a non-null bank."""
    return prepare_insights(reviews.filter("bank is not null"))


def get_reviews_with_theme(final: DataFrame) -> DataFrame:
    """Return prepared reviews with a non-null bank and theme. "Other" counts as a theme."""
    return get_reviews_with_bank(final.filter("identified_theme is not null"))


def aggregate_by_bank(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute counts and sums over :func:`get_reviews_with_bank`, grouped by bank and ``group_cols``.

    Nulls in ``group_cols`` form their own groups. Reports built on this function also accept a finer-grained
    aggregate in place of review rows.
    """
    return aggregate_measures(
        df if is_aggregated(df) else get_reviews_with_bank(df),
        ["bank", *group_cols],
        _MEASURES,
    )


def mean_of(column: str) -> Column:
    """Compute ``avg_<column>`` from the sum and count in :func:`aggregate_by_bank`; null if there are no values."""
    return F.expr(f"try_divide({column}_sum, {column}_count)").alias(f"avg_{column}")


def unpivot_by_model(reviews: DataFrame, measure: str, *id_cols: str) -> DataFrame:
    """Unpivot each row into one row per ``model``, with its ``measure`` (``score`` or ``label``)."""
    stack_args = ", ".join(f"'{model}', {model}_{measure}" for model in MODELS)
    return reviews.selectExpr(
        *id_cols, f"stack({len(MODELS)}, {stack_args}) as (model, {measure})"
    )


def _label_percent(label: str) -> Column:
    return percent(F.col(label), F.col("tallied")).alias(f"pct_{label}")


def _mean_scores() -> list[Column]:
    return [mean_of(f"{model}_score").alias(f"{model}_mean") for model in MODELS]


def sentiment_by_bank(scored: DataFrame) -> DataFrame:
    """Compute both models' mean scores and the review text count per bank."""
    return aggregate_by_bank(scored).select(
        "bank", *_mean_scores(), F.col("texts").alias("total_reviews")
    )


def sentiment_by_rating(scored: DataFrame) -> DataFrame:
    """Compute both models' mean scores and the review text count per bank and star rating."""
    rating_totals = aggregate_by_bank(scored, "rating").filter("rating is not null")
    return rating_totals.select(
        "bank", "rating", *_mean_scores(), F.col("texts").alias("review_count")
    )


def label_crosstab(scored: DataFrame) -> DataFrame:
    """Count labels per bank and model, with zeros for absent labels and an ``unexpected`` column for unknown ones."""
    labels = unpivot_by_model(get_reviews_with_bank(scored), "label", "bank").filter(
        "label is not null"
    )
    label_counts = [
        F.expr(f"count_if(label = '{label}') as {label}") for label in LABELS
    ]
    return labels.groupBy("bank", "model").agg(
        *label_counts, F.count_if(~F.col("label").isin(*LABELS)).alias("unexpected")
    )


def sentiment_share(scored: DataFrame) -> DataFrame:
    """Compute each bank's percentages of the three lexicon labels, which sum to 100."""
    label_totals = (
        aggregate_by_bank(scored)
        .withColumn("tallied", F.expr(" + ".join(LABELS)))
        .filter("tallied > 0")
    )
    return label_totals.select("bank", *map(_label_percent, LABELS))


def label_agreement(scored: DataFrame) -> DataFrame:
    """Compute the two models' label agreement rate, per bank and overall. A null label counts as a disagreement."""
    subtotals = (
        prepare_insights(scored)
        .groupBy("bank")
        .agg(
            F.count("*").alias("reviews"),
            F.expr("count_if(vader_label = distilbert_label) as agreeing"),
        )
    )
    agg_exprs = [
        F.expr("coalesce(sum(reviews), 0) as review_count"),
        F.expr("coalesce(sum(agreeing), 0) as agree_count"),
        F.expr("sum(agreeing) / sum(reviews) as agreement_rate"),
    ]
    return per_bank_and_overall(subtotals, agg_exprs)


def score_correlation(scored: DataFrame) -> DataFrame:
    """Return a single row with the Pearson correlation of the two models' scores, rounded to 4 decimals."""
    pairs = prepare_insights(scored).filter(
        "vader_score is not null and distilbert_score is not null"
    )
    correlation = round_half_even(pearson("vader_score", "distilbert_score"), 4)
    return pairs.agg(F.count("*").alias("pair_count"), correlation.alias("correlation"))


def rating_sentiment_correlation(scored: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between star rating and lexicon score per bank, rounded to 4 decimals."""
    pairs = get_reviews_with_bank(scored).filter(
        "rating is not null and vader_score is not null"
    )
    return pairs.groupBy("bank").agg(
        F.count("*").alias("pair_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg("vader_score").alias("avg_vader_score"),
        round_half_even(pearson("rating", "vader_score"), 4).alias("correlation"),
    )


def score_rating_pivot(scored: DataFrame) -> DataFrame:
    """Pivot each model's mean score with banks as rows and star ratings as columns. Empty cells are null."""
    scores = unpivot_by_model(
        get_reviews_with_bank(scored).filter(F.col("rating").isin(*STARS)),
        "score",
        "bank",
        "rating",
    )
    mean_exprs = [
        F.expr(f"avg(score) filter (where rating = {rating}) as star_{rating}")
        for rating in STARS
    ]
    return scores.groupBy("model", "bank").agg(*mean_exprs)


def monthly_sentiment(scored: DataFrame) -> DataFrame:
    """Compute each bank's mean lexicon score per calendar month, omitting months without reviews."""
    monthly_totals = aggregate_by_bank(scored, "year_month").filter(
        "year_month is not null"
    )
    monthly_means = monthly_totals.select(
        "bank",
        "year_month",
        F.col("tallied").alias("review_count"),
        mean_of("vader_score"),
    )
    return monthly_means.orderBy("bank", "year_month")


def bank_comparison(final: DataFrame, registry: DataFrame) -> DataFrame:
    """Report each bank's short name, mean rating and score, review count, and positive and negative percentages.

    Percentages are relative to all of the bank's rows.
    """
    short_names = broadcast_if_small(
        registry.selectExpr("bank_name as bank", "short_name as bank_short")
    )
    return (
        aggregate_by_bank(final)
        .join(short_names, "bank", "left")
        .select(
            "bank",
            "bank_short",
            mean_of("rating"),
            mean_of("vader_score"),
            F.col("ids").alias("total_reviews"),
            _label_percent("positive"),
            _label_percent("negative"),
        )
    )


def bank_report(final: DataFrame) -> DataFrame:
    """Build the final summary for each bank, including its most frequent theme. Ties are broken alphabetically."""
    window_spec = "partition by bank order by identified_theme is null, tallied desc, identified_theme"
    top_theme = F.expr(f"first(identified_theme) over ({window_spec})")
    theme_totals = aggregate_by_bank(final, "identified_theme").withColumn(
        "top_theme", top_theme
    )
    return aggregate_by_bank(theme_totals, "top_theme").select(
        "bank",
        F.col("tallied").alias("review_count"),
        mean_of("rating"),
        _label_percent("positive"),
        _label_percent("negative"),
        "top_theme",
        mean_of("vader_score"),
    )
