"""Models trained on the reviews: sentiment from star ratings, and themes from theme-labelled reviews.

Both models are count-based. Training is a single aggregation pass rather than one pass per iteration, the result
does not depend on partitioning, and each model is a table of observed features that is applied with a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import (
    has_ethiopic,
    has_text,
    extract_lowercase_matches,
    unigrams_and_bigrams,
)
from starsift.operators.classifier import Classifier, linear_classifier, log_odds
from starsift.operators.cleaning import dedup_reviews
from starsift.operators.insights import get_reviews_with_theme
from starsift.operators.themes import NO_THEME
from starsift.plans.scratch import materialize
from starsift.plans.sizing import broadcast_if_small, join_lookup

# Matches a word in any script, or a single symbol such as an emoji.
ANY_SCRIPT_TOKEN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

# One in every N examples is held out of training as test data.
HOLD_OUT_EVERY = 5

# A feature's reliability is its smoothed precision, hits / (occurrences + UNSEEN_MISSES), which discounts rare words.
# Its vote weight is the reliability raised to a high power, so one strong predictor outweighs many weak ones.
UNSEEN_MISSES = 1.5
MIN_RELIABILITY = 0.2
VOTE_POWER = 4
FULL_VOTE = 1_000_000
SMOOTHING_VOTES = FULL_VOTE // 20


def _tokens() -> Column:
    return extract_lowercase_matches("review", ANY_SCRIPT_TOKEN)


def _extract_features(reviews: DataFrame, *keep: str, distinct: bool) -> DataFrame:
    """Explode each review into one row per unigram or bigram."""
    features = (
        F.array_distinct(unigrams_and_bigrams("tokens"))
        if distinct
        else unigrams_and_bigrams("tokens")
    )
    featurized = reviews.select(*keep, _tokens().alias("tokens")).select(
        *keep, features.alias("features")
    )
    return featurized.select(
        *keep, F.explode_outer("features").alias("feature")
    ).filter("feature is not null")


def build_sentiment_examples(raw: DataFrame, ethiopic: bool = False) -> DataFrame:
    """Return deduplicated reviews with a non-neutral rating, either with or without Ethiopic script.

    ``actual_label`` is negative for 1 or 2 stars and positive for 4 or 5. ``held_out`` marks the test examples.
    """
    label = F.expr(
        "case when rating in (1, 2) then 'negative' when rating in (4, 5) then 'positive' end"
    )
    is_eligible = (
        has_text("review") & (has_ethiopic("review") == ethiopic) & label.isNotNull()
    )
    # Ineligible rows still count when picking each id's first row, but their text is nulled to reduce the shuffle.
    candidates = raw.select(
        "ingest_seq",
        "id",
        F.when(is_eligible, F.col("review")).alias("review"),
        label.alias("actual_label"),
    )
    examples = dedup_reviews(candidates).filter("review is not null").drop("id")
    return examples.withColumn("held_out", F.col("ingest_seq") % HOLD_OUT_EVERY == 0)


def fit_sentiment(examples: DataFrame) -> DataFrame:
    """Fit Naive Bayes weights (``feature``, ``weight``) for the log-odds of a positive review, with add-one smoothing.

    There is no bias term, so the class prior is uniform regardless of class imbalance.
    """
    smoothed = [
        F.expr(f"count_if(actual_label = '{label}') + 1 as {label}")
        for label in ("positive", "negative")
    ]
    features = _extract_features(examples, "actual_label", distinct=False).groupBy(
        "feature"
    )
    counts = materialize(features.agg(*smoothed))
    neg_pos_ratio = counts.selectExpr(
        "coalesce(sum(negative) / sum(positive), 1D)"
    ).first()[0]
    return counts.select(
        "feature",
        F.log(F.col("positive") / F.col("negative") * neg_pos_ratio).alias("weight"),
    )


def trained_classifier(weights: DataFrame) -> Classifier:
    """Build a classifier for the scoring jobs from :func:`fit_sentiment` weights."""
    return linear_classifier(weights, ANY_SCRIPT_TOKEN, max_tokens=None)


def predict_sentiment(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each example's actual label, predicted label and positive-class probability."""
    scored = log_odds(examples, weights, _tokens(), keep=["ingest_seq", "actual_label"])
    return scored.withColumn(
        "p_positive", F.expr("1 / (1 + exp(-log_odds))")
    ).selectExpr(
        "ingest_seq",
        "actual_label",
        "if(p_positive >= 0.5, 'positive', 'negative') as predicted_label",
        "p_positive",
    )


def recall_per_label(predictions: DataFrame) -> DataFrame:
    """Return the example count and recall for each actual label."""
    return predictions.groupBy("actual_label").agg(
        F.count("*").alias("example_count"),
        F.expr("avg(int(predicted_label = actual_label)) as recall"),
    )


def build_theme_examples(final: DataFrame) -> DataFrame:
    """Return theme-labelled reviews with text and an id, split by ``kind``: other (no theme), held_out or training."""
    split = (
        F.when(F.col("identified_theme") == NO_THEME, "other")
        .when(F.col("review_id") % HOLD_OUT_EVERY == 0, "held_out")
        .otherwise("training")
    )
    eligible = get_reviews_with_theme(final).filter(
        has_text("review") & F.col("review_id").isNotNull()
    )
    return eligible.select(
        "ingest_seq", "bank", split.alias("kind"), "identified_theme", "review"
    )


def bank_theme_shares(training: DataFrame) -> DataFrame:
    """Return each bank's themes with their ``share`` of its training reviews."""
    counts = training.groupBy("bank", F.col("identified_theme").alias("theme")).count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("bank"))
    return counts.select("bank", "theme", share.alias("share"))


def fit_theme_votes(training: DataFrame, theme_shares: DataFrame) -> DataFrame:
    """Fit the weight (``votes``) of each unigram or bigram for each theme.

    A single bank has too few reviews, so training data is pooled across banks. Banks name their themes differently,
    so an occurrence counts against a theme only if its bank uses that theme.
    """
    precision = F.expr(
        f"sum(if(theme = identified_theme, count, 0)) / (sum(count) + {UNSEEN_MISSES}D) as reliability"
    )
    reliable_features = (
        _extract_features(training, "bank", "identified_theme", distinct=True)
        .groupBy("bank", "identified_theme", "feature")
        .count()
        .join(broadcast_if_small(theme_shares), "bank")
        .groupBy("feature", "theme")
        .agg(precision)
        .filter(F.col("reliability") >= MIN_RELIABILITY)
    )
    # Votes are integers, so their sums do not depend on summation order.
    votes = f"bigint(pow(reliability, {VOTE_POWER}) * {FULL_VOTE}) as votes"
    return reliable_features.selectExpr("feature", "theme", votes)


def suggest_themes(
    reviews: DataFrame, feature_votes: DataFrame, theme_shares: DataFrame
) -> DataFrame:
    """Add ``suggested_theme``, the bank's theme with the most votes, and ``confidence``, its smoothed vote share.

    Reviews with no votes fall back to the bank's most frequent theme and its share. Both are null for an unknown bank.
    """
    bank_themes = broadcast_if_small(
        theme_shares.groupBy("bank").agg(
            F.expr(
                "sort_array(collect_list(struct(share, theme)), false).theme as themes"
            ),
            F.max("share").alias("top_share"),
        )
    )
    # Identify themes by frequency rank within their bank. A fractional vote breaks ties for the more frequent theme.
    features = _extract_features(
        reviews.join(bank_themes, "bank"), "ingest_seq", "themes", distinct=True
    )
    predictions = (
        join_lookup(features, feature_votes, ["feature"], ["ingest_seq"], "inner")
        .selectExpr(
            "ingest_seq", "int(array_position(themes, theme)) as place", "votes"
        )
        .filter("place > 0")
        .groupBy("ingest_seq", "place")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("ingest_seq")
        .agg(
            F.expr("max_by(place, votes + 1 / (place + 1)) as elected"),
            F.expr(f"max(votes) / (sum(votes) + {SMOOTHING_VOTES}) as majority"),
        )
    )
    joined = reviews.join(predictions, "ingest_seq", "left").join(
        bank_themes, "bank", "left"
    )
    return joined.selectExpr(
        *reviews.columns,
        "element_at(themes, coalesce(elected, 1)) as suggested_theme",
        "coalesce(majority, top_share) as confidence",
    )
