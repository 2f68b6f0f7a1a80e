"""Sentiment scoring of reviews with both the lexicon and a classifier."""

from pyspark.sql import DataFrame

from starsift.operators.classifier import Classifier
from starsift.operators.lexicon import lexicon_verdicts


def with_sentiment(
    reviews: DataFrame,
    lexicon: DataFrame,
    classifier: Classifier,
    phrase_rules: bool = False,
) -> DataFrame:
    """Add the lexicon's ``vader_score`` and ``vader_label``, and the classifier's prediction.

    The stage files store the prediction as ``distilbert_label`` and ``distilbert_score`` regardless of the classifier
    used. Each row is scored independently, so the reviews are read once and are not shuffled.
    """
    lexicon_scored = lexicon_verdicts(
        reviews, lexicon, phrase_rules, keep=reviews.columns
    )
    scored = classifier(lexicon_scored, keep=lexicon_scored.columns)
    return scored.withColumnsRenamed(
        {"model_label": "distilbert_label", "model_score": "distilbert_score"}
    )
