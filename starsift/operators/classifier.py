"""Binary sentiment classification with a caller-supplied model.

A prediction consists of a ``model_label`` (``positive`` or ``negative``) and a ``model_score``: the confidence, negated
for a negative review. Both are null for a null review.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.text import extract_lowercase_matches
from starsift.plans.folding import sum_per_review
from starsift.plans.sizing import build_lookup


class Classifier(Protocol):
    """A callable that returns each review's ``keep`` columns and prediction. ``keep`` must include ``ingest_seq``."""

    def __call__(
        self, reviews: DataFrame, keep: Sequence[str] = ("ingest_seq",)
    ) -> DataFrame: ...


# Takes a batch of texts and returns a label and a confidence for each.
Predict = Callable[[list[str]], Sequence[tuple[str, float]]]

BATCH_SIZE = 16
MAX_TOKENS = 512
BIAS_FEATURE = "[bias]"
ASCII_TOKEN = "[a-z0-9]+"


def signed_score(label: Column, confidence: Column) -> Column:
    """Return the confidence, negated unless the label is positive, to match the sign convention of lexicon scores."""
    is_positive = F.lower(label) == "positive"
    return F.when(is_positive, confidence).when(~is_positive, -confidence)


def explode_bigrams(
    reviews: DataFrame, tokens: Column, keep: Sequence[str]
) -> DataFrame:
    """Return one row per token with its ``position``, ``word`` and ``pair`` (the bigram starting at that token).

    The last token has no bigram, so its ``pair`` is the bias feature. A text without tokens gets only the bias row.
    ``word`` and ``pair`` are null for a null review.
    """
    bigram_expr = f"if(tokens is null, null, coalesce(word || ' ' || get(tokens, position + 1), '{BIAS_FEATURE}')) as pair"
    tokenized = reviews.select(*keep, tokens.alias("tokens"))
    words = tokenized.selectExpr("*", "posexplode_outer(tokens) as (position, word)")
    return words.selectExpr(*keep, "position", "word", bigram_expr)


def _broadcast_log_odds(tokens: Column, weights: DataFrame) -> Column:
    """Compute the log-odds of a token array using broadcast weights, with one lookup per distinct feature per batch."""
    table = weights.dropna().toArrow()
    broadcast_weights = weights.sparkSession.sparkContext.broadcast(
        dict(zip(*(column.to_pylist() for column in table.columns)))
    )

    def look_up_weights(features: pa.Array) -> np.ndarray:
        encoded = features.dictionary_encode()
        feature_weights = map(
            broadcast_weights.value.get,
            encoded.dictionary.to_numpy(zero_copy_only=False),
            repeat(0.0),
        )
        return np.fromiter(feature_weights, float)[encoded.indices.to_numpy()]

    @F.arrow_udf("double")
    def add_weights(token_lists: pa.Array) -> pa.Array:
        words = token_lists.flatten()
        review_indices = pc.list_parent_indices(token_lists).to_numpy()
        same_review = review_indices[1:] == review_indices[:-1]
        bigrams = pc.binary_join_element_wise(
            words[:-1], words[1:], pa.scalar(" ", words.type)
        ).filter(same_review)
        total = np.full(
            len(token_lists), broadcast_weights.value.get(BIAS_FEATURE, 0.0)
        )
        total += np.bincount(review_indices, look_up_weights(words), len(token_lists))
        total += np.bincount(
            review_indices[1:][same_review], look_up_weights(bigrams), len(token_lists)
        )
        return pc.if_else(token_lists.is_valid(), total, None)

    return add_weights(tokens)


def log_odds(
    reviews: DataFrame, weights: DataFrame, tokens: Column, keep: Sequence[str]
) -> DataFrame:
    """Return each review's ``keep`` columns and ``log_odds``: the bias plus its unigram and bigram weights.

    If ``keep`` includes the review text and the model is small enough to broadcast, reviews are scored row by row.
    Otherwise the tokens are joined to the model, using a salted join for a large model to avoid skew on common words.
    """
    model = build_lookup(weights.select("feature", "weight"))
    if model.is_broadcast and "review" in keep:
        return reviews.select(
            *keep, _broadcast_log_odds(tokens, model.table).alias("log_odds")
        )
    features = explode_bigrams(reviews, tokens, keep)
    for feature in ("word", "pair"):
        features = model.renamed(feature, f"{feature}_weight").join_to(
            features, [feature], ["ingest_seq"]
        )
    contribution_expr = "coalesce(word_weight, 0D) + coalesce(pair_weight, 0D) as part"
    contributions = features.selectExpr(
        *keep, "position", "pair is not null as is_text", contribution_expr
    )
    totals = sum_per_review(
        reviews, contributions, [*keep, "is_text"], side_by_side=False
    )
    return totals.selectExpr(*keep, "if(is_text, total, null) as log_odds")


def linear_classifier(
    weights: DataFrame,
    token_pattern: str = ASCII_TOKEN,
    max_tokens: int | None = MAX_TOKENS,
) -> Classifier:
    """Build a logistic regression classifier from a table of ``feature`` and ``weight``.

    ``token_pattern`` and ``max_tokens`` must match the tokenization and input length that the model was built for.
    """

    def classify(
        reviews: DataFrame, keep: Sequence[str] = ("ingest_seq",)
    ) -> DataFrame:
        tokens = extract_lowercase_matches("review", token_pattern)
        scored = log_odds(
            reviews,
            weights,
            tokens if max_tokens is None else F.slice(tokens, 1, max_tokens),
            keep,
        )
        label = F.expr(
            "case when isnan(log_odds) then raise_error('the model weights add up to NaN for review ' || ingest_seq)"
            " when log_odds >= 0 then 'positive' when log_odds < 0 then 'negative' end"
        )
        labelled = scored.select("*", label.alias("model_label"))
        score = signed_score(
            F.col("model_label"), F.expr("1 / (1 + exp(-abs(log_odds)))")
        )
        return labelled.select(*keep, "model_label", score.alias("model_score"))

    return classify


def batch_classifier(
    load_model: Callable[[], Predict],
    batch_size: int = BATCH_SIZE,
    skip_failures: bool = False,
) -> Classifier:
    """Build a classifier that runs batch inference with any Python model.

    ``load_model`` runs once per task, and the model receives at most ``batch_size`` texts per call. Within each Arrow
    batch, texts are deduplicated, then sorted by length to reduce padding. A prediction error fails the job. With
    ``skip_failures`` it is logged instead, and only the texts that cause it get null predictions.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")

    def predict_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = None
        for batch in batches:
            predict, reviews = predict or load_model(), batch["_text"].to_pylist()
            texts = sorted(set(reviews) - {None}, key=lambda text: (len(text), text))
            predictions = []
            for start in range(0, len(texts), batch_size):
                predictions += _predict_and_validate(
                    predict, texts[start : start + batch_size], skip_failures
                )
            predictions_by_text = dict(zip(texts, predictions))
            row_predictions = [
                predictions_by_text.get(text, (None, None)) for text in reviews
            ]
            prediction_array = pa.array(
                row_predictions,
                pa.struct([("label", pa.string()), ("confidence", pa.float64())]),
            )
            yield batch.drop_columns("_text").append_column(
                "_verdict", prediction_array
            )

    def classify(
        reviews: DataFrame, keep: Sequence[str] = ("ingest_seq",)
    ) -> DataFrame:
        texts = reviews.selectExpr(*keep, "review as _text")
        prediction_type = (
            StructType().add("label", "string").add("confidence", "double")
        )
        predictions = texts.mapInArrow(
            predict_all, texts.schema[:-1].add("_verdict", prediction_type)
        )
        score = signed_score(F.col("_verdict.label"), F.col("_verdict.confidence"))
        return predictions.select(
            *keep,
            F.lower("_verdict.label").alias("model_label"),
            score.alias("model_score"),
        )

    return classify


def _predict_and_validate(
    predict: Predict, texts: list[str], skip_failures: bool
) -> list[tuple]:
    try:
        predictions = [
            (label, float(confidence)) for label, confidence in predict(texts)
        ]
        if len(predictions) != len(texts):
            raise ValueError(
                f"the model gave {len(predictions)} verdicts for {len(texts)} texts"
            )
        for label, confidence in predictions:
            if (
                label.lower() not in ("positive", "negative")
                or not 0 <= confidence <= 1
            ):
                raise ValueError(
                    f"the model gave the verdict {label!r} with confidence {confidence}"
                )
        return predictions
    except Exception as error:
        if not skip_failures:
            raise
        if len(texts) > 1:
            return [
                prediction
                for text in texts
                for prediction in _predict_and_validate(predict, [text], skip_failures)
            ]
        logging.getLogger(__name__).warning(
            "a review was left without a verdict: %r", error
        )
        return [(None, None)]
