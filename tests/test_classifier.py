"""Test user-supplied classifiers."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from starsift import schemas
from starsift.operators.classifier import batch_classifier, linear_classifier
from starsift.operators.transformer import transformer_predictor
from tests.support import assert_rows


def confidence(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))


def test_linear_model_counts_unigrams_and_bigrams_up_to_max_length(frame, texts):
    weights_df = frame(
        schemas.MODEL_WEIGHTS,
        [("[bias]", 0.5), ("good", 1.0), ("not good", -4.0), ("meh", -0.5)],
    )
    reviews_df = texts(
        ["GOOD, good", "not... good", "meh", "", None, "x " * 511 + "not good"]
    )
    assert_rows(
        linear_classifier(weights_df)(reviews_df),
        [
            (0, "positive", confidence(2.5)),
            (1, "negative", -confidence(2.5)),
            (2, "positive", 0.5),
            (3, "positive", confidence(0.5)),
            (4, None, None),
            (5, "positive", confidence(0.5)),
        ],
    )


def test_nan_weights_raise_error(frame, texts):
    weights_df = frame(schemas.MODEL_WEIGHTS, [("good", float("nan"))])
    with pytest.raises(Exception, match="NaN"):
        linear_classifier(weights_df)(texts(["good"])).collect()


def test_batch_classifier_limits_batch_size_and_returns_signed_scores(texts):
    def load_model():
        def predict(batch):
            assert 0 < len(batch) <= 3
            return [
                ("NEGATIVE" if "bad" in text else "POSITIVE", 0.5 + len(text) / 100)
                for text in batch
            ]

        return predict

    reviews = ["bad", None, "bad", "", *["g" * length for length in range(1, 12)]]
    expected = [(0, "negative", -0.53), (1, None, None), (2, "negative", -0.53)]
    expected += [(3 + length, "positive", 0.5 + length / 100) for length in range(12)]
    assert_rows(batch_classifier(load_model, batch_size=3)(texts(reviews)), expected)


@pytest.mark.parametrize(
    "answer", [None, [], [("POSITIVE", float("nan"))], [("LABEL_1", 0.9)]]
)
def test_invalid_model_output_fails_job(texts, answer):
    with pytest.raises(Exception, match="TypeError|the model gave"):
        batch_classifier(lambda: lambda batch: answer)(texts(["good"])).collect()


def test_skip_failures_returns_null_only_for_failed_reviews(texts):
    def load_model():
        return lambda batch: [("POSITIVE", 1 / len(text)) for text in batch]

    predictions_df = batch_classifier(load_model, skip_failures=True)(
        texts(["a", "", "ab"])
    )
    assert_rows(
        predictions_df, [(0, "positive", 1.0), (1, None, None), (2, "positive", 0.5)]
    )


def test_transformer_input_is_padded_and_truncated():
    tokenizer = Tokenizer(
        models.WordLevel({"[PAD]": 0, "[UNK]": 1, "good": 2, "bad": 3}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()

    def run(_, inputs):
        """Simulate a model whose logits would be affected by unmasked padding."""
        logits = (
            np.array([-9.0, 0.0, 1.0, -1.0])[inputs["input_ids"]]
            * inputs["attention_mask"]
        ).sum(axis=1)
        return [np.stack([np.zeros_like(logits), logits], axis=1)]

    input_specs = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    predict = transformer_predictor(
        SimpleNamespace(get_inputs=lambda: input_specs, run=run),
        tokenizer,
        ["NEG", "POS"],
        4,
    )
    assert predict(["good", "bad bad", "good good x x bad bad bad"]) == [
        ("POS", pytest.approx(confidence(1))),
        ("NEG", pytest.approx(confidence(2))),
        ("POS", pytest.approx(confidence(2))),
    ]
