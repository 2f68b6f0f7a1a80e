"""Tests for trained models, evaluated by accuracy on held-out reviews. The small corpora are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from starsift import schemas
from starsift.jobs.train import model_path, train_sentiment
from starsift.operators import training
from starsift.queries import sentiment, themes
from starsift.sources.stages import read_stage
from tests import awkward
from tests.support import assert_rows, data_dir, collect_rows, run_duckdb

ETHIOPIC_WORDS = {
    5: ["ጥሩ", "ፈጣን", "ምርጥ"],
    1: ["መጥፎ", "ቀርፋፋ", "ብልሽት"],
    3: ["ባንክ", "መተግበሪያ", "ዛሬ"],
}


def ethiopic_rows(count: int) -> list[dict]:
    rng = random.Random(2)
    rows = []
    for seq in range(count):
        rating = rng.choice([1, 5, 5, 5])
        words = rng.choices(ETHIOPIC_WORDS[rating], k=2) + rng.choices(
            sum(ETHIOPIC_WORDS.values(), []), k=2
        )
        rows.append(
            {
                "ingest_seq": seq,
                "id": str(seq),
                "review": "፡".join(words) + "።",
                "rating": rating,
            }
        )
    return rows


def mean_recall(predictions_df) -> float:
    return training.recall_per_label(predictions_df).agg(F.avg("recall")).first()[0]


def test_sentiment_model_trains_on_ratings_and_predicts_after_reload(
    spark, tmp_path, texts
):
    predictions_df = sentiment.train_sentiment_classifier(
        spark, data_dir("sf0.01"), str(tmp_path)
    )
    assert mean_recall(predictions_df) >= 0.8
    assert (tmp_path / "reports" / "held_out_recall.csv").exists()
    classify = training.trained_classifier(
        read_stage(spark, model_path(str(tmp_path)), schemas.MODEL_WEIGHTS)
    )
    scored_df = classify(texts(["excellent, very good", "terrible and useless"]))
    assert_rows(
        collect_rows(scored_df, "ingest_seq", "model_label"),
        [(0, "positive"), (1, "negative")],
    )


def test_ethiopic_sentiment_model_trains_without_label_leakage(frame, tmp_path):
    rows = ethiopic_rows(500)
    flipped_rows = [
        {**row, "rating": 6 - row["rating"]} if row["ingest_seq"] % 5 == 0 else row
        for row in rows
    ]
    baseline_df = train_sentiment(
        frame(schemas.RAW, rows), str(tmp_path / "a"), ethiopic=True
    ).rows
    flipped_df = train_sentiment(
        frame(schemas.RAW, flipped_rows).repartition(3),
        str(tmp_path / "b"),
        ethiopic=True,
    ).rows
    assert mean_recall(baseline_df) >= 0.9
    assert_rows(
        flipped_df.drop("actual_label"), collect_rows(baseline_df.drop("actual_label"))
    )


def test_model_has_weight_for_every_feature(frame):
    reviews = [("good", 5)] * 8 + [("bad", 1)] * 4 + [("so gdoo", 5)]
    raw_df = frame(
        schemas.RAW,
        [
            (seq, str(seq), *review, None, None, None)
            for seq, review in enumerate(reviews)
        ],
    )
    weights = dict(
        collect_rows(training.fit_sentiment(training.build_sentiment_examples(raw_df)))
    )
    rare_weights = dict.fromkeys(["so", "gdoo", "so gdoo"], math.log(2 / 16 * 9 / 1))
    assert weights == pytest.approx(
        {
            "good": math.log(9 / 16 * 9 / 1),
            "bad": math.log(1 / 16 * 9 / 5),
            **rare_weights,
        }
    )


@pytest.mark.parametrize("positions", [range(10), [5, 10]])
def test_predicts_with_single_class_or_empty_training_set(frame, tmp_path, positions):
    rows = [
        {"ingest_seq": seq, "id": str(seq), "review": "good", "rating": 5}
        for seq in positions
    ]
    predictions_df = train_sentiment(frame(schemas.RAW, rows), str(tmp_path)).rows
    assert collect_rows(predictions_df, "predicted_label") == [("positive",)] * 2


@pytest.mark.parametrize(
    "query, script",
    [
        (sentiment.train_sentiment_classifier, "NOT"),
        (sentiment.train_ethiopic_sentiment, ""),
    ],
)
def test_predictions_cover_exactly_the_held_out_set(spark, awkward_dir, query, script):
    _, expected = run_duckdb(
        awkward_dir,
        f"""SELECT ingest_seq, if(rating < 3, 'negative', 'positive')
        FROM (FROM raw_reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1)
        WHERE review <> '' AND rating IN (1, 2, 4, 5) AND ingest_seq % 5 = 0
            AND {script} regexp_matches(review, '\\p{{Ethiopic}}')""",
    )
    actual = collect_rows(query(spark, awkward_dir))
    assert_rows([row[:2] for row in actual], expected)
    assert all(
        0 <= prob <= 1 and (label == "positive") == (prob >= 0.5)
        for _, _, label, prob in actual
    )


def test_theme_suggestions_meet_held_out_accuracy_threshold(spark):
    held_out_df = themes.suggest_themes(spark, data_dir("sf0.01")).filter(
        "kind = 'held_out'"
    )
    assert (
        held_out_df.selectExpr(
            "avg(int(suggested_theme <=> identified_theme))"
        ).first()[0]
        >= 0.75
    )


def test_theme_suggestions_are_scoped_to_bank_and_ignore_held_out_labels(
    spark, tmp_path
):
    train_rows = [
        *[("A", "cannot login", "Access")] * 5,
        *[("A", "slow transfer", "Payments")] * 8,
        *[(" B", "app crashes", "Stability")] * 4,
        ("B", "password lost", "Access"),
    ]
    test_rows = [
        ("A", "login again", "Secret"),
        ("A", "crashes", "Other"),
        *[(bank, "login", "Other") for bank in "BC"],
    ]
    rows_with_ids = [(5, *row) for row in test_rows] + [(1, *row) for row in train_rows]
    rows = [
        {
            "ingest_seq": seq,
            "review_id": review_id,
            "bank": bank,
            "review": review,
            "identified_theme": theme,
        }
        for seq, (review_id, bank, review, theme) in enumerate(rows_with_ids)
    ]
    suggestions = sorted(
        collect_rows(
            themes.suggest_themes(
                spark, awkward.write_data_dir(tmp_path, analyzed_reviews=rows)
            )
        )
    )
    assert [row[:5] for row in suggestions] == [
        (0, "A", "held_out", "Secret", "Access"),
        (1, "A", "other", "Other", "Payments"),
        (2, "B", "other", "Other", "Access"),
        (3, "C", "other", "Other", None),
    ]
    assert all(0 < row[5] <= 1 for row in suggestions[:3]) and suggestions[3][5] is None
