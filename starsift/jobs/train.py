"""Jobs that train a model on the reviews, save it and evaluate it on held-out reviews."""

from pyspark.sql import DataFrame

from starsift.jobs.result import JobResult
from starsift.operators import training
from starsift.plans.scratch import materialize
from starsift.sources import files
from starsift.sources.stages import write_table, write_reports


def model_path(output: str) -> str:
    """Return the path of the sentiment model weights in the training output directory."""
    return files.join(output, "model_weights.parquet")


def train_sentiment(
    raw_df: DataFrame, output: str, ethiopic: bool = False
) -> JobResult:
    """Train a sentiment model using star ratings as labels, save it and return predictions for the held-out reviews.

    Later runs score with the saved weights through :func:`starsift.operators.training.trained_classifier`.
    """
    examples_df = materialize(training.build_sentiment_examples(raw_df, ethiopic))
    weights_df = write_table(
        training.fit_sentiment(examples_df.filter("not held_out")), model_path(output)
    )
    predictions_df = materialize(
        training.predict_sentiment(examples_df.filter("held_out"), weights_df)
    )
    builders = {"held_out_recall": lambda: training.recall_per_label(predictions_df)}
    return JobResult(
        predictions_df, reports=write_reports(raw_df.sparkSession, builders, output)
    )


def train_themes(final_df: DataFrame, output: str) -> JobResult:
    """Train a theme model on labeled reviews, save it and return suggested themes for held-out and "Other" reviews."""
    examples_df = training.build_theme_examples(final_df)
    train_df = examples_df.filter("kind = 'training'")
    shares_df = write_table(
        training.bank_theme_shares(train_df), files.join(output, "theme_shares.parquet")
    )
    cues_df = write_table(
        training.fit_theme_votes(train_df, shares_df),
        files.join(output, "theme_cues.parquet"),
    )
    return JobResult(
        training.suggest_themes(
            examples_df.filter("kind != 'training'"), cues_df, shares_df
        )
    )
