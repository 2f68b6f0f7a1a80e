"""Sentiment scoring queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numbers import finite_or_null
from starsift.jobs.score import score
from starsift.jobs.train import train_sentiment
from starsift.operators import lexicon
from starsift.operators.classifier import Classifier, linear_classifier
from starsift.operators.cleaning import clean_reviews
from starsift.operators.transformer import transformer_classifier
from starsift.plans.scratch import create_scratch_dir
from starsift.sources import files
from starsift.sources.stages import stage_path, store_stage
from starsift.sources.tables import table, read_repartitioned_table


def score_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and score raw reviews, write the scored stage and its two summaries, and return the scored rows."""
    output = output or create_scratch_dir(spark, "stages")
    clean_dir = files.join(output, "clean")
    scored_dir = files.join(output, "scored")
    store_stage(
        clean_reviews(
            table(spark, data_dir, "raw_reviews"),
            table(spark, data_dir, "translations"),
        ),
        clean_dir,
    )
    classifier = linear_classifier(table(spark, data_dir, "model_weights"))
    return score(
        spark,
        stage_path(clean_dir),
        scored_dir,
        table(spark, data_dir, "sentiment_lexicon"),
        classifier,
    ).rows


def lexicon_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context-adjusted score of each opinion word, to explain each raw review's overall score."""
    return lexicon.word_scores(
        read_repartitioned_table(spark, data_dir, "raw_reviews"),
        table(spark, data_dir, "sentiment_lexicon"),
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score and label for each raw review."""
    raw_df = read_repartitioned_table(spark, data_dir, "raw_reviews")
    lexicon_df = table(spark, data_dir, "sentiment_lexicon")
    return lexicon.lexicon_verdicts(raw_df, lexicon_df)


def lexicon_phrase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based score and label for each raw review, handling idioms and negation special cases."""
    raw_df = read_repartitioned_table(spark, data_dir, "raw_reviews")
    lexicon_df = table(spark, data_dir, "sentiment_lexicon")
    return lexicon.lexicon_verdicts(raw_df, lexicon_df, phrase_rules=True)


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each final-stage row's label from its lexicon score, to repair missing or misspelled labels."""
    scores_df = table(spark, data_dir, "analyzed_reviews").select(
        "ingest_seq", finite_or_null("vader_score").alias("vader_score")
    )
    return scores_df.withColumn(
        "vader_label", lexicon.sentiment_label(F.col("vader_score"))
    )


def model_sentiment(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> DataFrame:
    """Predict a label and signed confidence for each raw review, using the ``model_weights`` classifier by default.

    To use a different model or batch size, pass a :func:`starsift.operators.classifier.batch_classifier`.
    """
    classifier = classifier or linear_classifier(
        table(spark, data_dir, "model_weights")
    )
    return classifier(read_repartitioned_table(spark, data_dir, "raw_reviews"))


def transformer_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Classify each raw review with the pretrained transformer in ``model_dir`` (batch size 16, max 512 tokens)."""
    return model_sentiment(spark, data_dir, transformer_classifier(spark, model_dir))


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment model on non-Ethiopic reviews labeled by star rating, and return held-out predictions."""
    return train_sentiment(
        table(spark, data_dir, "raw_reviews"),
        output or create_scratch_dir(spark, "model"),
    ).rows


def train_ethiopic_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment model on untranslated Ethiopic-script reviews, and return held-out predictions."""
    raw_df = table(spark, data_dir, "raw_reviews")
    return train_sentiment(
        raw_df, output or create_scratch_dir(spark, "model"), ethiopic=True
    ).rows
