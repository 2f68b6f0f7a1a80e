"""Theme assignment and reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.end_to_end import Resources
from starsift.jobs.finalize import finalize
from starsift.jobs.train import train_themes
from starsift.operators import loading, theme_reports, themes, words
from starsift.operators.cleaning import clean_reviews, retained_rows
from starsift.operators.lexicon import lexicon_verdicts
from starsift.operators.scoring import with_sentiment
from starsift.plans.scratch import materialize, create_scratch_dir
from starsift.plans.sizing import repartition_if_small
from starsift.sources import files
from starsift.sources.stages import stage_path, store_stage
from starsift.sources.tables import table, read_repartitioned_table


def _read_reviews_and_theme_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_repartitioned_table(spark, data_dir, "raw_reviews"), table(
        spark, data_dir, "theme_rules"
    )


def final_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and score raw reviews, write the final stage and its keyword reports, and return the final rows."""
    output = output or create_scratch_dir(spark, "stages")
    resources = Resources.from_folder(spark, data_dir)
    scored_dir = files.join(output, "scored")
    cleaned_df = clean_reviews(
        table(spark, data_dir, "raw_reviews"), resources.translations
    ).drop("translation_status")
    store_stage(
        with_sentiment(cleaned_df, resources.lexicon, resources.classifier), scored_dir
    )
    return finalize(
        spark,
        stage_path(scored_dir),
        files.join(output, "final"),
        resources.theme_rules,
        resources.word_forms,
    ).rows


def fresh_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each bank's top two satisfaction drivers and pain points from raw reviews using the current rules."""
    cleaned_df = clean_reviews(
        table(spark, data_dir, "raw_reviews"), table(spark, data_dir, "translations")
    )
    staged_df = store_stage(
        cleaned_df.select("ingest_seq", "bank", "review"),
        create_scratch_dir(spark, "clean"),
    )
    reviews_df = repartition_if_small(staged_df)
    scored_df = lexicon_verdicts(
        reviews_df, table(spark, data_dir, "sentiment_lexicon"), keep=reviews_df.columns
    )
    return theme_reports.drivers_pain_points(
        themes.with_themes(scored_df, table(spark, data_dir, "theme_rules"))
    )


def assign_bank_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's theme with the matching rule's priority and keyword."""
    assignments_df = themes.explain_themes(
        *_read_reviews_and_theme_rules(spark, data_dir)
    )
    return assignments_df.select(
        "ingest_seq", "bank", "identified_theme", "priority", "matched_keyword"
    )


def thematic_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's cleaned text and theme, for validating the rules against review content."""
    raw_df, rules_df = _read_reviews_and_theme_rules(spark, data_dir)
    clean_text_df = words.clean_text(raw_df, table(spark, data_dir, "word_forms"))
    themed_df = themes.with_themes(raw_df, rules_df).join(clean_text_df, "ingest_seq")
    return themed_df.select("ingest_seq", "bank", "clean_text", "identified_theme")


def assign_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each clean review's ``ingest_seq`` to its final-stage ID, for tracing stored reviews back to raw rows."""
    ingest_seq_df = retained_rows(table(spark, data_dir, "raw_reviews")).select(
        "ingest_seq"
    )
    return loading.with_review_ids(materialize(ingest_seq_df))


def theme_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's matches and those overridden by an earlier rule, to find unused and shadowed keywords."""
    return themes.theme_rule_audit(*_read_reviews_and_theme_rules(spark, data_dir))


def theme_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews matching each pair of themes, to expose overlap hidden by first-match assignment."""
    return themes.theme_overlap(*_read_reviews_and_theme_rules(spark, data_dir))


def suggest_themes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a theme classifier on the final stage, save it, and predict themes for held-out and "Other" reviews."""
    analyzed_df = read_repartitioned_table(spark, data_dir, "analyzed_reviews")
    return train_themes(
        analyzed_df, output or create_scratch_dir(spark, "model")
    ).rows.drop("review")


def theme_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per bank and theme."""
    return theme_reports.theme_distribution(table(spark, data_dir, "analyzed_reviews"))


def top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven themes per bank by review count."""
    return theme_reports.top_themes(table(spark, data_dir, "analyzed_reviews"))


def theme_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's mean lexicon score and classify the theme as a driver or pain point."""
    return theme_reports.theme_sentiment(table(spark, data_dir, "analyzed_reviews"))


def theme_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's review count, share and mean score, overall and per sentiment label."""
    return theme_reports.theme_evidence(table(spark, data_dir, "analyzed_reviews"))


def drivers_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top two satisfaction drivers and pain points from the final stage."""
    return theme_reports.drivers_pain_points(table(spark, data_dir, "analyzed_reviews"))


def theme_example_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three most positive and three most negative reviews per bank and theme as examples."""
    return theme_reports.theme_example_reviews(
        table(spark, data_dir, "analyzed_reviews")
    )


def complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare negative review counts per bank, theme and month with the counts from three months earlier."""
    return theme_reports.complaint_trend(table(spark, data_dir, "analyzed_reviews"))
