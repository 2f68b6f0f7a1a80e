"""Queries that compare banks and models on the final stage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.insights import COMPARISON_DIGITS, report_insights
from starsift.jobs.score import SUMMARY_DIGITS
from starsift.operators import distributions, insights
from starsift.plans.scratch import materialize, create_scratch_dir
from starsift.sources.stages import round_doubles, write_report
from starsift.sources.tables import table, table_path


def _read_final_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "analyzed_reviews")


def _write_rounded_report(
    report: DataFrame, name: str, digits: int | Mapping[str, int], output: str | None
) -> DataFrame:
    """Materialize the report once, write a rounded copy and return the unrounded result."""
    report = materialize(report)
    write_report(
        round_doubles(report, digits),
        output or create_scratch_dir(report.sparkSession, "report"),
        name,
    )
    return report


def insight_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each bank's metrics, satisfaction drivers and pain points, and write the report data for five charts."""
    source_path = table_path(data_dir, "analyzed_reviews")
    registry_df = table(spark, data_dir, "bank_apps")
    return report_insights(
        spark, source_path, output or create_scratch_dir(spark, "insights"), registry_df
    ).rows


def prepare_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize banks and labels in the final stage and add the month, producing the input for all reports."""
    return insights.prepare_insights(_read_final_stage(spark, data_dir)).select(
        "ingest_seq",
        "review_id",
        "bank",
        "vader_label",
        "distilbert_label",
        "identified_theme",
        "year_month",
    )


def sentiment_by_bank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return both models' mean scores per bank, and write a rounded report."""
    return _write_rounded_report(
        insights.sentiment_by_bank(_read_final_stage(spark, data_dir)),
        "sentiment_by_bank",
        SUMMARY_DIGITS,
        output,
    )


def sentiment_by_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return both models' mean scores per bank and star rating, and write a rounded report."""
    summary_df = insights.sentiment_by_rating(_read_final_stage(spark, data_dir))
    return _write_rounded_report(
        summary_df, "sentiment_by_rating", SUMMARY_DIGITS, output
    )


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's labels per bank."""
    return insights.label_crosstab(_read_final_stage(spark, data_dir))


def label_agreement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the two models' label agreement rate, per bank and overall, and write a rounded report."""
    return _write_rounded_report(
        insights.label_agreement(_read_final_stage(spark, data_dir)),
        "label_agreement",
        SUMMARY_DIGITS,
        output,
    )


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's percentages of positive, neutral and negative reviews."""
    return insights.sentiment_share(_read_final_stage(spark, data_dir))


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the two models' scores."""
    return insights.score_correlation(_read_final_stage(spark, data_dir))


def rating_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between lexicon scores and star ratings per bank."""
    return insights.rating_sentiment_correlation(_read_final_stage(spark, data_dir))


def score_rating_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each model's mean score, with banks as rows and star ratings as columns."""
    return insights.score_rating_pivot(_read_final_stage(spark, data_dir))


def monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean lexicon score per bank and month."""
    return insights.monthly_sentiment(_read_final_stage(spark, data_dir))


def bank_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare banks by rating, score, review count and label percentages, and write a rounded report."""
    comparison_df = insights.bank_comparison(
        _read_final_stage(spark, data_dir), table(spark, data_dir, "bank_apps")
    )
    return _write_rounded_report(
        comparison_df, "bank_comparison", COMPARISON_DIGITS, output
    )


def bank_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each bank's final summary with its most frequent theme, and write a rounded report."""
    digits = {
        "avg_rating": 2,
        "pct_positive": 1,
        "pct_negative": 1,
        "avg_vader_score": 3,
    }
    return _write_rounded_report(
        insights.bank_report(_read_final_stage(spark, data_dir)),
        "bank_report",
        digits,
        output,
    )


def score_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of each model's scores, and write a rounded report."""
    return _write_rounded_report(
        distributions.score_summary(_read_final_stage(spark, data_dir)),
        "score_summary",
        SUMMARY_DIGITS,
        output,
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin score histogram per bank and model, using the same bin edges for all banks."""
    return distributions.score_histogram(_read_final_stage(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the scores per bank and model."""
    return distributions.score_density(_read_final_stage(spark, data_dir))


def score_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of the two models' scores per bank."""
    return distributions.score_scatter_grid(_read_final_stage(spark, data_dir))


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each bank's star ratings."""
    return distributions.compute_box_plot_stats(
        _read_final_stage(spark, data_dir), "rating"
    )


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each bank's lexicon scores."""
    return distributions.compute_box_plot_stats(
        _read_final_stage(spark, data_dir), "vader_score"
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each bank's classifier scores."""
    return distributions.approx_score_quantiles(_read_final_stage(spark, data_dir))
