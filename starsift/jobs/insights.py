"""Job that builds insight reports from the final stage."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.jobs.result import JobResult
from starsift.operators import distributions, insights, theme_reports
from starsift.plans.scratch import materialize
from starsift.sources.stages import read_stage, round_doubles, write_reports

COMPARISON_DIGITS = 3


def report_insights(
    spark: SparkSession, source: str, output: str, registry: DataFrame
) -> JobResult:
    """Return each bank's summary with its satisfaction drivers and pain points, and write the data for five charts.

    The stage is scanned once; all reports are derived from one materialized aggregate.
    """
    final_df = read_stage(spark, source, schemas.FINAL).drop(
        "review", "distilbert_score"
    )
    counts_df = materialize(
        insights.aggregate_by_bank(final_df, "identified_theme", "year_month", "rating")
    )
    comparison_df = insights.bank_comparison(counts_df, registry)
    drivers_df = theme_reports.drivers_pain_points(counts_df)
    builders = {
        "sentiment_share": lambda: insights.sentiment_share(counts_df),
        "rating_box_stats": lambda: distributions.compute_box_plot_stats(
            counts_df, "rating"
        ),
        "top_themes": lambda: theme_reports.top_themes(counts_df),
        "monthly_sentiment": lambda: insights.monthly_sentiment(counts_df),
        "bank_comparison": lambda: round_doubles(comparison_df, COMPARISON_DIGITS),
        "drivers_pain_points": lambda: drivers_df,
    }
    reports = write_reports(spark, builders, output)
    return JobResult(
        theme_reports.summarize_banks(comparison_df, drivers_df), reports=reports
    )
