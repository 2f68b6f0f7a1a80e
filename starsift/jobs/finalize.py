"""Job that builds the final stage from the scored stage."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.jobs.result import JobResult
from starsift.operators.keywords import noun_keywords, tfidf_keywords
from starsift.operators.loading import with_review_ids
from starsift.operators.theme_reports import theme_distribution
from starsift.operators.themes import with_themes
from starsift.plans.parallel import run_concurrently
from starsift.plans.sizing import repartition_if_small
from starsift.sources.csv import write_csv
from starsift.sources.stages import (
    export_path,
    read_stage,
    require_no_input_overwrite,
    store_stage,
    write_reports,
)


def finalize(
    spark: SparkSession,
    source: str,
    output: str,
    theme_rules: DataFrame,
    word_forms: DataFrame,
    first_id: int = 1,
) -> JobResult:
    """Assign each review a theme and a consecutive id, then write the final stage and per-bank keyword reports.

    When appending to existing reviews, set ``first_id`` above the warehouse's maximum id.
    """
    require_no_input_overwrite(spark, source, output)
    numbered_df = with_review_ids(read_stage(spark, source, schemas.SCORED), first_id)
    stage_df = store_stage(
        with_themes(numbered_df, theme_rules).select(*schemas.ANALYZED.names), output
    )
    final_df = stage_df.select(*schemas.FINAL.names)
    repartitioned_df = repartition_if_small(stage_df)
    report_builders = {
        "tfidf_keywords": lambda: tfidf_keywords(repartitioned_df, word_forms),
        "noun_keywords": lambda: noun_keywords(repartitioned_df, word_forms),
        "theme_distribution": lambda: theme_distribution(stage_df),
    }
    reports, _ = run_concurrently(
        spark,
        lambda: write_reports(spark, report_builders, output),
        lambda: write_csv(final_df, export_path(output)),
    )
    return JobResult(final_df, reports=reports)
