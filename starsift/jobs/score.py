"""Job that scores the sentiment of cleaned reviews."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.jobs.result import JobResult, report_counts
from starsift.operators import insights
from starsift.operators.classifier import Classifier
from starsift.operators.scoring import with_sentiment
from starsift.plans.parallel import run_concurrently
from starsift.plans.scratch import materialize
from starsift.plans.sizing import repartition_if_small
from starsift.sources.csv import write_csv
from starsift.sources.stages import (
    export_path,
    read_stage,
    require_no_input_overwrite,
    round_doubles,
    store_stage,
    write_reports,
)

SUMMARY_DIGITS = 4

_LABEL_COUNTS = [
    *[
        f"count_if(vader_label = '{label}') as vader_{label}"
        for label in insights.LABELS
    ],
    *[
        f"count_if(distilbert_label = '{label}') as distilbert_{label}"
        for label in ("positive", "negative")
    ],
    "count_if(distilbert_label is null) as unscored_rows",
]


def score(
    spark: SparkSession,
    source: str,
    output: str,
    lexicon: DataFrame,
    classifier: Classifier,
    phrase_rules: bool = False,
) -> JobResult:
    """Score each review with the lexicon and the classifier, then write the scored stage and two summary reports."""
    require_no_input_overwrite(spark, source, output)
    clean_df = repartition_if_small(read_stage(spark, source, schemas.CLEAN))
    label_counts = Observation()
    sentiment_df = with_sentiment(clean_df, lexicon, classifier, phrase_rules)
    scored_df = store_stage(
        sentiment_df.observe(label_counts, *map(F.expr, _LABEL_COUNTS)), output
    )

    def write_summaries() -> dict[str, DataFrame]:
        totals_df = materialize(insights.aggregate_by_bank(scored_df, "rating"))
        builders = {
            "sentiment_by_bank": lambda: round_doubles(
                insights.sentiment_by_bank(totals_df), SUMMARY_DIGITS
            ),
            "sentiment_by_rating": lambda: round_doubles(
                insights.sentiment_by_rating(totals_df), SUMMARY_DIGITS
            ),
        }
        return write_reports(spark, builders, output)

    reports, _ = run_concurrently(
        spark, write_summaries, lambda: write_csv(scored_df, export_path(output))
    )
    return JobResult(scored_df, report_counts(spark, output, label_counts.get), reports)
