"""End-to-end pipeline from landed app-store responses to the warehouse and reports."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.jobs.clean import clean
from starsift.jobs.collect import collect
from starsift.jobs.finalize import finalize
from starsift.jobs.insights import report_insights
from starsift.jobs.result import JobResult
from starsift.jobs.score import score
from starsift.jobs.warehouse import load, verify
from starsift.operators.classifier import Classifier, linear_classifier
from starsift.operators.ingest import DEFAULT_COUNTRY, DEFAULT_LANG
from starsift.plans.parallel import run_concurrently
from starsift.sources import files
from starsift.sources.stages import stage_path
from starsift.sources.tables import table
from starsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Resources:
    """Reference tables and the classifier used by the pipeline stages."""

    registry: DataFrame
    translations: DataFrame
    lexicon: DataFrame
    classifier: Classifier
    theme_rules: DataFrame
    word_forms: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Resources":
        """Load resources from a data directory, building the classifier from its ``model_weights`` table."""
        return cls(
            registry=table(spark, data_dir, "bank_apps"),
            translations=table(spark, data_dir, "translations"),
            lexicon=table(spark, data_dir, "sentiment_lexicon"),
            classifier=linear_classifier(table(spark, data_dir, "model_weights")),
            theme_rules=table(spark, data_dir, "theme_rules"),
            word_forms=table(spark, data_dir, "word_forms"),
        )


def run_all(
    spark: SparkSession,
    feeds: str | Sequence[str],
    output: str,
    resources: Resources,
    count: int | None = None,
    lang: str = DEFAULT_LANG,
    country: str = DEFAULT_COUNTRY,
    first_id: int = 1,
) -> JobResult:
    """Run all stages, writing to subdirectories of ``output``, and return a summary per bank and theme.

    Each completed step writes a marker file to ``output/_finished``. A rerun in the same directory skips those steps,
    so each new batch needs a new directory. ``count`` limits the reviews per bank; by default there is no limit.
    """
    feeds = [feeds] if isinstance(feeds, str) else list(feeds)
    run_config = json.dumps(
        {
            "feeds": feeds,
            "count": count,
            "lang": lang,
            "country": country,
            "first_id": first_id,
        }
    )
    counts = {}

    def output_path(name: str) -> str:
        return files.join(output, name)

    def run_step(name: str, job: Callable[[str], JobResult]) -> JobResult | None:
        marker_path = files.join(output, "_finished", name)
        if not files.exists(spark, marker_path):
            result = job(output_path(name))
            counts.update(result.counts)
            files.write_note(spark, marker_path, run_config)
            return result
        if files.read_text(spark, marker_path) != run_config:
            raise ValueError(
                f"{output} holds a different run: {files.read_text(spark, marker_path)}"
            )
        log.info("keeping the finished step %s", name)
        return None

    raw_path, clean_path, scored_path, final_path = (
        stage_path(output_path(name)) for name in ("raw", "clean", "scored", "final")
    )
    run_step(
        "raw",
        lambda step_dir: collect(
            spark, feeds, step_dir, resources.registry, lang, country, count
        ),
    )
    run_step(
        "clean",
        lambda step_dir: clean(
            spark,
            raw_path,
            step_dir,
            resources.translations,
            source_rows=counts.get("raw_rows"),
        ),
    )
    run_step(
        "scored",
        lambda step_dir: score(
            spark, clean_path, step_dir, resources.lexicon, resources.classifier
        ),
    )
    run_step(
        "final",
        lambda step_dir: finalize(
            spark,
            scored_path,
            step_dir,
            resources.theme_rules,
            resources.word_forms,
            first_id,
        ),
    )

    warehouse = Warehouse(spark, output_path("warehouse"))
    is_initial_load = not warehouse.reviews.exists()

    def load_and_verify() -> JobResult | None:
        result = run_step(
            "load",
            lambda step_dir: load(warehouse, final_path, step_dir, resources.registry),
        )
        run_step(
            "verification",
            lambda step_dir: verify(
                warehouse.banks.read(), warehouse.reviews.read(), step_dir
            ),
        )
        return result

    def write_insights() -> None:
        run_step(
            "insights",
            lambda step_dir: report_insights(
                spark, final_path, step_dir, resources.registry
            ),
        )

    load_result, _ = run_concurrently(spark, load_and_verify, write_insights)
    if is_initial_load and load_result:
        # A new warehouse contains only the rows this load inserted, so there is no need to join against it.
        final_df = load_result.reports["outcomes"].selectExpr(
            "*", "load_status = 'inserted' as is_stored"
        )
    else:
        stored_ids = warehouse.reviews.read().selectExpr(
            "review_id", "true as is_stored"
        )
        final_df = (
            spark.read.schema(schemas.FINAL)
            .parquet(final_path)
            .join(stored_ids, "review_id", "left")
        )
    return JobResult(_build_run_summary(final_df), counts)


def _build_run_summary(final_df: DataFrame) -> DataFrame:
    return final_df.groupBy("bank", "identified_theme").agg(
        F.expr("count(*) as review_count"),
        F.expr("count_if(is_stored) as loaded_count"),
        F.expr("count_if(vader_label = 'positive') as positive_count"),
        F.expr("count_if(vader_label = 'negative') as negative_count"),
        F.expr("min(review_id) as first_review_id"),
        F.expr("avg(vader_score) as avg_vader_score"),
        F.expr("avg(distilbert_score) as avg_distilbert_score"),
    )
