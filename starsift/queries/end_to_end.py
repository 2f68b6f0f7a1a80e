"""Queries that run multiple pipeline stages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import incremental, publish
from starsift.jobs.end_to_end import Resources, run_all
from starsift.operators.warehouse_reports import get_reviews_with_bank_names
from starsift.plans.parallel import run_concurrently
from starsift.plans.scratch import create_scratch_dir
from starsift.queries import themes
from starsift.sources import files
from starsift.sources.stages import stage_path
from starsift.sources.tables import table, table_path
from starsift.sources.warehouse import open_working_copy


def end_to_end_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline from landed payloads to a new warehouse and reports, and return a summary per bank and theme."""
    payloads_path = table_path(data_dir, "store_payloads")
    resources = Resources.from_folder(spark, data_dir)
    return run_all(
        spark, payloads_path, output or create_scratch_dir(spark, "run"), resources
    ).rows


def incremental_run(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Load the raw stage into the warehouse in incremental batches, and return all reviews with their store ids."""
    output = output or create_scratch_dir(spark, "deliveries")
    pending_df = table(spark, data_dir, "raw_reviews")
    resources = Resources.from_folder(spark, data_dir)
    resource_args = (
        resources.registry,
        resources.translations,
        resources.lexicon,
        resources.classifier,
        resources.theme_rules,
    )
    warehouse = open_working_copy(spark, data_dir, files.join(output, "warehouse"))
    percentiles = [batch_num / num_batches for batch_num in range(1, num_batches + 1)]
    for cutoff in (
        pending_df.select(F.percentile_approx("ingest_seq", percentiles)).first()[0]
        or []
    )[:-1]:
        incremental.add_delivery(
            pending_df.filter(F.col("ingest_seq") <= cutoff),
            output,
            warehouse,
            *resource_args
        )
        pending_df = pending_df.filter(F.col("ingest_seq") > cutoff)
    stored_df = incremental.add_delivery(
        pending_df, output, warehouse, *resource_args
    ).rows
    reviews_df = get_reviews_with_bank_names(warehouse.banks.read(), stored_df).drop(
        "bank_id"
    )
    store_ids_df = (
        incremental.final_table(spark, output).read().select("review_id", "store_id")
    )
    return store_ids_df.join(reviews_df, "review_id", "right")


def publish_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw, clean, scored and final stages as plain CSV, then read them back as one DataFrame."""
    output, work_dir = output or create_scratch_dir(
        spark, "published"
    ), create_scratch_dir(spark, "stages")
    themes.final_reviews(spark, data_dir, work_dir)

    def publish_stage(stage: str, *upstream_stages: str) -> None:
        # The stored final stage contains all rows and columns of the clean and scored stages.
        source_path = (
            table_path(data_dir, "raw_reviews")
            if stage == "raw"
            else stage_path(files.join(work_dir, "final"))
        )
        publish.publish(spark, source_path, output, stage, upstream_stages)

    def read_published_stage(stage: str) -> DataFrame:
        published_df = publish.read_published(spark, output, stage)
        return published_df.withColumns(
            {"stage": F.lit(stage), "date": F.col("date").cast("string")}
        )

    run_concurrently(
        spark,
        partial(publish_stage, "raw"),
        partial(publish_stage, "final", "clean", "scored"),
    )
    stage_dfs = run_concurrently(
        spark, *(partial(read_published_stage, stage) for stage in publish.STAGES)
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_dfs
    )
    return combined_df.select(
        "stage",
        "row_no",
        "review_id",
        *combined_df.drop("stage", "row_no", "review_id").columns
    )
