"""Incrementally load raw batches, which may overlap, into a cumulative final stage and the warehouse.

A batch's new reviews are first staged in a numbered directory with their assigned ids. Only then are the tables
updated, each in an idempotent step. A later run completes any unfinished staged batch before starting a new one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.jobs.result import JobResult, report_counts
from starsift.jobs.warehouse import load
from starsift.operators import cleaning
from starsift.operators.classifier import Classifier
from starsift.operators.loading import with_review_ids
from starsift.operators.scoring import with_sentiment
from starsift.operators.themes import with_themes
from starsift.plans.parallel import run_concurrently
from starsift.plans.scratch import create_scratch_dir
from starsift.plans.sizing import repartition_if_small
from starsift.sources import files
from starsift.sources.stages import stage_path, store_stage, write_table
from starsift.sources.stored import KEY_BUCKETS, StoredTable
from starsift.sources.warehouse import Warehouse

# Marker files in a batch directory. The staged marker holds the last review id assigned so far.
_STAGED, _FINISHED = "_staged", "_finished"
_IDS = "ids.parquet"


@dataclass(frozen=True)
class _BatchContext:
    """Metadata known to the run that staged a batch. A later run that resumes the batch must look it up instead."""

    new_ids: int | None = None
    first_id: int | None = None
    # Versions of the two tables known to contain none of the batch's keys.
    final_version: int | None = None
    seen_version: int | None = None


def final_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the cumulative final-stage table for all batches, including each review's ``store_id``."""
    return StoredTable(
        spark, files.join(output, "final"), schemas.DELIVERED, ["review_id"]
    )


def _seen_ids_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        files.join(output, "seen_ids"),
        schemas.SEEN_IDS,
        ["id"],
        buckets=KEY_BUCKETS,
    )


def _finalize_batch(
    batch_dir: str,
    output: str,
    warehouse: Warehouse,
    registry: DataFrame,
    context: _BatchContext,
) -> JobResult:
    spark = warehouse.spark
    reviews = spark.read.schema(schemas.DELIVERED).parquet(stage_path(batch_dir))
    ids = spark.read.schema(schemas.SEEN_IDS).parquet(files.join(batch_dir, _IDS))
    load_result, new_id_count, _, _ = run_concurrently(
        spark,
        lambda: load(
            warehouse,
            stage_path(batch_dir),
            batch_dir,
            registry,
            first_id=context.first_id,
        ),
        lambda: ids.count() if context.new_ids is None else context.new_ids,
        lambda: final_table(spark, output).append_unseen(
            reviews, context.final_version
        ),
        lambda: _seen_ids_table(spark, output).append_unseen(ids, context.seen_version),
    )
    counts = report_counts(
        spark, batch_dir, {"new_ids": new_id_count, **load_result.counts}
    )
    files.write_note(spark, files.join(batch_dir, _FINISHED))
    return JobResult(load_result.rows, counts)


def _prepare_next_batch(
    output: str, warehouse: Warehouse, registry: DataFrame
) -> tuple[str, int]:
    """Complete any interrupted batch, and return the next batch directory and the max assigned or stored review id."""
    spark = warehouse.spark
    batches_root = files.join(output, "deliveries")
    last_assigned_id = None
    batch_names = files.list_names(spark, batches_root)
    batch_dirs = (files.join(batches_root, name) for name in reversed(batch_names))
    if last_staged_dir := next(
        (path for path in batch_dirs if files.exists(spark, files.join(path, _STAGED))),
        None,
    ):
        last_assigned_id = int(
            files.read_text(spark, files.join(last_staged_dir, _STAGED))
        )
        if not files.exists(spark, files.join(last_staged_dir, _FINISHED)):
            _finalize_batch(
                last_staged_dir, output, warehouse, registry, _BatchContext()
            )
    stored_df = warehouse.reviews.read()
    if last_assigned_id is not None:
        # Only ids written since by another job can be higher, and the filter lets Spark skip files that have none.
        stored_df = stored_df.filter(F.col("review_id") > last_assigned_id)
    max_id = stored_df.select(
        F.greatest(F.max("review_id"), F.lit(last_assigned_id))
    ).first()[0]
    return (
        files.join(batches_root, f"{int(max(batch_names, default=0)) + 1:08d}"),
        max_id or 0,
    )


def add_delivery(
    raw: DataFrame,
    output: str,
    warehouse: Warehouse,
    registry: DataFrame,
    translations: DataFrame,
    lexicon: DataFrame,
    classifier: Classifier,
    theme_rules: DataFrame,
) -> JobResult:
    """Clean, score and load raw reviews whose store id was not in an earlier batch, assigning themes and review ids.

    An id counts as seen even if its first row was incomplete, and all null ids count as one. ``output`` stores the
    seen ids and each batch's skipped rows and counts. Replaying a completed or interrupted batch writes no duplicates.
    """
    spark = warehouse.spark
    batch_dir, last_id = _prepare_next_batch(output, warehouse, registry)
    table_versions = (
        final_table(spark, output).version(),
        _seen_ids_table(spark, output).version(),
    )
    new_df = _seen_ids_table(spark, output).unseen(
        cleaning.first_copies(raw, translations)
    )
    new_df = store_stage(
        new_df.select(*schemas.DEDUPLICATED_REVIEWS.names),
        create_scratch_dir(spark, "unseen"),
    )
    complete_df = repartition_if_small(
        cleaning.drop_incomplete(new_df).withColumnRenamed("id", "store_id")
    )
    scored_df = store_stage(
        with_sentiment(complete_df, lexicon, classifier),
        create_scratch_dir(spark, "scored"),
    )
    final_df = with_themes(with_review_ids(scored_df, last_id + 1), theme_rules).select(
        *schemas.DELIVERED.names
    )
    review_observation = Observation()
    id_observation = Observation()
    count_expr = F.count("*").alias("rows")
    run_concurrently(
        spark,
        lambda: store_stage(
            final_df.observe(review_observation, count_expr), batch_dir
        ),
        lambda: write_table(
            new_df.select("id").observe(id_observation, count_expr),
            files.join(batch_dir, _IDS),
        ),
    )
    files.write_note(
        spark,
        files.join(batch_dir, _STAGED),
        str(last_id + review_observation.get["rows"]),
    )
    return _finalize_batch(
        batch_dir,
        output,
        warehouse,
        registry,
        _BatchContext(id_observation.get["rows"], last_id + 1, *table_versions),
    )
