"""Jobs that clean the raw stage and fetch the translations used during cleaning."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.functions.text import has_text
from starsift.jobs.result import JobResult, report_counts
from starsift.operators.cleaning import drop_incomplete, first_copies, is_complete
from starsift.operators.translation import (
    TranslatorFactory,
    fetch_translations,
    translation_backlog,
)
from starsift.plans.parallel import run_concurrently
from starsift.plans.scratch import materialize
from starsift.sources.csv import write_csv, write_per_bank
from starsift.sources.stages import (
    export_path,
    per_bank_path,
    read_stage,
    require_no_input_overwrite,
    store_stage,
)
from starsift.sources.stored import StoredTable


def clean(
    spark: SparkSession,
    source: str,
    output: str,
    translations: DataFrame,
    null_texts: Sequence[str] = (),
    source_rows: int | None = None,
) -> JobResult:
    """Translate, deduplicate, drop incomplete rows and parse dates, then write the clean stage combined and per bank.

    A caller that has just written the source can pass ``source_rows`` to avoid recounting it.
    """
    require_no_input_overwrite(spark, source, output)
    raw_df = read_stage(spark, source, schemas.RAW, null_texts)
    # The tasks that write the stage collect these metrics, and Spark counts each such task once even if it is retried.
    observation = Observation()
    deduplicated_df = first_copies(raw_df, translations).observe(
        observation,
        F.count("*").alias("ids"),
        F.count_if(is_complete()).alias("kept"),
        F.count_if(is_complete() & (F.col("translation_status") == "translated")).alias(
            "translated"
        ),
    )
    clean_df = store_stage(drop_incomplete(deduplicated_df).drop("id"), output).select(
        *schemas.CLEAN.names
    )
    input_count, _, _ = run_concurrently(
        spark,
        lambda: raw_df.count() if source_rows is None else source_rows,
        lambda: write_csv(clean_df, export_path(output)),
        lambda: write_per_bank(clean_df, per_bank_path(output)),
    )
    metrics = Counter(observation.get if input_count else {})
    counts = {
        "original_rows": input_count,
        "duplicate_rows": input_count - metrics["ids"],
        "incomplete_rows": metrics["ids"] - metrics["kept"],
        "final_rows": metrics["kept"],
        "translated_rows": metrics["translated"],
    }
    return JobResult(clean_df, report_counts(spark, output, counts))


def translations_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that caches translation service responses."""
    return StoredTable(spark, path, schemas.TRANSLATIONS, ["source_text"])


def refresh_translations(
    raw_df: DataFrame,
    cache_table: StoredTable,
    translator_factory: TranslatorFactory,
    connections: int | None = None,
    attempts: int = 3,
    texts_per_save: int = 100_000,
    pause: float = 1.0,
) -> JobResult:
    """Translate each distinct Ethiopic text that has no usable translation, and upsert the results into the cache.

    Results are saved in batches, so a restart repeats only the in-flight batch. Texts that fail are recorded as
    failed and retried on the next run. ``connections`` limits the number of concurrent requests and defaults to the
    cluster's core count.

    If every request in a batch raises, or the service is still down at the end, the job saves its partial results
    and raises ConnectionError. An empty response is not an error.
    """
    backlog_df = materialize(
        translation_backlog(raw_df, cache_table.read()).select("source_text")
    )
    backlog_count = backlog_df.count()
    num_batches = math.ceil(backlog_count / texts_per_save)
    connections = connections or raw_df.sparkSession.sparkContext.defaultParallelism
    for batch_index in range(num_batches):
        batch_df = backlog_df.filter(
            F.pmod(F.xxhash64("source_text"), F.lit(num_batches)) == batch_index
        )
        if batch_df.isEmpty():
            continue
        observation = Observation()
        responses = fetch_translations(
            batch_df.repartition(connections, "source_text"),
            translator_factory,
            attempts,
            pause,
        )
        cache_table.upsert(
            responses.observe(
                observation,
                F.min("raised").alias("silent"),
                F.max("down").alias("down"),
            )
        )
        if observation.get["silent"] or (
            observation.get["down"] and batch_index == num_batches - 1
        ):
            raise ConnectionError(
                "the translation service is down; the answers so far are saved"
            )
    translations = cache_table.read()
    untranslated_count = backlog_df.join(
        translations.filter(has_text("translated_text")), "source_text", "left_anti"
    ).count()
    return JobResult(
        translations,
        {
            "translated_texts": backlog_count - untranslated_count,
            "untranslated_texts": untranslated_count,
        },
    )
