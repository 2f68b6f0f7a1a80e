"""Jobs that ingest landed app-store responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.jobs.result import JobResult, report_counts
from starsift.operators import ingest
from starsift.plans.parallel import run_concurrently
from starsift.plans.scratch import materialize
from starsift.plans.sizing import repartition_if_small
from starsift.sources import files
from starsift.sources.csv import write_csv
from starsift.sources.stages import export_path, read_feeds, store_stage, write_table
from starsift.sources.stored import KEY_BUCKETS, StoredTable


def quarantine_path(output: str) -> str:
    """Return the quarantine path under ``output`` for entries whose payload is not a JSON object."""
    return files.join(output, "unreadable.parquet")


def _quarantine_malformed(entries: DataFrame, output: str) -> DataFrame:
    return write_table(ingest.get_malformed_entries(entries), quarantine_path(output))


def route_entries(entries: DataFrame, registry: DataFrame, output: str) -> DataFrame:
    """Quarantine malformed entries and return the rest enriched with their bank, parsing each payload only once."""
    entries = materialize(entries)
    _quarantine_malformed(entries, output)
    return ingest.enrich_with_app_metadata(entries, registry)


def collect(
    spark: SparkSession,
    feeds: str | Sequence[str],
    output: str,
    registry: DataFrame,
    lang: str = ingest.DEFAULT_LANG,
    country: str = ingest.DEFAULT_COUNTRY,
    count: int | None = ingest.REVIEWS_PER_BANK,
) -> JobResult:
    """Write the raw stage with each registered bank's latest ``count`` reviews in one locale, or all if None."""
    payloads = ingest.filter_requested_feeds(
        repartition_if_small(read_feeds(spark, feeds)), registry, lang, country
    )
    entries = (
        ingest.deduplicate_entries(payloads)
        if count is None
        else ingest.get_recent_entries(payloads, count)
    )
    entries = materialize(entries)

    def write_stage() -> tuple[DataFrame, int]:
        observation = Observation()
        numbered_df = ingest.build_raw_stage(
            ingest.enrich_with_app_metadata(entries, registry)
        )
        stage_df = store_stage(
            numbered_df.observe(observation, F.count("*").alias("rows")), output
        )
        write_csv(stage_df, export_path(output))
        return stage_df, observation.get["rows"]

    (raw_df, raw_count), malformed_count = run_concurrently(
        spark, write_stage, lambda: _quarantine_malformed(entries, output).count()
    )
    return JobResult(
        raw_df,
        report_counts(
            spark, output, {"raw_rows": raw_count, "unreadable_rows": malformed_count}
        ),
    )


def versions_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table holding the current version of each app-store review."""
    return StoredTable(
        spark, path, schemas.CURRENT_VERSIONS, ["id"], buckets=KEY_BUCKETS
    )


def merge_fetch(
    payloads: DataFrame, registry: DataFrame, versions: StoredTable
) -> None:
    """Upsert a fetched batch into the :func:`versions_table`, inserting new ids and updating edited reviews.

    Batches may arrive out of order or be replayed. Only the ids present in the batch are written.
    """
    updates = ingest.to_review_versions(
        ingest.enrich_with_app_metadata(ingest.with_parsed_payload(payloads), registry)
    )
    if versions.exists():
        updates = materialize(updates)
        updates = updates.unionByName(versions.rows_matching(updates))
    versions.upsert(ingest.merge_review_versions(updates))
