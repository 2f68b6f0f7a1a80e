"""Queries over landed app store payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.collect import collect, merge_fetch, route_entries, versions_table
from starsift.operators import ingest
from starsift.plans.scratch import create_scratch_dir
from starsift.sources.tables import table, table_path, read_repartitioned_table


def collect_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the raw stage: each registered bank's 600 latest reviews in the default locale."""
    payloads_path = table_path(data_dir, "store_payloads")
    registry_df = table(spark, data_dir, "bank_apps")
    return collect(
        spark, payloads_path, output or create_scratch_dir(spark, "raw"), registry_df
    ).rows


def ingest_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse entries from all apps and locales into typed reviews with their bank, quarantining malformed entries."""
    payloads_df = read_repartitioned_table(spark, data_dir, "store_payloads")
    registry_df = table(spark, data_dir, "bank_apps")
    return route_entries(
        ingest.deduplicate_entries(payloads_df),
        registry_df,
        output or create_scratch_dir(spark, "ingest"),
    ).select(
        "entry_seq",
        "app_id",
        "lang",
        "country",
        "id",
        "review",
        "rating",
        "review_time",
        "bank",
        "source",
    )


def newest_per_app(
    spark: SparkSession, data_dir: str, limit: int = ingest.REVIEWS_PER_BANK
) -> DataFrame:
    """Return each registered app's latest reviews in the default locale, ranked by recency."""
    payloads_df = read_repartitioned_table(spark, data_dir, "store_payloads")
    registry_df = table(spark, data_dir, "bank_apps")
    requested_df = ingest.filter_requested_feeds(
        payloads_df, registry_df, ingest.DEFAULT_LANG, ingest.DEFAULT_COUNTRY
    )
    reviews_df = ingest.get_recent_entries(requested_df, limit).filter("readable")
    return reviews_df.select(
        "app_id", "recency_rank", "entry_seq", "id", "review", "rating", "review_time"
    )


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each app's landed entries by ingestion outcome, including empty and unregistered feeds."""
    return ingest.feed_audit(
        read_repartitioned_table(spark, data_dir, "store_payloads"),
        table(spark, data_dir, "bank_apps"),
    )


def upsert_edited_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all earlier fetches, then those from the latest day, and return each review's current version."""
    payloads_df = read_repartitioned_table(spark, data_dir, "store_payloads")
    registry_df = table(spark, data_dir, "bank_apps")
    last_fetch_date = (
        table(spark, data_dir, "store_payloads")
        .selectExpr("string(date(max(fetched_at)))")
        .first()[0]
    )
    fetched_at = F.col("fetched_at")
    cutoff = F.lit(last_fetch_date).cast("timestamp_ntz")
    target_table = versions_table(
        spark, output or create_scratch_dir(spark, "versions")
    )
    for batch_filter in (
        fetched_at.isNull() | (fetched_at < cutoff),
        fetched_at >= cutoff,
    ):
        merge_fetch(payloads_df.filter(batch_filter), registry_df, target_table)
    return target_table.read()
