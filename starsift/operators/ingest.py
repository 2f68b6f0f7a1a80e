"""Parse landed app store responses into typed review records."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift import schemas
from starsift.functions.dates import parse_timestamp
from starsift.functions.evaluation import pushdown_barrier
from starsift.plans.ranking import with_row_numbers
from starsift.plans.sizing import broadcast_if_small

STORE_NAME = "Google Play"
DEFAULT_LANG = "en"
DEFAULT_COUNTRY = "et"
REVIEWS_PER_BANK = 600

# Read fields as variants to preserve their JSON type; a string field would also accept numbers and objects.
_PAYLOAD_FIELDS = "reviewId variant, content variant, score variant, at variant"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process so that it cannot collide with payload content.
_END_SENTINEL = uuid.uuid4().hex


def with_parsed_payload(entries: DataFrame) -> DataFrame:
    """Add ``readable`` (the payload is exactly one JSON object) and the parsed ``id``, ``review``, ``rating`` and
    ``review_time``. Fields that are missing or have the wrong JSON type are null."""
    # Spark's parser stops after the first value, so append a sentinel element to detect trailing content.
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(f', {{"_end": "{_END_SENTINEL}"}}]')
    )
    parsed = F.from_json(
        wrapped_payload, f"array<struct<{_PAYLOAD_FIELDS}, _end string>>", _STRICT_JSON
    )
    is_single_object = f"size(_parsed) = 2 and get(_parsed, 0) is not null and get(_parsed, 1)._end = '{_END_SENTINEL}'"
    score_expr = "get(_parsed, 0).score"

    def extract_string_field(field_name: str) -> Column:
        # Only JSON strings can be cast to binary, and the cast is much cheaper than checking the type.
        return F.expr(f"string(try_cast(get(_parsed, 0).{field_name} as binary))")

    return (
        entries.withColumn("_parsed", pushdown_barrier(parsed))
        .withColumns(
            {
                "readable": F.expr(f"coalesce({is_single_object}, false)"),
                "id": extract_string_field("reviewId"),
                "review": extract_string_field("content"),
                "rating": F.expr(
                    f"if(schema_of_variant({score_expr}) = 'BIGINT', try_cast({score_expr} as int), null)"
                ),
                "review_time": extract_string_field("at"),
            }
        )
        .withColumn("review_time", parse_timestamp(F.col("review_time")))
        .drop("_parsed")
    )


def _parse_entries(payloads: DataFrame) -> DataFrame:
    """Parse entries, keeping the raw ``payload`` only for malformed ones to halve the shuffle size."""
    return with_parsed_payload(payloads).withColumn(
        "payload", F.expr("if(readable, null, payload)")
    )


def deduplicate_entries(payloads: DataFrame) -> DataFrame:
    """Parse landed entries and deduplicate them by ``entry_seq``."""
    return _parse_entries(payloads).dropDuplicates(["entry_seq"])


def get_recent_entries(payloads: DataFrame, limit: int) -> DataFrame:
    """Return each app's latest ``limit`` entries plus all malformed entries, with ``recency_rank``.

    Entries are parsed and deduplicated as in :func:`deduplicate_entries`. The limit is applied per input partition
    first, so an app's task receives at most ``limit`` entries from each partition regardless of redeliveries.
    Duplicates share a dense rank, so they do not count towards the limit and are dropped in the same step.
    """

    def get_latest_per_group(entries: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*partition_cols).orderBy(*_newest_first())
        )
        recent = entries.withColumn("recency_rank", rank).filter(
            F.col("recency_rank") <= limit
        )
        return recent.dropDuplicates([*partition_cols, "entry_seq"])

    temp_cols = {
        "_split": F.spark_partition_id(),
        "_alone": F.expr("if(readable, null, entry_seq)"),
    }
    candidates = get_latest_per_group(
        _parse_entries(payloads).withColumns(temp_cols), "_split", "app_id", "_alone"
    )
    return get_latest_per_group(candidates, "app_id", "_alone").drop(*temp_cols)


def get_malformed_entries(entries: DataFrame) -> DataFrame:
    """Return the malformed rows from :func:`deduplicate_entries` in their landing schema, for quarantine."""
    return entries.filter("not readable").select(*schemas.STORE_PAYLOADS.names)


def _map_apps_to_banks(registry: DataFrame) -> DataFrame:
    """Map each app to the first bank that lists it in the registry."""
    first_bank = F.min(F.struct("list_order", F.col("bank_name").alias("bank"))).alias(
        "owner"
    )
    return broadcast_if_small(
        registry.groupBy("app_id").agg(first_bank).select("app_id", "owner.*")
    )


def enrich_with_app_metadata(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep well-formed parsed entries and add ``source``, plus ``bank`` and ``list_order`` for registered apps."""
    enriched = entries.filter("readable").join(
        _map_apps_to_banks(registry), "app_id", "left"
    )
    return enriched.withColumn("source", F.lit(STORE_NAME))


def filter_requested_feeds(
    payloads: DataFrame, registry: DataFrame, lang: str, country: str
) -> DataFrame:
    """Filter landed entries to registered apps in the given locale, before any payload is parsed."""
    locale_payloads = payloads.filter(
        (F.col("lang") == lang) & (F.col("country") == country)
    )
    return locale_payloads.join(
        broadcast_if_small(registry.select("app_id")), "app_id", "left_semi"
    )


def _newest_first() -> list[Column]:
    return [
        F.desc_nulls_last("review_time"),
        F.asc_nulls_last("id"),
        F.asc("entry_seq"),
    ]


def build_raw_stage(reviews: DataFrame) -> DataFrame:
    """Assign ``ingest_seq`` to the output of :func:`enrich_with_app_metadata`, by registry order then newest first."""
    reviews = reviews.select("list_order", *schemas.ENTRIES.names)
    return with_row_numbers(
        reviews, ["list_order", *_newest_first()], "ingest_seq"
    ).select(*schemas.RAW.names)


def feed_audit(
    payloads: DataFrame,
    registry: DataFrame,
    lang: str = DEFAULT_LANG,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Report row counts by ingestion outcome and the last fetch time per app, including registered apps with no rows."""
    in_locale = F.col("lang").eqNullSafe(lang) & F.col("country").eqNullSafe(country)
    entries = (
        with_parsed_payload(payloads)
        .groupBy(
            "entry_seq",
            "app_id",
            "fetched_at",
            "readable",
            in_locale.alias("in_locale"),
        )
        .agg(F.count("*").alias("copies"))
    )
    registered_apps = registry.select("app_id", F.lit(True).alias("listed"))
    return (
        entries.unionByName(registered_apps, allowMissingColumns=True)
        .groupBy("app_id")
        .agg(
            F.expr("count(listed) > 0 as registered"),
            F.expr("coalesce(sum(copies), 0) as landed_rows"),
            F.expr("coalesce(sum(copies - 1), 0) as redelivered_rows"),
            F.expr("count_if(not readable) as unreadable_rows"),
            F.expr("count_if(readable and not in_locale) as other_locale_rows"),
            F.expr("count_if(readable and in_locale) as usable_rows"),
            F.expr("max(fetched_at) as last_fetched_at"),
        )
    )


def to_review_versions(reviews: DataFrame) -> DataFrame:
    """Convert each row from :func:`enrich_with_app_metadata` to a standalone version record, dropping null ids."""
    versions = reviews.withColumns(
        {"first_entry_seq": F.col("entry_seq"), "first_rating": F.col("rating")}
    )
    return versions.filter("id is not null").select(*schemas.CURRENT_VERSIONS.names)


def merge_review_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per id, keeping the latest edit and the first ingested rating.

    The output has the version schema, so it can be merged again. The merge is order-independent and idempotent.
    """
    latest = F.max(
        F.struct("review_time", "entry_seq", "bank", "review", "rating")
    ).alias("latest")
    earliest = F.min(F.struct("first_entry_seq", "first_rating")).alias("earliest")
    merged = (
        versions.groupBy("id")
        .agg(latest, earliest)
        .select("id", "latest.*", "earliest.*")
    )
    return merged.select(*schemas.CURRENT_VERSIONS.names)
