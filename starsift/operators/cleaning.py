"""Clean raw reviews and audit the rows that cleaning removes.

Deduplication runs before the completeness filter, so an id whose first row is incomplete is dropped even if a later
row is complete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift import schemas
from starsift.functions.dates import parse_date
from starsift.functions.text import has_text
from starsift.operators.translation import translate_reviews
from starsift.plans.ranking import first_per_key

MIN_REVIEWS_PER_BANK = 400


def is_complete() -> Column:
    """Return a predicate that is true for rows with both review text and a rating."""
    return has_text("review") & F.col("rating").isNotNull()


def dedup_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicate by store review id, keeping the first row. Rows with a null id are treated as one review."""
    return first_per_key(raw, "id")


def drop_incomplete(reviews: DataFrame) -> DataFrame:
    """Drop rows that are missing review text or a rating."""
    return reviews.filter(is_complete())


def normalize_dates(raw: DataFrame) -> DataFrame:
    """Replace the ``review_time`` string with a parsed ``review_date``, which is null for invalid timestamps."""
    return raw.withColumn("review_date", parse_date(F.col("review_time"))).drop(
        "review_time"
    )


def retained_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass cleaning, dropping the review text first to avoid shuffling it."""
    return dedup_reviews(
        raw.withColumn("complete", is_complete()).drop("review")
    ).filter("complete")


def first_copies(raw: DataFrame, translations: DataFrame) -> DataFrame:
    """Parse dates, deduplicate and translate reviews, adding ``translation_status``. Incomplete rows are kept."""
    deduplicated = translate_reviews(dedup_reviews(normalize_dates(raw)), translations)
    return deduplicated.select(
        *schemas.DEDUPLICATED_REVIEWS.names, "translation_status"
    )


def clean_reviews(raw: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the clean stage, with ``translation_status`` as an extra last column."""
    return drop_incomplete(first_copies(raw, translations)).drop("id")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return a single row with the original, duplicate, incomplete and final row counts."""
    id_stats = raw.groupBy("id").agg(
        F.count("*").alias("copies"),
        F.min_by(is_complete(), "ingest_seq").alias("complete"),
    )
    return id_stats.selectExpr(
        "coalesce(sum(copies), 0) as original_rows",
        "coalesce(sum(copies - 1), 0) as duplicate_rows",
        "count_if(not complete) as incomplete_rows",
        "count_if(complete) as final_rows",
    )


def rating_distribution(raw: DataFrame) -> DataFrame:
    """Count clean reviews per star rating."""
    return (
        retained_rows(raw)
        .groupBy("rating")
        .agg(F.count("*").alias("review_count"))
        .orderBy("rating")
    )


def bank_coverage(
    raw: DataFrame, registry: DataFrame, min_reviews: int = MIN_REVIEWS_PER_BANK
) -> DataFrame:
    """Report each bank's clean review count, date range and whether it meets ``min_reviews``.

    Registered banks with no reviews are included.
    """
    reviews = retained_rows(normalize_dates(raw)).selectExpr(
        "bank", "review_date", "false as listed"
    )
    registered_banks = registry.selectExpr("bank_name as bank", "true as listed")
    review_count = F.expr("count_if(not listed)")
    return (
        reviews.filter("bank is not null")
        .unionByName(registered_banks, allowMissingColumns=True)
        .groupBy("bank")
        .agg(
            F.bool_or("listed").alias("registered"),
            review_count.alias("review_count"),
            (review_count >= min_reviews).alias("meets_minimum"),
            (review_count - F.count("review_date")).alias("undated_count"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
    )
