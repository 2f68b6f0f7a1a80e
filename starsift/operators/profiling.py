"""Data profiling for a stage: row counts, nulls, duplicates and value distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import has_text
from starsift.plans.sizing import materialize_lookup
from starsift.plans.tallies import per_bank_and_overall

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def profile_stage(reviews: DataFrame, stage: str) -> DataFrame:
    """Return one row with the stage's row, column and bank counts and its ``review_date`` range."""
    return reviews.select(
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        F.lit(len(reviews.columns)).alias("column_count"),
        F.count_distinct("bank").alias("bank_count"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def preview(reviews: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows of a stage.

    The ``ingest_seq`` cutoff is computed first, so only the matching row groups are read in full.
    """
    max_seq = (
        reviews.select("ingest_seq")
        .orderBy("ingest_seq")
        .limit(rows)
        .agg(F.max("ingest_seq"))
        .first()[0]
    )
    return (
        reviews.filter(F.col("ingest_seq") <= max_seq).orderBy("ingest_seq").limit(rows)
    )


def distinct_banks(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-null bank names, including spelling variants."""
    return reviews.select("bank").dropna().distinct()


def null_profile(reviews: DataFrame) -> DataFrame:
    """Count missing values per column. Empty strings count as missing, as they would in a CSV file."""
    null_counts = [
        F.count_if(~has_text(name) if dtype == "string" else F.isnull(name)).alias(name)
        for name, dtype in reviews.dtypes
        if name != "ingest_seq"
    ]
    return reviews.agg(*null_counts).unpivot([], None, "column_name", "null_count")


def duplicate_id_count(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicate app store ids, including how many differ in text or rating.

    Ids are counted first, so texts are compared only for duplicate ids.
    """
    # Wrapping the id in a struct makes the join key null-safe.
    keyed = raw.select(F.struct("id").alias("key"), "ingest_seq", "review", "rating")
    duplicates = materialize_lookup(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    versions = (
        duplicates.join_to(keyed, ["key"], ["ingest_seq"], "inner")
        .groupBy("key", "review", "rating")
        .count()
    )
    id_counts = versions.groupBy("key").agg(
        F.sum("count").alias("copies"), F.count("*").alias("versions")
    )
    return id_counts.selectExpr(
        "coalesce(sum(copies - 1), 0) as duplicate_rows",
        "count(*) as repeated_ids",
        "count_if(versions > 1) as differing_ids",
        f"coalesce(max(copies), {0 if raw.isEmpty() else 1}) as max_copies",
    )


def value_counts(reviews: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value of the given string columns in a single scan, most frequent first."""
    values = reviews.unpivot([], list(columns), "column_name", "column_value").dropna()
    counts = values.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count")
    )
    return counts.orderBy("column_name", F.desc("row_count"), "column_value")


def approx_distinct_reviews(raw: DataFrame) -> DataFrame:
    """Estimate distinct ids and texts per bank and overall. Only fixed-size sketches are shuffled.

    A theta sketch keeps the smallest hashes it has seen, so row order and duplicates do not affect the estimate.
    """
    sketches = raw.groupBy("bank").agg(
        F.count("*").alias("row_count"),
        # Sketches ignore empty strings, so add a prefix to every value.
        *[
            F.theta_sketch_agg(F.concat(F.lit("="), name), _SKETCH_BITS).alias(name)
            for name in ("id", "review")
        ],
    )
    aggregations = [
        F.expr("coalesce(sum(row_count), 0) as row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("id", _SKETCH_BITS)).alias(
            "approx_ids"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("review", _SKETCH_BITS)).alias(
            "approx_texts"
        ),
    ]
    return per_bank_and_overall(sketches, aggregations)
