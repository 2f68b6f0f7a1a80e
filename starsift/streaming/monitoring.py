"""Live sentiment metrics over a stream of analyzed reviews.

Both jobs are streaming aggregations. Their state is a few counters per bank and day or theme, not per review.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.operators.insights import aggregate_by_bank, mean_of
from starsift.operators.theme_reports import (
    TOP_PER_KIND,
    drivers_pain_points,
    aggregate_by_theme,
)
from starsift.sources import files
from starsift.sources.stored import StoredTable
from starsift.streaming.arrivals import FileStreamSource

MIN_REVIEWS_FOR_ALERT = 5


def daily_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of daily metrics per bank that :func:`watch_daily_sentiment` maintains in ``output``."""
    return StoredTable(
        spark,
        files.join(output, "daily"),
        schemas.DAILY_SENTIMENT,
        ["bank", "review_date"],
    )


def watch_daily_sentiment(
    spark: SparkSession,
    source: FileStreamSource,
    output: str,
    min_reviews: int = MIN_REVIEWS_FOR_ALERT,
) -> StreamingQuery:
    """Maintain daily metrics per bank, flagging days with at least ``min_reviews`` reviews and a negative majority."""
    reviews_df = source.read(spark, schemas.ANALYZED).select(
        "bank", "review_date", "vader_label", "vader_score"
    )
    daily_df = aggregate_by_bank(
        reviews_df.filter("review_date is not null"), "review_date"
    ).select(
        "bank",
        "review_date",
        F.col("tallied").alias("review_count"),
        F.col("negative").alias("negative_count"),
        mean_of("vader_score"),
        F.expr(f"tallied >= {min_reviews} and negative * 2 > tallied as alert"),
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        daily_table(spark, output).upsert(updates_df)

    return source.start(daily_df, process_batch, output, mode="update")


def theme_ranking_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the theme ranking table that :func:`watch_pain_points` maintains in ``output``."""
    return StoredTable(
        spark,
        files.join(output, "board"),
        schemas.THEME_RANKING,
        ["bank", "kind", "theme_rank"],
    )


def watch_pain_points(
    spark: SparkSession,
    source: FileStreamSource,
    output: str,
    limit: int = TOP_PER_KIND,
) -> StreamingQuery:
    """Maintain each bank's top satisfaction drivers and pain points, removing themes that fall out of the ranking."""

    def process_batch(counts_df: DataFrame, _: int) -> None:
        theme_ranking_table(spark, output).overwrite(
            drivers_pain_points(counts_df, limit)
        )

    reviews_df = source.read(spark, schemas.ANALYZED).select(
        "bank", "identified_theme", "vader_label"
    )
    return source.start(
        aggregate_by_theme(reviews_df), process_batch, output, mode="complete"
    )
