"""Queries that run a streaming job over all available files in a table and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.classifier import linear_classifier
from starsift.operators.warehouse_reports import get_reviews_with_bank_names
from starsift.plans.scratch import create_scratch_dir
from starsift.sources.tables import table, table_path
from starsift.sources.warehouse import open_working_copy
from starsift.streaming import monitoring, stages
from starsift.streaming.arrivals import FileStreamSource
from starsift.streaming.warehouse import load_reviews


def stream_ingest_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest app store payloads and return the typed review table."""
    output = output or create_scratch_dir(spark, "stream")
    source = FileStreamSource(table_path(data_dir, "store_payloads"))
    stages.ingest_payloads(
        spark, source, output, table(spark, data_dir, "bank_apps")
    ).awaitTermination()
    return stages.entries_table(spark, output).read()


def stream_clean_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally clean raw reviews and return the clean stage."""
    output = output or create_scratch_dir(spark, "stream")
    source = FileStreamSource(table_path(data_dir, "raw_reviews"))
    stages.clean_reviews(
        spark, source, output, table(spark, data_dir, "translations")
    ).awaitTermination()
    return stages.read_clean_reviews(spark, output)


def stream_enrich_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally add sentiment scores and themes to raw reviews that have text and a rating."""
    output = output or create_scratch_dir(spark, "stream")
    stages.enrich_reviews(
        spark,
        FileStreamSource(table_path(data_dir, "raw_reviews")),
        output,
        translations=table(spark, data_dir, "translations"),
        lexicon=table(spark, data_dir, "sentiment_lexicon"),
        classifier=linear_classifier(table(spark, data_dir, "model_weights")),
        theme_rules=table(spark, data_dir, "theme_rules"),
    ).awaitTermination()
    return stages.read_enriched_reviews(spark, output)


def stream_load_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the final stage into a working copy of the warehouse and return its reviews."""
    output = output or create_scratch_dir(spark, "stream")
    warehouse = open_working_copy(spark, data_dir, output)
    source = FileStreamSource(table_path(data_dir, "analyzed_reviews"))
    load_reviews(
        warehouse, source, output, table(spark, data_dir, "bank_apps")
    ).awaitTermination()
    return get_reviews_with_bank_names(
        warehouse.banks.read(), warehouse.reviews.read()
    ).drop("bank_id")


def stream_daily_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily sentiment per bank and flag days when most reviews are negative."""
    output = output or create_scratch_dir(spark, "stream")
    source = FileStreamSource(table_path(data_dir, "analyzed_reviews"))
    monitoring.watch_daily_sentiment(spark, source, output).awaitTermination()
    return monitoring.daily_table(spark, output).read()


def stream_pain_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update and return each bank's top two satisfaction drivers and pain points."""
    output = output or create_scratch_dir(spark, "stream")
    source = FileStreamSource(table_path(data_dir, "analyzed_reviews"))
    monitoring.watch_pain_points(spark, source, output).awaitTermination()
    return monitoring.theme_ranking_table(spark, output).read()
