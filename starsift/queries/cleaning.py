"""Queries that clean, translate, export and profile the raw stage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.functions.text import has_ethiopic
from starsift.jobs import clean as jobs
from starsift.operators import cleaning, profiling, translation
from starsift.plans.scratch import create_scratch_dir
from starsift.sources.csv import read_per_bank, write_csv, write_per_bank
from starsift.sources.stages import (
    export_path,
    per_bank_path,
    read_stage,
    write_reports,
)
from starsift.sources.tables import table, table_path, read_repartitioned_table


def clean_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean stage, combined and per bank, and return it."""
    source_path = table_path(data_dir, "raw_reviews")
    translations_df = table(spark, data_dir, "translations")
    return jobs.clean(
        spark,
        source_path,
        output or create_scratch_dir(spark, "clean"),
        translations_df,
    ).rows


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw reviews by store id, keeping the first row."""
    return cleaning.dedup_reviews(table(spark, data_dir, "raw_reviews"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with missing review text or a missing rating."""
    return cleaning.drop_incomplete(table(spark, data_dir, "raw_reviews"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw review's timestamp into a date, or null if it is invalid."""
    return cleaning.normalize_dates(table(spark, data_dir, "raw_reviews")).select(
        "ingest_seq", "review_date"
    )


def detect_ethiopic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw reviews that contain Ethiopic script and therefore need translation."""
    return table(spark, data_dir, "raw_reviews").select(
        "ingest_seq", has_ethiopic("review").alias("is_ethiopic")
    )


def translate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply saved English translations to raw reviews where available, and add the lookup status."""
    raw_df = table(spark, data_dir, "raw_reviews")
    translations_df = table(spark, data_dir, "translations")
    return translation.translate_reviews(
        raw_df.select("ingest_seq", "review"), translations_df
    )


def translation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bank's raw reviews in Ethiopic script and how many of them are translated."""
    return translation.translation_audit(
        table(spark, data_dir, "raw_reviews"), table(spark, data_dir, "translations")
    )


def translation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct Ethiopic texts that still need translation."""
    raw_df = table(spark, data_dir, "raw_reviews")
    translations_df = table(spark, data_dir, "translations")
    return translation.translation_backlog(raw_df, translations_df)


def refresh_translations(
    spark: SparkSession,
    data_dir: str,
    translator_factory: translation.TranslatorFactory,
    output: str | None = None,
) -> DataFrame:
    """Backfill a copy of the translations table using the caller's translation service, and return it."""
    translations_table = jobs.translations_table(
        spark, output or create_scratch_dir(spark, "translations")
    )
    if not translations_table.exists():
        translations_table.start_from(table_path(data_dir, "translations"))
    return jobs.refresh_translations(
        table(spark, data_dir, "raw_reviews"), translations_table, translator_factory
    ).rows


def stage_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw stage as CSV and read it back."""
    path = export_path(output or create_scratch_dir(spark, "raw"))
    write_csv(read_repartitioned_table(spark, data_dir, "raw_reviews"), path)
    return read_stage(spark, path, schemas.RAW)


def export_per_bank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each bank's clean reviews to its own CSV output, and return a manifest summarizing the files."""
    export_dir = per_bank_path(output or create_scratch_dir(spark, "clean"))
    clean_df = cleaning.clean_reviews(
        table(spark, data_dir, "raw_reviews"), table(spark, data_dir, "translations")
    )
    write_per_bank(clean_df.select(*schemas.CLEAN.names), export_dir)
    return (
        read_per_bank(spark, export_dir, schemas.CLEAN)
        .groupBy("bank_slug")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("bank").alias("bank_count"),
            F.sum(F.length("review")).alias("text_chars"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows cleaning removes, and why."""
    return cleaning.cleaning_audit(table(spark, data_dir, "raw_reviews"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean reviews per star rating."""
    return cleaning.rating_distribution(table(spark, data_dir, "raw_reviews"))


def bank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bank has at least 400 clean reviews, and their date range."""
    return cleaning.bank_coverage(
        table(spark, data_dir, "raw_reviews"), table(spark, data_dir, "bank_apps")
    )


def dataset_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the raw and final stages (size, bank count, date range), and write preview and bank list reports."""
    raw_df = table(spark, data_dir, "raw_reviews")
    final_df = table(spark, data_dir, "analyzed_reviews")
    report_builders = {}
    for stage, stage_df in {"raw": raw_df, "final": final_df}.items():
        report_builders[f"{stage}_preview"] = partial(profiling.preview, stage_df)
        report_builders[f"{stage}_banks"] = partial(profiling.distinct_banks, stage_df)
    write_reports(
        spark, report_builders, output or create_scratch_dir(spark, "profile")
    )
    raw_profile_df = profiling.profile_stage(cleaning.normalize_dates(raw_df), "raw")
    return raw_profile_df.unionByName(profiling.profile_stage(final_df, "final"))


def distinct_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bank names in the final stage, including spelling variants."""
    return profiling.distinct_banks(table(spark, data_dir, "analyzed_reviews"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw stage."""
    return profiling.null_profile(table(spark, data_dir, "raw_reviews"))


def duplicate_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate store ids in the raw stage, and how many have conflicting content."""
    return profiling.duplicate_id_count(table(spark, data_dir, "raw_reviews"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each bank, label and theme in the final stage, including misspellings."""
    columns = ["bank", "vader_label", "distilbert_label", "identified_theme"]
    return profiling.value_counts(table(spark, data_dir, "analyzed_reviews"), columns)


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ids and texts in the raw stage, per bank and overall."""
    return profiling.approx_distinct_reviews(table(spark, data_dir, "raw_reviews"))
