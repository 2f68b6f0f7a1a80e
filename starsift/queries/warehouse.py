"""Queries that load, validate and read the warehouse. Mutating queries run on a copy of the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import warehouse as jobs
from starsift.operators import bank_checks, loading, warehouse_reports
from starsift.operators.classifier import linear_classifier
from starsift.operators.warehouse_reports import with_bank_names
from starsift.plans.scratch import create_scratch_dir
from starsift.sources import files
from starsift.sources.jdbc import Database, embedded_database
from starsift.sources.stages import require_input, write_table, write_report
from starsift.sources.tables import table, table_path, read_repartitioned_table
from starsift.sources.warehouse import Warehouse, open_working_copy

# Example ad hoc query: rank each bank's themes by the number of low ratings.
LOW_RATINGS_BY_THEME = """
SELECT bank_name, identified_theme, count(*) AS review_count, count(*) FILTER (WHERE rating <= 2) AS low_rating_count,
       avg(rating) AS avg_rating
FROM reviews JOIN banks USING (bank_id)
GROUP BY bank_name, identified_theme
ORDER BY bank_name, low_rating_count DESC, identified_theme
"""


def _read_warehouse_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "banks"), table(spark, data_dir, "reviews")


def load_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the final stage into the warehouse and return all warehouse reviews."""
    output = output or create_scratch_dir(spark, "warehouse")
    warehouse = open_working_copy(spark, data_dir, output)
    result = jobs.load(
        warehouse,
        table_path(data_dir, "analyzed_reviews"),
        output,
        table(spark, data_dir, "bank_apps"),
    )
    return warehouse_reports.get_reviews_with_bank_names(
        warehouse.banks.read(), result.rows
    ).drop("bank_id")


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the registry and final stage, and return each bank's review count and ID range."""
    output = output or create_scratch_dir(spark, "warehouse")
    warehouse = Warehouse(spark, output)
    registry = table(spark, data_dir, "bank_apps")
    result = jobs.load(
        warehouse,
        table_path(data_dir, "analyzed_reviews"),
        output,
        registry,
        rebuild=True,
    )
    review_stats = result.rows.groupBy("bank_id").agg(
        F.count("*").alias("review_count"),
        F.min("review_id").alias("min_review_id"),
        F.max("review_id").alias("max_review_id"),
    )
    return (
        warehouse.banks.read()
        .join(review_stats, "bank_id", "left")
        .fillna({"review_count": 0})
    )


def load_banks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert newly registered banks into the bank table and return all banks with their surrogate keys."""
    warehouse = open_working_copy(
        spark,
        data_dir,
        output or create_scratch_dir(spark, "warehouse"),
        tables=["banks"],
    )
    inserted = jobs.load_banks(
        warehouse, table(spark, data_dir, "bank_apps")
    ).selectExpr("bank_id", "true as added")
    banks = warehouse.banks.read().join(inserted, "bank_id", "left")
    return banks.selectExpr(
        "bank_name", "bank_id", "app_id", "added is not null as is_new"
    )


def resolve_bank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each final-stage row's ``bank_id`` in the current bank table. Unmatched rows get null."""
    resolved = loading.with_bank_ids(
        table(spark, data_dir, "analyzed_reviews"), table(spark, data_dir, "banks")
    )
    return resolved.select("ingest_seq", "bank", "bank_id")


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project final-stage rows onto the review fact table's schema without validating them."""
    return loading.to_fact_rows(
        table(spark, data_dir, "analyzed_reviews"),
        table(spark, data_dir, "banks"),
        "ingest_seq",
    )


def validate_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all constraint violations in the final stage and write the full invalid rows to a quarantine table."""
    final_stage = table(spark, data_dir, "analyzed_reviews")
    registry = table(spark, data_dir, "bank_apps")
    quarantine_path = files.join(
        output or create_scratch_dir(spark, "validation"), "quarantine.parquet"
    )
    violations = write_table(
        loading.find_constraint_violations(final_stage, registry), quarantine_path
    )
    return violations.select("ingest_seq", "reason", "review_id")


def validate_banks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return constraint violations and registry/warehouse mismatches per bank name, and quarantine invalid rows."""
    registry, (banks, reviews) = table(
        spark, data_dir, "bank_apps"
    ), _read_warehouse_tables(spark, data_dir)
    jobs.check_banks(registry, banks, output or create_scratch_dir(spark, "validation"))
    return bank_checks.find_bank_issues(registry, banks, reviews)


def load_final_csv(
    spark: SparkSession, data_dir: str, source: str, output: str | None = None
) -> DataFrame:
    """Load the final-stage CSV at ``source`` and return each row's typed values and load status."""
    output = output or create_scratch_dir(spark, "warehouse")
    require_input(spark, source)
    result = jobs.load(
        open_working_copy(spark, data_dir, output),
        source,
        output,
        table(spark, data_dir, "bank_apps"),
    )
    return result.reports["outcomes"].select(
        "ingest_seq", *loading.TYPED_COLUMNS, "bad_field", "load_status"
    )


def backfill_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore warehouse reviews with missing or invalid sentiment and return all reviews with their outcome."""
    warehouse = open_working_copy(
        spark,
        data_dir,
        output or create_scratch_dir(spark, "warehouse"),
        tables=["reviews"],
    )
    return jobs.backfill_sentiment(
        warehouse, linear_classifier(table(spark, data_dir, "model_weights"))
    ).rows


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the final stage and return row counts by bank name and load status."""
    final_stage = table(spark, data_dir, "analyzed_reviews")
    registry = table(spark, data_dir, "bank_apps")
    return loading.load_audit(final_stage, registry, table(spark, data_dir, "reviews"))


def cascade_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete unregistered banks and their reviews, and return the remaining reviews."""
    warehouse = open_working_copy(
        spark, data_dir, output or create_scratch_dir(spark, "warehouse")
    )
    remaining = jobs.remove_unregistered_banks(
        warehouse, table(spark, data_dir, "bank_apps")
    ).rows
    reviews_with_names = with_bank_names(remaining, warehouse.banks.read())
    return reviews_with_names.select(
        "review_id", "bank_id", "bank_name", "rating", "review_date"
    )


def retheme_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reapply the current theme rules to warehouse reviews and return the changes."""
    warehouse = open_working_copy(
        spark, data_dir, output or create_scratch_dir(spark, "warehouse")
    )
    return jobs.retheme(warehouse, table(spark, data_dir, "theme_rules")).rows


def jdbc_roundtrip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export both tables over JDBC and return the reviews read back from the database.

    ``database`` defaults to an embedded database, which is only accessible in local mode.
    """
    database = database or embedded_database(
        spark, create_scratch_dir(spark, "database")
    )
    jobs.export_tables(
        table(spark, data_dir, "banks"),
        read_repartitioned_table(spark, data_dir, "reviews"),
        database,
    )
    return warehouse_reports.get_reviews_with_bank_names(
        *jobs.import_tables(spark, database)
    )


def run_sql(
    spark: SparkSession, data_dir: str, statement: str = LOW_RATINGS_BY_THEME
) -> DataFrame:
    """Run an ad hoc SQL query against ``banks`` and ``reviews``."""
    return warehouse_reports.run_sql(
        *_read_warehouse_tables(spark, data_dir), statement
    )


def verify_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the seven integrity reports and return one summary row per bank."""
    return jobs.verify(
        *_read_warehouse_tables(spark, data_dir),
        output or create_scratch_dir(spark, "verification")
    ).rows


def wh_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse reviews per bank."""
    return warehouse_reports.review_counts(
        warehouse_reports.compute_bank_metrics(*_read_warehouse_tables(spark, data_dir))
    )


def wh_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum rating per bank."""
    return warehouse_reports.rating_stats(
        warehouse_reports.compute_bank_metrics(*_read_warehouse_tables(spark, data_dir))
    )


def wh_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each sentiment label per bank."""
    return warehouse_reports.sentiment_distribution(
        *_read_warehouse_tables(spark, data_dir)
    )


def wh_theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse reviews per bank and theme."""
    return warehouse_reports.theme_counts(*_read_warehouse_tables(spark, data_dir))


def wh_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in six core columns of the review table."""
    return warehouse_reports.count_nulls(table(spark, data_dir, "reviews"))


def wh_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment score per bank."""
    return warehouse_reports.sentiment_score(
        warehouse_reports.compute_bank_metrics(*_read_warehouse_tables(spark, data_dir))
    )


def wh_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse reviews per bank and star rating."""
    return warehouse_reports.rating_counts(*_read_warehouse_tables(spark, data_dir))


def rating_bank_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rating-by-bank pivot table as a report and return its cells in long format."""
    cells = warehouse_reports.rating_bank_cells(
        *_read_warehouse_tables(spark, data_dir)
    )
    pivoted = warehouse_reports.pivot_ratings_by_bank(cells)
    write_report(
        pivoted, output or create_scratch_dir(spark, "report"), "rating_by_bank"
    )
    return cells


def wh_recent_complaints(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Return negative reviews from the last 30 days.

    Pass ``bank``, ``label``, ``theme``, ``days`` or ``until`` to override the default filters.
    """
    return warehouse_reports.find_reviews(
        *_read_warehouse_tables(spark, data_dir), **filters
    )
