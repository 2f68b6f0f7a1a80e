"""Constraint checks for the bank table, and reconciliation of stored banks against the registry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LENGTH = 255

# Maps each finding to a SQL condition on the rows of both tables, aggregated by bank name.
VIOLATIONS = {
    "name_too_long": f"length(bank_name) > {MAX_LENGTH}",
    "app_id_too_long": f"longest_app_id > {MAX_LENGTH}",
    "duplicate_name": "stored > 1",
}
MISMATCHES = {
    "not_stored": "stored = 0",
    "not_registered": "registered = 0",
    "app_id_differs": "stored > 0 and registered > 0 and several_app_ids",
}


def find_bank_issues(
    registry: DataFrame, banks: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per bank name and ``finding``, with the number of stored reviews affected."""
    banks_with_counts = banks.join(
        reviews.groupBy("bank_id").count(), "bank_id", "left"
    )
    combined = banks_with_counts.selectExpr(
        "bank_name", "app_id", "true as is_stored", "count"
    ).union(registry.selectExpr("bank_name", "app_id", "false", "0L"))
    bank_stats = (
        combined.filter("bank_name is not null")
        .groupBy("bank_name")
        .agg(
            F.expr("count_if(is_stored) as stored"),
            F.expr("count_if(not is_stored) as registered"),
            F.expr("max(length(app_id)) as longest_app_id"),
            F.expr("min(app_id) != max(app_id) as several_app_ids"),
            F.expr("coalesce(sum(count), 0) as review_count"),
        )
    )
    checks = [
        F.when(F.expr(condition), name)
        for name, condition in {**VIOLATIONS, **MISMATCHES}.items()
    ]
    findings = bank_stats.select(
        "bank_name",
        F.explode(F.array_compact(F.array(*checks))).alias("finding"),
        "review_count",
    )
    is_violation = F.col("finding").isin(*VIOLATIONS).alias("is_violation")
    return findings.select("bank_name", "finding", is_violation, "review_count")


def _with_violations(df: DataFrame, is_duplicate) -> DataFrame:
    conditions = {
        "missing_name": F.isnull("bank_name"),
        "missing_app_id": F.isnull("app_id"),
        "name_too_long": F.length("bank_name") > MAX_LENGTH,
        "app_id_too_long": F.length("app_id") > MAX_LENGTH,
        "duplicate_name": F.isnotnull("bank_name") & is_duplicate,
    }
    violations = F.array(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )
    return df.withColumn("reasons", violations).withColumn(
        "reasons", F.array_compact("reasons")
    )


def validate_registry(registry: DataFrame) -> DataFrame:
    """Add constraint violations as ``reasons``. For each bank name, rows after the first listed are duplicates."""
    window = Window.partitionBy("bank_name").orderBy(
        *map(F.asc_nulls_last, ("list_order", "app_id", "short_name"))
    )
    return _with_violations(registry, F.row_number().over(window) > 1)


def validate_banks(banks: DataFrame) -> DataFrame:
    """Add constraint violations as ``reasons``. All stored rows that share a bank name are flagged as duplicates."""
    return _with_violations(
        banks, F.count("*").over(Window.partitionBy("bank_name")) > 1
    )
