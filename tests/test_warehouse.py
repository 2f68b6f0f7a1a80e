"""Tests for loading, maintaining, exporting and querying the warehouse."""

import datetime
import math

import pytest
from pyspark.errors import ParseException

from starsift import schemas
from starsift.operators import warehouse_reports
from starsift.operators.classifier import batch_classifier
from starsift.queries import warehouse as queries
from starsift.queries import warehouse_sql
from starsift.sources.tables import table
from starsift.sources.warehouse import Warehouse, open_working_copy
from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    read_report,
    collect_rows,
    run_duckdb,
)


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    return open_working_copy(spark, awkward_dir, str(tmp_path / "warehouse"))


@pytest.fixture
def registry(spark, awkward_dir):
    return table(spark, awkward_dir, "bank_apps")


@pytest.fixture
def tables(spark, awkward_dir):
    return table(spark, awkward_dir, "banks"), table(spark, awkward_dir, "reviews")


def test_small_append_is_not_partitioned_by_bank_until_compaction(
    spark, frame, tmp_path
):
    reviews_table = Warehouse(spark, str(tmp_path)).reviews
    rows = [{"review_id": i, "bank_id": i % 10} for i in range(40)]
    reviews_table.append(frame(schemas.REVIEWS, rows[:20]))
    initial_file_count = len(reviews_table.read().inputFiles())
    reviews_table.append(frame(schemas.REVIEWS, rows[20:]))
    assert (
        len(reviews_table.read().inputFiles()) - initial_file_count
        < 10
        <= initial_file_count
    )
    reviews_table.compact()
    assert all("bank_id=" in path for path in reviews_table.read().inputFiles())
    assert_rows(
        collect_rows(reviews_table.read(), "review_id", "bank_id"),
        [tuple(row.values()) for row in rows],
    )


def test_rebuild_replaces_existing_data_and_lookups_prune_partitions(
    spark, warehouse, awkward_dir, settings
):
    rebuilt_df = queries.rebuild_warehouse(spark, awkward_dir, warehouse.folder)
    assert_matches_sql(rebuilt_df, awkward_dir, warehouse_sql.REBUILD_WAREHOUSE)
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(
        warehouse.reviews.read().filter("bank_id = 2 and review_date = '2025-01-01'")
    )
    assert (
        "PartitionFilters: [isnotnull(bank_id" in plan
        and "EqualTo(review_date,2025-01-01)" in plan
    )


def test_rating_pivot_has_one_column_per_bank(spark, awkward_dir, tmp_path):
    counts_df = queries.rating_bank_pivot(spark, awkward_dir, str(tmp_path))
    pivot_rows = read_report(tmp_path, "rating_by_bank")
    bank_columns = [
        "ALDER BANK",
        "Alder Bank_",
        "Cedar Trust",
        "Closed Bank",
        "St. `Elm` {Bank}",
        "rating_",
    ]
    assert list(pivot_rows[0]) == ["rating", *bank_columns]
    expected = collect_rows(
        counts_df.filter("bank_name = 'Cedar Trust'").selectExpr(
            "string(rating)", "string(review_count)"
        )
    )
    assert [
        (row["rating"], row["Cedar Trust"] or None) for row in pivot_rows
    ] == sorted(expected)


def test_find_reviews_filters_by_bank_label_theme_and_date_range(tables, awkward_dir):
    filters = dict(
        bank="Alder Bank",
        label=None,
        theme="Access",
        days=28,
        until=datetime.date(2025, 2, 28),
    )
    _, expected = run_duckdb(
        awkward_dir,
        "SELECT review_id FROM reviews WHERE bank_id = 3 AND identified_theme = 'Access' AND month(review_date) = 2",
    )
    assert expected
    assert_rows(
        collect_rows(warehouse_reports.find_reviews(*tables, **filters), "review_id"),
        expected,
    )


def test_run_sql_binds_parameters_and_leaves_no_temp_views(spark, tables):
    statement = """
        WITH chosen AS (SELECT * FROM banks WHERE bank_name = :name OR bank_name = 'St. `Elm` {Bank}')
        SELECT bank_id FROM chosen WHERE bank_id IN (SELECT bank_id FROM reviews) ORDER BY bank_id DESC;
    """
    assert collect_rows(
        warehouse_reports.run_sql(*tables, statement, {"name": "Alder Bank"})
    ) == [(17,), (3,)]
    assert not spark.catalog.listTables()


def test_run_sql_supports_comments_explain_and_describe(tables):
    def run(statement: str) -> list[tuple]:
        return collect_rows(warehouse_reports.run_sql(*tables, statement))

    assert run("/* it's; */ select '-- ;', \"/*\"; -- note; it's") == [("-- ;", "/*")]
    assert (
        "Scan parquet"
        in run("-- why slow?\nEXPLAIN FORMATTED select * from reviews;")[0][0]
    )
    assert [row[0] for row in run("DESCRIBE banks")] == schemas.BANKS.names
    assert run("desc query select rating from reviews")[0][:2] == ("rating", "int")


@pytest.mark.parametrize(
    "statement", ["INSERT OVERWRITE reviews SELECT * FROM reviews", "DROP TABLE banks"]
)
def test_run_sql_rejects_write_statements(tables, statement):
    with pytest.raises(ParseException):
        warehouse_reports.run_sql(*tables, statement)
