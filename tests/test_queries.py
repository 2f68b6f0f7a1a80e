"""Tests for each built-in query against its DuckDB reference SQL, on typical, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from starsift import queries
from tests.support import assert_matches_sql, data_dir, get_reference_sql

QUERIES = queries.get_queries_by_name()
REFERENCE_SQL = {name: get_reference_sql(query) for name, query in QUERIES.items()}
REQUIRES_ARGUMENTS = {"refresh_translations", "transformer_sentiment", "load_final_csv"}
WITH_SQL = [name for name in QUERIES if REFERENCE_SQL[name]]
WITHOUT_SQL = [
    name
    for name in QUERIES
    if not REFERENCE_SQL[name] and name not in REQUIRES_ARGUMENTS
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently because each mostly waits on small Spark jobs."""
    data_dirs = {
        "ordinary": data_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            data_dirs[tables],
            REFERENCE_SQL[name],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_matches_sql"
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_approximate_and_model_queries_handle_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert [tuple(row) for row in rows] == (
        [("all", None, 0, 0, 0)] if name == "approx_distinct_reviews" else []
    )


def test_every_query_has_standard_signature_and_docstring():
    for name, query in QUERIES.items():
        assert list(inspect.signature(query).parameters)[:2] == [
            "spark",
            "data_dir",
        ], name
        assert query.__doc__, name
