"""Shared test helpers."""

import csv
import importlib
import math
import os
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starsift import schemas

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def data_dir(name: str) -> str:
    """Return the path of a dataset directory under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_rows(path: Path, schema: StructType, rows: list) -> str:
    """Write tuples or dicts to a single Parquet file. Columns omitted from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read all CSV part files under a directory without using Spark."""
    rows = []
    for part_file in sorted(directory.rglob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as stream:
            rows += csv.DictReader(stream)
    return rows


def read_report(output_dir: Path, name: str) -> list[dict[str, str]]:
    """Read a report's rows from a job's output directory."""
    return read_csv_rows(output_dir / "reports" / f"{name}.csv")


def get_reference_sql(query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_duckdb(dataset_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on a dataset in DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(dataset_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql)
        spark_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so floating-point error does not misalign the compared rows."""
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            "" if row[i] is None else f"{row[i] + 0.0:.6f}"
            for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(
    actual: DataFrame | list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing doubles with a relative tolerance of 1e-9."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    if not ordered:
        actual = _sort_rows(actual)
        expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"found {row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, dataset_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB result, including row order if the SQL ends in ORDER BY."""
    expected_dtypes, expected_rows = run_duckdb(dataset_dir, sql)
    assert df.dtypes == expected_dtypes, f"found {df.dtypes}, wanted {expected_dtypes}"
    assert_rows(
        df, expected_rows, ordered=sql.strip().splitlines()[-1].startswith("ORDER BY")
    )


def count_plans_scanning(plans: list[str], path: Path | str) -> int:
    """Count the query plans that scan files at or under the path."""
    return sum(
        bool(re.search(f"Location: .*{re.escape(str(path))}", plan)) for plan in plans
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
