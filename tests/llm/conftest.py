"""Fixtures for tests on document DataFrames."""

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from starsift.plans.sizing import BROADCAST_SETTING
from tests.llm.corpora import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture
def documents(frame):
    """Return a factory that builds documents from texts or (id, text, source) tuples, adding conflicting columns."""
    schema = StructType(
        [
            *DOCUMENTS_SCHEMA,
            *(StructField(name, StringType()) for name in CONFLICTING_COLUMNS),
        ]
    )

    def build(rows, partitions=3):
        rows = [
            row if isinstance(row, tuple) else (i, row, "web")
            for i, row in enumerate(rows)
        ]
        rows = [
            (*row, None if row[1] is None else len(row[1]), *CONFLICTING_COLUMNS)
            for row in rows
        ]
        return frame(schema, rows).repartition(partitions)

    return build


@pytest.fixture
def without_broadcasts(settings):
    """Disable broadcast joins so that every join uses the large-table code path."""
    settings({BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"})
