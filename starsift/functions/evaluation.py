"""Expression helpers that avoid repeated evaluation."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that Spark does not re-evaluate an expensive expression for each filter on it.

    Spark pushes a filter below a projection by inlining the expression, but does not push it below a generator.
    """
    return F.explode(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
