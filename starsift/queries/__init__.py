"""Predefined queries: functions of ``(spark, data_dir)`` over the tables in a data directory.

Queries never modify the data directory. Those that write files take an ``output`` directory, which defaults to a
scratch directory under ``spark.checkpoint.dir`` that lasts until the application ends.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

_MODULES = (
    "collection",
    "cleaning",
    "sentiment",
    "keywords",
    "themes",
    "insights",
    "warehouse",
    "streams",
    "end_to_end",
)


def get_queries_by_name() -> dict[str, Callable]:
    """Return all public query functions, keyed by name."""
    queries = {}
    for module in (importlib.import_module(f"{__name__}.{name}") for name in _MODULES):
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = query
    return queries
