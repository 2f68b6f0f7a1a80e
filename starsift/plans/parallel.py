"""Run independent Spark actions concurrently, so the cluster is not idle during each one's small final stage."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions in threads that share the caller's job group, and return their results in order.

    All actions finish before the first failure is raised, so no writes are still in progress when the caller sees it.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
