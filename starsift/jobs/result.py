"""Job result type and count reporting."""

import json
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files

log = logging.getLogger("starsift.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's main output DataFrame, its counts, and the reports that it wrote."""

    rows: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def report_counts(
    spark: SparkSession, output: str, counts: dict[str, int]
) -> dict[str, int]:
    """Log the counts, write them to ``counts.json`` in the job's output directory, and return them."""
    log.info("%s: %s", output, counts)
    files.overwrite_text(
        spark, files.join(output, "counts.json"), json.dumps(counts, indent=2)
    )
    return counts
