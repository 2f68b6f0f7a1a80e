"""Job that exports a stage as CSV with its documented schema, dropping internal columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.plans.parallel import run_concurrently
from starsift.plans.ranking import with_row_numbers
from starsift.plans.scratch import materialize
from starsift.sources import files
from starsift.sources.csv import write_csv
from starsift.sources.stages import read_stage
from starsift.sources.tables import empty_table

# Storage schema of each stage. The first column is the sort key.
STAGES = {
    "raw": schemas.RAW,
    "clean": schemas.CLEAN,
    "scored": schemas.SCORED,
    "final": schemas.FINAL,
}


def published_path(output: str, stage: str) -> str:
    """Return the path of a published stage in the output directory."""
    return files.join(output, f"reviews_{stage}.csv")


def _to_published_schema(df: DataFrame, stage: str) -> DataFrame:
    df = df.select(*(name for name in STAGES[stage].names if name != "ingest_seq"))
    if stage == "scored":
        df = df.withColumn(
            "labels_agree", F.expr("coalesce(vader_label = distilbert_label, false)")
        )
    return df.withColumnsRenamed({"review_time": "date", "review_date": "date"})


def publish(
    spark: SparkSession,
    source: str,
    output: str,
    stage: str,
    earlier: Sequence[str] = (),
) -> None:
    """Overwrite the published ``stage`` with CSV files that are globally sorted when read in filename order.

    The timestamp or date column is renamed to ``date``, and the scored stage gains a ``labels_agree`` flag for reviews
    on which both models agree. ``earlier`` lists additional stages to publish from the same sort, which works because
    the final stage contains the rows and columns of the clean and scored stages in the same order.
    """
    targets = {name: published_path(output, name) for name in (*earlier, stage)}
    for target in targets.values():
        if f"{files.qualify_path(spark, source)}/".startswith(
            f"{files.qualify_path(spark, target)}/"
        ):
            raise ValueError(f"writing to {target} would replace the input {source}")
    df = read_stage(spark, source, STAGES[stage])
    sorted_df = df.orderBy(df.columns[0])
    if earlier:
        sorted_df = materialize(sorted_df)
    run_concurrently(
        spark,
        *[
            partial(write_csv, _to_published_schema(sorted_df, name), target)
            for name, target in targets.items()
        ],
    )


def read_published(spark: SparkSession, output: str, stage: str) -> DataFrame:
    """Read a published stage with its declared schema, prepending ``row_no``, the 1-based position across files."""
    schema = _to_published_schema(empty_table(spark, STAGES[stage]), stage).schema
    df = read_stage(spark, published_path(output, stage), schema).withColumn(
        "_file", F.col("_metadata.file_path")
    )
    # A multi-line CSV file is read sequentially by a single task, so ordering by file path is enough.
    return with_row_numbers(df, ["_file"], "row_no", in_runs=True).select(
        "row_no", *schema.names
    )
