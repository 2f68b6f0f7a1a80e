"""I/O for stages (the intermediate datasets passed between jobs) and human-readable reports.

Each stage is stored as Parquet and exported as CSV. Downstream jobs read the Parquet copy because it is typed,
columnar and splittable. Jobs accept either format as input, as well as JSON Lines.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starsift import schemas
from starsift.functions.numbers import round_half_even
from starsift.plans.parallel import run_concurrently
from starsift.plans.ranking import with_row_numbers
from starsift.sources import files
from starsift.sources.csv import (
    cast_to_schema,
    cast_csv_field,
    read_csv_text,
    write_csv,
)
from starsift.sources.stored import is_stored_table

_FORMATS = {"csv": "csv", "json": "json", "jsonl": "json", "parquet": "parquet"}

# Stage files created with pandas or a spreadsheet name their timestamp or date column "date".
_COLUMN_ALIASES = {"review_time": "date", "review_date": "date"}


def stage_path(folder: str) -> str:
    """Return the stage's Parquet path in a job's output directory."""
    return files.join(folder, "reviews.parquet")


def export_path(folder: str) -> str:
    """Return the stage's CSV export path in a job's output directory."""
    return files.join(folder, "reviews.csv")


def report_path(folder: str, name: str) -> str:
    """Return the path of the named report in a job's output directory."""
    return files.join(folder, "reports", f"{name}.csv")


def per_bank_path(folder: str) -> str:
    """Return the path of the bank-partitioned CSV export in a job's output directory."""
    return files.join(folder, "by_bank")


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the input path does not exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def require_no_input_overwrite(spark: SparkSession, source: str, folder: str) -> None:
    """Raise ``ValueError`` if writing a stage to ``folder`` would overwrite the job's input."""
    source, folder = files.qualify_path(spark, source), files.qualify_path(
        spark, folder
    )
    if any(
        f"{source}/".startswith(f"{path_fn(folder)}/")
        for path_fn in (stage_path, export_path, per_bank_path)
    ):
        raise ValueError(f"writing to {folder} would replace the input {source}")


def file_format(spark: SparkSession, path: str) -> str:
    """Infer ``csv``, ``json`` or ``parquet`` (the default) from the path's extension, or else from a file inside it."""

    def infer_format(name: str) -> str | None:
        return next(
            (
                _FORMATS[part]
                for part in reversed(name.lower().split(".")[1:])
                if part in _FORMATS
            ),
            None,
        )

    path_format = infer_format(path.rstrip("/").rpartition("/")[2])
    return path_format or next(
        filter(None, map(infer_format, files.list_names(spark, path))), "parquet"
    )


def read_stage(
    spark: SparkSession, path: str, schema: StructType, null_texts: Sequence[str] = ()
) -> DataFrame:
    """Read a file or directory with an explicit schema. Missing inputs or columns fail before anything is written.

    If CSV or Parquet input lacks ``ingest_seq``, rows are numbered by file name and position in the file.
    ``null_texts`` lists CSV values, such as "N/A", to treat as null in addition to empty fields.
    """
    require_input(spark, path)
    if is_stored_table(spark, path):
        raise ValueError(
            f"{path} is an updatable table, whose files also hold replaced rows; save its rows first"
        )
    input_format = file_format(spark, path)
    if input_format == "json":
        # JSON Lines has no header to validate, so a missing key is only detected when the rows are read.
        key = schema.names[0]
        required_key = F.coalesce(
            key, F.raise_error(F.lit(f"a line of {path} has no {key}"))
        )
        return (
            spark.read.schema(schema)
            .json(path, mode="FAILFAST")
            .withColumn(key, required_key)
        )
    source_df = (
        read_csv_text(spark, path)
        if input_format == "csv"
        else spark.read.parquet(path)
    )

    def resolve_and_cast(field: StructField):
        name = (
            field.name
            if field.name in source_df.columns
            else _COLUMN_ALIASES.get(field.name)
        )
        if name not in source_df.columns:
            raise ValueError(
                f"{path} has no column {field.name}; it has {', '.join(source_df.columns)}"
            )
        value = F.col(name)
        if input_format == "parquet":
            return value.cast(field.dataType).alias(field.name)
        if null_texts:
            value = F.when(~value.isin(*null_texts), value)
        return cast_csv_field(value, field.dataType).alias(field.name)

    if "ingest_seq" in source_df.columns or "ingest_seq" not in schema.names:
        return source_df.select(*map(resolve_and_cast, schema))

    # Each multiline CSV file is read by a single task, so monotonically increasing IDs follow its row order.
    position = (
        F.monotonically_increasing_id()
        if input_format == "csv"
        else F.col("_metadata.row_index")
    )
    indexed_df = source_df.select(
        *[resolve_and_cast(field) for field in schema if field.name != "ingest_seq"],
        F.col("_metadata.file_path").alias("_file"),
        position.alias("_position"),
    )
    return with_row_numbers(indexed_df, ["_file", "_position"], "ingest_seq").select(
        *schema.names
    )


def read_checked_stage(
    spark: SparkSession, path: str, schema: StructType, checked_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`read_stage`, but flag CSV cast failures in ``checked_cols`` using :func:`cast_to_schema`."""
    if file_format(spark, path) != "csv":
        return read_stage(spark, path, schema)
    read_types = {
        field.name: schemas.STRING if field.name in checked_cols else field.dataType
        for field in schema
    }
    return cast_to_schema(
        read_stage(spark, path, schemas.columns(**read_types)), schema, checked_cols
    )


def read_feeds(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read and union the raw app store responses from one or more feeds, without deduplicating."""
    feeds = [
        read_stage(spark, path, schemas.STORE_PAYLOADS)
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    return reduce(DataFrame.unionByName, feeds)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_stage(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the stage in a job's output directory and read it back."""
    return write_table(df, stage_path(folder))


def round_doubles(report: DataFrame, digits: int | Mapping[str, int]) -> DataFrame:
    """Round a report for display: all double columns, or only the named columns if ``digits`` is a mapping."""
    if isinstance(digits, int):
        digits = {name: digits for name, dtype in report.dtypes if dtype == "double"}
    return report.withColumns(
        {name: round_half_even(F.col(name), scale) for name, scale in digits.items()}
    )


def write_report(report: DataFrame, folder: str, name: str) -> None:
    """Overwrite the named CSV report in a job's output directory."""
    write_csv(report, report_path(folder, name))


def write_reports(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write reports concurrently, and return them keyed by name."""

    def build_and_write(name: str) -> DataFrame:
        report = builders[name]()
        write_report(report, folder, name)
        return report

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *[partial(build_and_write, name) for name in builders]
            ),
        )
    )
