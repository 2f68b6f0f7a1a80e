"""A streaming file source and helpers for processing its micro-batches."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.sources import files
from starsift.sources.csv import READ_OPTIONS, cast_to_schema, cast_csv_field
from starsift.sources.tables import empty_table

# By default Spark ignores files with a modification time over a week older than the newest, even if they just arrived.
_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}


@dataclass(frozen=True)
class FileStreamSource:
    """The input path, format and trigger settings of a file stream.

    With an ``interval`` such as "5 minutes" the query runs indefinitely. Without one it processes the available files
    and stops, which suits scheduled runs. ``files_per_batch`` limits the size of a micro-batch.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(
        self, spark: SparkSession, schema: StructType, checked_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Read the stream with the given schema. A null in the first column, the sequence number, fails the query.

        If ``checked_cols`` is given, CSV rows also report which of those columns failed to cast.
        """
        path = self.path
        if files.is_file(spark, path):
            # The file source requires a directory or glob, so pass a single file as a glob matching only that file.
            path = files.join(
                posixpath.dirname(path), "{" + posixpath.basename(path) + "}"
            )
        reader = spark.readStream.options(
            **_SOURCE_OPTIONS, maxFilesPerTrigger=self.files_per_batch
        )
        if self.file_format == "csv":
            string_schema = schemas.columns(
                **dict.fromkeys(schema.names, schemas.STRING)
            )
            raw_df = reader.load(path, "csv", string_schema, **READ_OPTIONS)
            typed_cols = [
                cast_csv_field(F.col(field.name), field.dataType).alias(field.name)
                for field in schema
            ]
            df = (
                cast_to_schema(raw_df, schema, checked_cols)
                if checked_cols
                else raw_df.select(*typed_cols)
            )
        else:
            df = reader.load(path, self.file_format, schema, mode="FAILFAST")
        key = schema.names[0]
        return df.withColumn(
            key,
            F.coalesce(key, F.raise_error(F.lit(f"a row of {self.path} has no {key}"))),
        )

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its id, checkpointing under ``output``.

        The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", files.join(output, "progress")
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition of ``folder``. A replayed batch overwrites that partition."""
    df.write.mode("overwrite").parquet(files.join(folder, f"batch={batch_id}"))


def has_batch(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Return whether :func:`write_batch` has completed for this batch."""
    return files.exists(spark, files.join(folder, f"batch={batch_id}", "_SUCCESS"))


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all rows that :func:`write_batch` has written to ``folder``."""
    if not files.exists(spark, folder):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)
