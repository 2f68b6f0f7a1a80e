"""Query plan helpers shared by several operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.plans.scratch import create_scratch_dir
from starsift.plans.sizing import shuffle_partitions
from starsift.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_RANGE = 100_000


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet on shared storage, which survives executor loss, and read them back.

    Upstream shuffle files are cleaned up as soon as the write finishes, so disk usage does not accumulate across steps.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_dir(spark, label), "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, label: str, bucket_col: str, n_buckets: int
) -> DataFrame:
    """Like :func:`stored`, but bucketed so that joining a table with ``n_buckets`` partitions won't shuffle ``rows``.

    Each task writes one file per bucket it has rows for. Spark tracks bucketing only for catalog tables, so the files
    are temporarily registered as an external table.
    """
    spark = rows.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    path = files.join(create_scratch_dir(spark, label), "rows")
    rows.write.bucketBy(n_buckets, bucket_col).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def with_exclusive_prefix_sum(
    rows: DataFrame,
    group_col: str,
    bucket_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows in the same group.

    Rows are ordered by ``bucket_cols``, then ``order_cols``. Each task sums only within a bucket, and bucket totals are
    summed recursively, so groups can be of any size. The input is scanned more than once. ``group_col`` and
    ``bucket_cols`` must be non-null, and ``value_col`` must be an exact numeric type.
    """
    keys = [group_col, *bucket_cols]
    dtype = rows.schema[value_col].dataType
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0)).cast(
        dtype
    )
    if not bucket_cols:
        return rows.withColumn(output_col, local_sum)
    totals = rows.groupBy(*keys).agg(F.sum(value_col).cast(dtype).alias(value_col))
    offsets = with_exclusive_prefix_sum(
        totals, group_col, bucket_cols[:-1], bucket_cols[-1:], value_col, output_col
    ).drop(value_col)
    return rows.join(offsets, keys).withColumn(
        output_col, (F.col(output_col) + local_sum).cast(dtype)
    )


def hash_range(table: DataFrame, hash_col: str) -> Column:
    """Bucket a materialized table's 64-bit hashes by their leading bits into order-preserving ranges of bounded size.

    There are at least as many ranges as shuffle partitions, so a skewed group is spread across all tasks.
    """
    n_ranges = max(
        table.count() // _ROWS_PER_RANGE, shuffle_partitions(table.sparkSession)
    )
    return F.shiftright(hash_col, 64 - n_ranges.bit_length())
