"""Deduplication by key, top-N per group and consecutive row numbering."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.evaluation import collection_literal
from starsift.plans.scratch import materialize
from starsift.plans.sizing import partitions_for_bytes

Order = Sequence[Column | str]


def first_per_key(
    rows: DataFrame, key: str, order_col: str = "ingest_seq"
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_col``. Null keys form one group.

    Partial aggregation means each task shuffles at most one row per key, however skewed the keys are.
    """
    agg_exprs = [
        F.expr(f"min_by({name}, {order_col}) as {name}")
        for name in rows.columns
        if name != key
    ]
    return rows.groupBy(key).agg(*agg_exprs).select(*rows.columns)


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``rank_col``. ``order_by`` must have no ties.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a large group. It only
    does so for limits up to ``windowGroupLimitThreshold``; above that, the limit is first applied per salted bucket.
    """

    def take_top_n(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    conf = rows.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        # The salt must be deterministic, so exclude doubles: floating-point sums can differ when a task is retried.
        hash_cols = [name for name, dtype in rows.dtypes if dtype != "double"]
        rows = take_top_n(
            rows, *group_cols, F.pmod(F.xxhash64(*hash_cols), F.lit(num_salts))
        )
    return take_top_n(rows, *group_cols)


def _with_range_bucket(rows: DataFrame, key: str, bounds: list[int]) -> DataFrame:
    """Add ``_range``, the number of ascending ``bounds`` below the row's ``key``, using binary search."""
    bucketed = rows.withColumn("_range", F.lit(0))
    bucket = F.col("_range")
    bounds_array = collection_literal(bounds, "array<bigint>")
    for step in (1 << bit for bit in reversed(range((len(bounds) + 1).bit_length()))):
        exceeds_bound = F.get(bounds_array, bucket + step - 1) < F.col(key)
        bucketed = bucketed.withColumn(
            "_range", F.when(exceeds_bound, bucket + step).otherwise(bucket)
        )
    return bucketed


def with_row_numbers(
    rows: DataFrame,
    order_by: Order,
    output_col: str,
    start: int = 1,
    in_runs: bool = False,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``. ``order_by`` must have no ties.

    The rows are range-partitioned, sorted and checkpointed, so losing an executor cannot change the numbering. Only
    one summary row per range is collected, to compute the range offsets.

    Set ``in_runs`` if the rows for each ``order_by`` value are already contiguous in one partition and in their final
    order, like the records of an unsplittable file. These runs are then used as the ranges, and no row is shuffled.
    """
    ordered = (
        rows
        if in_runs
        else rows.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    )
    indexed = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()))
    ranges = sorted(
        indexed.groupBy(F.struct(*order_by) if in_runs else "_range")
        .agg(F.min("_id"), F.count("*"))
        .collect()
    )
    if in_runs:
        bounds = sorted(first_id - 1 for _, first_id, _ in ranges)[1:]
        ranges = [
            (bisect_left(bounds, first_id), first_id, size)
            for _, first_id, size in ranges
        ]
        indexed = _with_range_bucket(indexed, "_id", bounds)
    offsets = [0] * (max(ranges)[0] + 1 if ranges else 0)
    for index, first_id, size in ranges:
        offsets[index] = start - first_id
        start += size
    row_number = F.col("_id") + F.get(
        collection_literal(offsets, "array<bigint>"), "_range"
    )
    return indexed.withColumn(output_col, row_number).drop("_range", "_id")


def with_row_numbers_by_key(
    rows: DataFrame, key: str, output_col: str, start: int = 1
) -> DataFrame:
    """Like :func:`with_row_numbers`, but number stored rows by a unique integer key, without a checkpoint.

    Range boundaries and offsets come from key-only scans and are inlined as literals, so retries give the same numbers.
    """
    num_ranges = partitions_for_bytes(rows)
    quantiles = F.percentile_approx(
        key,
        collection_literal(
            [i / num_ranges for i in range(1, num_ranges + 1)], "array<double>"
        ),
        100 * num_ranges,
    )
    bucketed = _with_range_bucket(
        rows, key, (rows.select(quantiles).first()[0] or [])[:-1]
    )
    sizes = dict(bucketed.groupBy("_range").count().collect())
    offsets = collection_literal(
        list(
            accumulate((sizes.get(i, 0) for i in range(num_ranges)), initial=start - 1)
        ),
        "array<bigint>",
    )
    row_number = F.get(offsets, "_range") + F.row_number().over(
        Window.partitionBy("_range").orderBy(key)
    )
    return (
        bucketed.repartitionById(num_ranges, "_range")
        .withColumn(output_col, row_number)
        .drop("_range")
    )
