"""Size-based join and partitioning strategies. Every broadcast hint is guarded by one of these size checks.

A lookup table that is too large to broadcast falls back to a shuffle join, salted where the join key may be skewed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from starsift.plans.scratch import materialize

# Maximum in-memory size of a broadcast table.
BROADCAST_SETTING = "spark.starsift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Assumed maximum compression ratio: files this many times smaller than the limit are broadcast without being measured.
_COMPRESSION_ALLOWANCE = 64
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10
_ROWS_PER_PARTITION = 2_000_000
_BYTES_PER_PARTITION = 512 << 10


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_stored_bytes(table: DataFrame) -> int:
    """Estimate on-disk size from plan statistics without running a job. Returns a very large value if unknown."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measure_memory_bytes(rows: DataFrame) -> int:
    """Approximate in-memory size: 8 bytes per row and field, plus the size of string, binary and nested values."""
    size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json({field.name})), 0)")
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def can_broadcast(table: DataFrame) -> bool:
    """Check whether a table fits the broadcast limit, scanning its rows only if the on-disk size is inconclusive."""
    limit = _broadcast_limit(table.sparkSession)
    stored_bytes = _estimate_stored_bytes(table)
    return stored_bytes * _COMPRESSION_ALLOWANCE <= limit or (
        stored_bytes <= limit and _measure_memory_bytes(table) <= limit
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed table (optionally filtered or aggregated) if it is within the limit."""
    return F.broadcast(table) if can_broadcast(table) else table


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key, and whether it is small enough to broadcast."""

    table: DataFrame
    is_broadcast: bool

    def renamed(self, *names: str) -> "Lookup":
        """Return a copy of the lookup with its columns renamed."""
        return Lookup(self.table.toDF(*names), self.is_broadcast)

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_cols: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join ``rows``, whose join keys may be heavily skewed, to the lookup table.

        Without a broadcast, the join is salted with a hash of ``salt_cols``, splitting a hot key into as many buckets
        as there are shuffle partitions. ``rows`` is then read twice, so that each lookup row is replicated only to the
        buckets that need it.
        """
        if self.is_broadcast:
            return rows.join(F.broadcast(self.table), list(keys), how)
        salted_df = rows.withColumn(
            "_piece",
            F.pmod(
                F.xxhash64(*salt_cols), F.lit(shuffle_partitions(rows.sparkSession))
            ),
        )
        salted_lookup_df = (
            salted_df.select(*keys, "_piece").distinct().join(self.table, list(keys))
        )
        return salted_df.join(salted_lookup_df, [*keys, "_piece"], how).drop("_piece")


def build_lookup(table: DataFrame) -> Lookup:
    """Build a size-checked lookup from a file-backed table (optionally filtered or aggregated)."""
    return Lookup(table, can_broadcast(table))


def materialize_lookup(rows: DataFrame) -> Lookup:
    """Build a lookup from a derived DataFrame with no file statistics by materializing it and measuring its size."""
    rows = materialize(rows)
    return Lookup(
        rows, _measure_memory_bytes(rows) <= _broadcast_limit(rows.sparkSession)
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Build a single-use lookup from a file-backed table and join it with :meth:`Lookup.join_to`."""
    return build_lookup(table).join_to(rows, keys, salt_cols, how)


def broadcast_if_measured_small(rows: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame and add a broadcast hint if its measured size is within the limit."""
    lookup = materialize_lookup(rows)
    return F.broadcast(lookup.table) if lookup.is_broadcast else lookup.table


def partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for caching narrow rows when AQE cannot coalesce small partitions later."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_PARTITION),
    )
    return min(target_partitions, shuffle_partitions(spark))


def partitions_for_bytes(table: DataFrame) -> int:
    """Return the partition count for sorting a file-backed table when AQE cannot coalesce small partitions later."""
    return max(
        1,
        min(
            math.ceil(_estimate_stored_bytes(table) / _BYTES_PER_PARTITION),
            shuffle_partitions(table.sparkSession),
        ),
    )


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small file-backed table to parallelize text processing; large tables already have enough splits.

    A small file is often a single row group, which would be tokenized by a single task. Reviews are partitioned by
    their unique ``ingest_seq``, so regrouping their tokens needs no further shuffle.
    """
    stored_bytes = _estimate_stored_bytes(table)
    if stored_bytes > _ROW_GROUP_BYTES:
        return table
    num_tasks = max(
        2,
        min(
            table.sparkSession.sparkContext.defaultParallelism,
            math.ceil(stored_bytes / _MIN_TASK_BYTES),
        ),
    )
    return (
        table.repartition(num_tasks, "ingest_seq")
        if "ingest_seq" in table.columns
        else table.repartition(num_tasks)
    )
