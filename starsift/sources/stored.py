"""A keyed Parquet table with atomic writes.

Spark cannot overwrite a directory it is reading, and an interrupted overwrite loses the old rows. Each change is
therefore a plain Parquet write to a new ``write=<n>`` directory, visible only once the commit file ``_log/<n>.<kind>``
exists. Nothing is modified or deleted in place. A table supports one writer at a time and any number of readers.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from starsift.plans.sizing import broadcast_if_measured_small
from starsift.sources import files
from starsift.sources.tables import empty_table

# Number of hash buckets for tables whose key has no useful sort order.
KEY_BUCKETS = 32

_LOG = "_log"
_MIN_APPENDS_TO_COMPACT = 8


def is_stored_table(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory holds a :class:`StoredTable`, which must not be read as plain Parquet."""
    return not files.is_file(spark, folder) and files.exists(
        spark, files.join(folder, _LOG)
    )


@dataclass
class StoredTable:
    """A table in ``folder``, with files sorted by the ``cluster_by`` columns to enable data skipping.

    Full writes are also partitioned by the first clustering column. Incremental writes are not, since frequent ones
    would leave small files in every partition. If ``buckets`` is set, every write is instead partitioned by a hash
    bucket of the key, so that looking up a few keys reads only a few files.

    Every append and upsert adds read overhead, so the table is compacted once they exceed the size of the base data.
    The table has doubled in size by then, so the amortized cost per added row stays constant.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    cluster_by: Sequence[str] = ()
    buckets: int = 0

    def exists(self) -> bool:
        """Return whether the table has been created or written, and not dropped since."""
        return bool(self._live_paths().keys() - {"drop"})

    def version(self) -> int:
        """Return the current version, which increases with every commit."""
        return max((version for version, _ in self._notes()), default=0)

    def create(self) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self._commit(self._next_number(), "create", self.schema.json())

    def drop(self) -> None:
        """Mark the table as dropped. Its files remain until their owner deletes the :meth:`unused_folders`."""
        if self.exists():
            self._commit(self._next_number(), "drop")

    def start_from(self, path: str) -> None:
        """Make the table a shallow clone of existing Parquet files, which are read in place and never modified."""
        self._commit(self._next_number(), "link", files.qualify_path(self.spark, path))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned rows."""
        return self._resolve(*self._settled_and_upserted(self._live_paths()))

    def rows_matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``batch_df``. For a small batch the table is not shuffled.

        Prunes buckets that the batch does not touch and, for a numeric key, files outside the batch's key range.
        """
        paths = self._live_paths()
        if _has_no_data_files(paths):
            return empty_table(self.spark, self.schema)
        keys_df = broadcast_if_measured_small(self._keys_of(batch_df).distinct())
        in_range = self._in_range_of(keys_df)
        dfs = self._settled_and_upserted(paths, self._in_buckets_of(keys_df))
        return self._resolve(
            *[
                df.filter(in_range).join(keys_df, self._same_key(), "left_semi")
                for df in dfs
            ]
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        return df.join(
            self._keys_of(self.rows_matching(df)), self._same_key(), "left_anti"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. ``df`` may be derived from the table itself."""
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows. Their keys must not already be in the table."""
        self._write(df, "append")

    def append_unseen(self, df: DataFrame, checked_version: int | None = None) -> None:
        """Idempotently append the rows whose keys are not in the table. Expects one row per key.

        If the keys are known to be absent at ``checked_version``, they are rechecked only if :meth:`version` differs.
        """
        self.append(df if checked_version == self.version() else self.unseen(df))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Expects one row per key and writes only the given rows."""
        self._write(df, "upsert")

    def merge(self, df: DataFrame, is_new: Column) -> None:
        """Upsert a materialized DataFrame, appending the rows that match ``is_new`` to avoid merge-on-read overhead.

        The two writes commit separately, so the caller must be able to recompute the remaining changes after a failure.
        """
        for subset_df, write_fn in (
            (df.filter(is_new), self.append),
            (df.filter(~is_new), self.upsert),
        ):
            if not subset_df.isEmpty():
                write_fn(subset_df)

    def compact(self) -> None:
        """Rewrite the table as a single consolidated set of files."""
        self.overwrite(self.read())

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes. They can be deleted while no job is using the table."""
        live_paths = {path for paths in self._live_paths().values() for path in paths}
        return [
            path
            for path in map(self._data_folder, self._folder_numbers())
            if path not in live_paths
        ]

    def _write(self, df: DataFrame, operation: str) -> None:
        df = df.selectExpr(
            *[
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in self.schema
            ]
        )
        version = self._next_number()
        is_full_write = operation == "overwrite" or _has_no_data_files(
            self._live_paths()
        )
        partition_cols = list(self.cluster_by[:1]) if is_full_write else []
        if self.buckets:
            partition_cols = ["bucket"]
            df = df.withColumn("bucket", self._bucket_of(self.key)).hint(
                "rebalance", "bucket"
            )
        elif self.cluster_by:
            # Add the key last so that a skewed clustering value is split across many range partitions.
            sort_cols = [*self.cluster_by, *self.key]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        df.write.parquet(self._data_folder(version), partitionBy=partition_cols)
        self._commit(version, "overwrite" if is_full_write else operation)
        if not is_full_write:
            self._compact_if_outgrown()

    def _compact_if_outgrown(self) -> None:
        paths = self._live_paths()
        delta_paths = paths["append"] + paths["upsert"]
        base_paths = paths["link"] + paths["overwrite"]
        if len(delta_paths) >= _MIN_APPENDS_TO_COMPACT and self._bytes(
            delta_paths
        ) > self._bytes(base_paths):
            self.compact()

    def _settled_and_upserted(
        self, paths: dict[str, list[str]], predicate: str = "true"
    ) -> list[DataFrame]:
        dfs = [
            self.spark.read.schema(self.schema).parquet(path) for path in paths["link"]
        ]
        dfs += [
            self._scan(paths[op], predicate).drop("write")
            for op in ("overwrite", "append")
            if paths[op]
        ]
        base_df = (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_table(self.spark, self.schema)
        )
        return (
            [base_df, self._scan(paths["upsert"], predicate)]
            if paths["upsert"]
            else [base_df]
        )

    def _resolve(
        self, base_df: DataFrame, upserts_df: DataFrame | None = None
    ) -> DataFrame:
        if upserts_df is None:
            return base_df
        latest_df = upserts_df.groupBy(*self.key).agg(
            *[
                F.max_by(name, "write").alias(name)
                for name in self.schema.names
                if name not in self.key
            ]
        )
        return base_df.join(
            self._keys_of(upserts_df), self._same_key(), "left_anti"
        ).unionByName(latest_df)

    def _scan(self, paths: list[str], predicate: str) -> DataFrame:
        schema = StructType([*self.schema]).add("write", "long")
        reader = self.spark.read.schema(
            StructType([*schema]).add("bucket", "long") if self.buckets else schema
        )
        return (
            reader.option("basePath", self.folder)
            .parquet(*paths)
            .filter(predicate)
            .selectExpr(*schema.names)
        )

    def _bucket_of(self, columns: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self.buckets))

    def _in_buckets_of(self, keys_df: DataFrame) -> str:
        if not self.buckets:
            return "true"
        bucket_ids = keys_df.select(
            F.collect_set(self._bucket_of(keys_df.columns))
        ).first()[0]
        # Files written before the table was bucketed may contain any key.
        return (
            f"bucket is null or bucket in ({', '.join(map(str, bucket_ids))})"
            if bucket_ids
            else "false"
        )

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*[f"{name} as other_{name}" for name in self.key])

    def _in_range_of(self, keys_df: DataFrame) -> Column:
        key_col = self.key[0]
        if not isinstance(self.schema[key_col].dataType, IntegralType):
            return F.lit(True)
        min_key, max_key = keys_df.selectExpr(
            f"min(other_{key_col})", f"max(other_{key_col})"
        ).first()
        return F.col(key_col).isNull() | F.col(key_col).between(min_key, max_key)

    def _same_key(self) -> Column:
        return F.expr(" and ".join(f"{name} <=> other_{name}" for name in self.key))

    def _bytes(self, paths: list[str]) -> int:
        return sum(files.total_bytes(self.spark, path) for path in paths)

    def _notes(self) -> list[tuple[int, str]]:
        names = files.list_names(self.spark, files.join(self.folder, _LOG))
        return [
            (int(version), op)
            for version, _, op in (name.partition(".") for name in names)
            if version.isdigit()
        ]

    def _live_paths(self) -> dict[str, list[str]]:
        """Return committed data paths by operation, starting from the last commit that reset the table."""
        live_paths = defaultdict(list)
        for version, operation in self._notes():
            if operation not in ("append", "upsert"):
                live_paths.clear()
            if operation == "link":
                live_paths[operation].append(
                    files.read_text(self.spark, self._note(version, operation))
                )
            else:
                live_paths[operation].append(self._data_folder(version))
        return live_paths

    def _folder_numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.folder)
        return [
            int(name.removeprefix("write="))
            for name in names
            if name.startswith("write=")
        ]

    def _next_number(self) -> int:
        return (
            max(
                [0, *self._folder_numbers(), *(version for version, _ in self._notes())]
            )
            + 1
        )

    def _commit(self, version: int, operation: str, content: str = "") -> None:
        files.write_note(self.spark, self._note(version, operation), content)

    def _note(self, version: int, operation: str) -> str:
        return files.join(self.folder, _LOG, f"{version:010d}.{operation}")

    def _data_folder(self, version: int) -> str:
        return files.join(self.folder, f"write={version}")


def _has_no_data_files(paths: dict[str, list[str]]) -> bool:
    return paths.keys() <= {"create", "drop"}
