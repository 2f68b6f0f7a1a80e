"""Partition a corpus's distinct texts into shards of bounded size and count their features globally.

Counting with one row per n-gram would shuffle many times the size of the corpus. Instead, a shard sends each reducer
one packed array of hashes and receives one packed array of totals, about three bytes per distinct feature.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import sizes_to_offsets
from starsift.llm.plans import stored
from starsift.llm.texts import fingerprint, text_or_empty

# Bytes of text per task. A task needs about twenty times this much memory.
SHARD_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 64

FeatureExtractor = Callable[[pa.ChunkedArray], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, grouping their bytes by significance so that small values compress well."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
        .ravel()
    )


def _counter_keys(hashes: np.ndarray, counters: int) -> np.ndarray:
    """Build a 64-bit key for each hash: its reducer id followed by the low 32 bits of the hash."""
    high = (hashes >> np.uint64(32)) * np.uint64(counters)
    return (high & np.uint64(0xFFFFFFFF00000000)) | (hashes & np.uint64(0xFFFFFFFF))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch so that a heavily duplicated text does not skew its shard."""
    for batch in batches:
        keys = pa.table(
            {
                "fingerprint": batch["fingerprint"],
                "id": batch["doc_id"],
                "at": np.arange(len(batch)),
            }
        )
        groups = keys.group_by("fingerprint", use_threads=False)
        groups = groups.aggregate([("at", "min"), ("at", "count"), ("id", "min")])
        columns = [
            groups["fingerprint"],
            batch["text"].take(groups["at_min"]),
            groups["at_count"],
            groups["id_min"],
        ]
        yield from pa.table(
            columns, ["fingerprint", "text", "copies", "first_id"]
        ).to_batches()


def _partial_counts(
    shard: pa.Table, extractor: FeatureExtractor, counters: int
) -> pa.Table:
    keys, counts = np.unique(
        _counter_keys(extractor(shard["text"]), counters), return_counts=True
    )
    reducer_ids, starts = np.unique(keys >> np.uint64(32), return_index=True)
    parts = list(map(slice, starts, [*starts[1:], len(keys)]))
    keys = keys.astype(np.uint32)
    return pa.table(
        {
            "counter": reducer_ids.astype(np.int32),
            "shard": pa.repeat(shard["shard"][0], len(parts)),
            "steps": pa.array(
                [_compress_ints(np.diff(keys[part], prepend=0)) for part in parts],
                pa.binary(),
            ),
            "counts": pa.array(
                [_compress_ints(counts[part]) for part in parts], pa.binary()
            ),
        }
    )


def _merge_counts(tallies: pa.Table) -> pa.Table:
    keys = [
        np.cumsum(_decompress_ints(deltas), dtype=np.uint32)
        for deltas in tallies["steps"].to_pylist()
    ]
    counts = np.concatenate(
        [_decompress_ints(counts) for counts in tallies["counts"].to_pylist()]
    )
    key_idx = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.minimum(np.bincount(key_idx, counts), 0xFFFFFFFF).astype(np.uint32)[
        key_idx
    ]
    replies = [
        _compress_ints(part)
        for part in np.split(
            totals, sizes_to_offsets([len(part) for part in keys])[1:-1]
        )
    ]
    return tallies.select(["shard", "counter"]).append_column(
        "totals", pa.array(replies, pa.binary())
    )


def _read_counts(replies: pa.Table, counters: int, hashes: np.ndarray) -> np.ndarray:
    totals = [
        _decompress_ints(totals)
        for totals in replies.sort_by("counter")["totals"].to_pylist()
    ]
    key_idx = np.unique(_counter_keys(hashes, counters), return_inverse=True)[1]
    return np.concatenate([np.zeros(0, np.uint32), *totals])[key_idx]


@dataclass(frozen=True)
class TextShards:
    """A corpus's distinct texts, sharded by fingerprint.

    ``members`` has ``doc_id, fingerprint, n_bytes`` for each document. ``texts`` has ``shard, fingerprint, text,
    copies, first_id`` for each distinct text, with one shard per partition.
    """

    members: DataFrame
    texts: DataFrame
    count: int

    def map_with_counts(
        self,
        extractor: FeatureExtractor,
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ):
        """Apply ``func(shard, count)`` to every shard.

        ``extractor(texts)`` returns 64-bit feature hashes. ``count`` takes those same hashes and returns their counts
        across all shards. About two features in a few thousand collide, so counts can be overestimated but never
        underestimated, and they are consistent across shards. The texts are shuffled once, and the shuffle output is
        read twice.
        """
        n_reducers = self.count
        partial_counts = self.texts.groupBy("shard").applyInArrow(
            lambda shard: _partial_counts(shard, extractor, n_reducers),
            "counter int, shard int, steps binary, counts binary",
        )
        global_counts = partial_counts.repartitionById(n_reducers, "counter").groupBy(
            "counter"
        )
        global_counts = global_counts.applyInArrow(
            _merge_counts, "shard int, counter int, totals binary"
        )
        return (
            self.texts.groupBy("shard")
            .cogroup(
                global_counts.repartitionById(n_reducers, "shard").groupBy("shard")
            )
            .applyInArrow(
                lambda shard, totals: func(
                    shard, partial(_read_counts, totals, n_reducers)
                ),
                schema,
            )
        )


def shard_texts(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> TextShards:
    """Hash-partition the distinct texts by fingerprint, choosing the number of shards from the input size."""
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    rows = rows.withColumn("fingerprint", fingerprint(F.col("text")))
    members = stored(
        rows.selectExpr(
            "doc_id", "fingerprint", "bigint(octet_length(text)) as n_bytes"
        ),
        "members",
    )
    total_bytes = (
        members.agg(F.sum(F.col("n_bytes") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    min_shards = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(16 * total_bytes / shard_bytes),
    )
    n_shards = max(min_shards, math.ceil(total_bytes / shard_bytes))
    texts = (
        rows.mapInArrow(
            _deduplicate_batches,
            "fingerprint binary, text string, copies long, first_id long",
        )
        .withColumn(
            "shard", F.pmod(F.xxhash64("fingerprint"), F.lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard", "fingerprint")
        .agg(
            F.first("text").alias("text"),
            F.sum("copies").alias("copies"),
            F.min("first_id").alias("first_id"),
        )
    )
    return TextShards(members, texts, n_shards)
