"""Suffix-array deduplication: find and remove every long byte string that occurs more than once in the corpus.

A single suffix array would be many times the size of the corpus. Instead, texts are split into segments around
content-defined anchors, and each anchor's segments get their own enhanced suffix array. Only repeated anchors are
shuffled, identical segments are sorted once, and oversized buckets are split by hashing more of their content. None of
these optimizations misses a repeat.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.evaluation import let
from starsift.llm.plans import stored
from starsift.llm.shards import SHARD_BYTES, TextShards, shard_texts
from starsift.llm.stretches import (
    SEGMENTS_SCHEMA,
    anchor_length,
    shared_stretches,
    stretch_buckets,
)
from starsift.llm.suffix_array import maximal_repeats
from starsift.llm.texts import fingerprint, unnest_with_text, text_or_empty
from starsift.llm.whole_repeats import extend_to_maximal_repeats, with_interval_groups
from starsift.plans.sizing import join_lookup

# Maximum number of distinct segments per suffix array. Larger buckets are split, not truncated.
MAX_SEGMENTS_PER_BUCKET = 2000

_OCCURRENCE_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "offset": pa.int32(),
        "length": pa.int32(),
        "repeat_id": pa.int64(),
    }
)
_OUTPUT_BATCH_ROWS = 50_000


def _split_segments(segments: DataFrame, run_size: int, min_length: int) -> DataFrame:
    """Split segments into runs of up to ``run_size`` windows, grouped by distance from the anchor.

    Each run is rebucketed by a hash of the bytes common to all its windows, so identical windows stay together.
    """
    last_window = f"(octet_length(bytes) - {min_length})"
    runs = segments.selectExpr(
        "*",
        f"explode(sequence(int((anchor - {last_window}) div {run_size}), int(anchor div {run_size}))) as run",
    ).selectExpr(
        "*",
        f"anchor - run * {run_size} as core",
        f"greatest(core - {run_size - 1}, 0) as skipped",
    )
    return runs.selectExpr(
        "fingerprint",
        "start + skipped as start",
        "step",
        "times",
        f"xxhash64(bucket, run, substring(bytes, core + 1, {min_length - run_size + 1})) as bucket",
        "anchor - skipped as anchor",
        f"substring(bytes, skipped + 1, least(core, {last_window}) - skipped + {min_length}) as bytes",
    )


def _bucket_segments(
    shards: TextShards, min_length: int, bucket_stretches: int
) -> DataFrame:
    """Return all segments that may contain a repeat, with a ``content`` fingerprint, in buckets of bounded size.

    After the final split, a bucket holds a single window and therefore a single distinct segment.
    """

    def materialize(segments: DataFrame) -> DataFrame:
        return stored(
            segments.withColumn("content", fingerprint(F.col("bytes"))), "stretches"
        )

    callbacks = (
        partial(fn, min_length=min_length) for fn in (stretch_buckets, shared_stretches)
    )
    segments, bounded_parts = (
        materialize(shards.map_with_counts(*callbacks, SEGMENTS_SCHEMA)),
        [],
    )
    for run_size in (math.isqrt(min_length - anchor_length(min_length)) + 1, 1):
        sizes = segments.groupBy("bucket").agg(
            F.count_distinct(F.xxhash64("content")).alias("size")
        )
        oversized_buckets = stored(
            sizes.filter(F.col("size") > bucket_stretches), "crowded"
        )
        if oversized_buckets.isEmpty():
            break
        flagged = join_lookup(segments, oversized_buckets, ["bucket"], ["fingerprint"])
        bounded_parts.append(flagged.filter("size is null").drop("size"))
        segments = materialize(
            _split_segments(flagged.filter("size is not null"), run_size, min_length)
        )
    for part in bounded_parts:
        segments = segments.unionByName(part)
    return segments


def _all_occurrences(strings: list[bytes], repeats: Iterator) -> Iterator[tuple]:
    for length, occurrences in repeats:
        string_idx, offset = occurrences[0]
        repeat_id = xxhash.xxh3_64_intdigest(
            strings[string_idx][offset : offset + length]
        ) - (1 << 63)
        for string_idx, offset in occurrences:
            yield string_idx, offset, length, repeat_id


def _outermost_occurrences(_: list[bytes], repeats: Iterator) -> Iterator[tuple]:
    """Yield only occurrences that are not contained in another. They cover the same bytes as the full set."""
    max_lengths = {}
    for length, occurrences in repeats:
        for occurrence in occurrences:
            max_lengths.setdefault(occurrence, length)
    covered_end = (-1, 0)
    for (string_idx, offset), length in sorted(max_lengths.items()):
        if (string_idx, offset + length) > covered_end:
            covered_end = (string_idx, offset + length)
            yield string_idx, offset, length, None


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], min_length: int, report: Callable
) -> Iterator[pa.RecordBatch]:
    def iter_occurrences() -> Iterator[tuple]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        for _, rows in groupby(
            (row for batch in columns for row in zip(*batch)), itemgetter(0)
        ):
            rows = list(rows)
            # A segment that occurs more than once is itself a repeat, so add it twice.
            _, contents, anchors, strings, _ = zip(
                *rows, *(row for row in rows if row[4])
            )
            for string_idx, *occurrence in report(
                strings, maximal_repeats(strings, anchors, min_length)
            ):
                if string_idx < len(rows):
                    yield contents[string_idx], *occurrence

    occurrences = iter_occurrences()
    while rows := list(islice(occurrences, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*rows))), _OCCURRENCE_SCHEMA)


def _find_occurrences(
    shards: TextShards, min_length: int, bucket_stretches: int, report: Callable
) -> DataFrame:
    """Return ``fingerprint, start, step, times, length, repeat_id`` for reported occurrences in the distinct texts."""
    if min_length < 1:
        raise ValueError("a repeat is at least one byte long")
    segments = _bucket_segments(shards, min_length, bucket_stretches)
    distinct_segments = segments.groupBy("bucket", "content", "anchor", "bytes").agg(
        F.sum("times") > 1
    )
    segment_repeats = (
        distinct_segments.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_scan_buckets, min_length=min_length, report=report),
            "content binary, offset int, length int, repeat_id long",
        )
    )
    locations = segments.select("content", "fingerprint", "start", "step", "times")
    occurrences = join_lookup(
        locations,
        stored(segment_repeats, "repeats"),
        ["content"],
        ["fingerprint"],
        "inner",
    )
    counts = (
        shards.members.filter(F.col("n_bytes") >= min_length)
        .groupBy("fingerprint", "n_bytes")
        .count()
    )
    return occurrences.selectExpr(
        "fingerprint", "start + offset as start", "step", "times", "length", "repeat_id"
    ).union(
        counts.filter("count > 1").selectExpr(
            "fingerprint", "0", "1", "1", "int(n_bytes)", "xxhash64(fingerprint)"
        )
    )


def repeat_groups(
    docs: DataFrame,
    min_length: int = 200,
    shard_bytes: int = SHARD_BYTES,
    bucket_stretches: int = MAX_SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Return maximal repeats with all their occurrences as ``repeat_id, length, doc_id, start``, in UTF-8 bytes.

    Repeat length is unbounded. Every repeated string of ``min_length`` bytes lies within a reported repeat that has the
    same occurrence count and cannot be extended in either direction without losing an occurrence. The groups therefore
    cover the bytes that :func:`remove_repeats` removes. Only repeats containing such a string are guaranteed to be
    reported; the rest merely combine reported repeats and are very numerous among near-duplicates. Exact duplicates of
    a text form an additional group. Edge cases are handled as in :func:`remove_repeats`.
    """
    shards = shard_texts(docs, shard_bytes)
    fragments = _find_occurrences(
        shards, min_length, bucket_stretches, _all_occurrences
    ).selectExpr(
        "repeat_id",
        "length",
        "fingerprint",
        "explode(sequence(start, start + (times - 1) * step, step)) as start",
    )
    texts = docs.select(
        fingerprint(text_or_empty()).alias("fingerprint"),
        text_or_empty().cast("binary").alias("content"),
    )
    occurrences = stored(
        extend_to_maximal_repeats(stored(fragments, "pieces"), texts), "occurrences"
    )
    groups = join_lookup(
        shards.members, occurrences, ["fingerprint"], ["doc_id"], "inner"
    )
    return groups.select("repeat_id", "length", "doc_id", "start")


def _merge_removed_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each text's occurrences into ``removed``, a sorted array of maximal spans."""
    intervals = occurrences.selectExpr(
        "fingerprint", "start", "start + (times - 1) * step + length as end"
    )
    spans = with_interval_groups(intervals, "fingerprint").groupBy("fingerprint", "run")
    spans = spans.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return spans.groupBy("fingerprint").agg(
        F.sort_array(F.collect_list("span")).alias("removed")
    )


def _retained_chunks(content: Column, removed: Column) -> Column:
    """Return the chunks outside the removed spans, as strings that may not be valid UTF-8."""
    starts = F.concat(F.array(F.lit(0)), removed["end"])
    ends = F.concat(removed["start"], F.array(F.octet_length(content)))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )


def _strip_repeats(
    docs: DataFrame,
    payload: Column,
    min_length: int,
    shard_bytes: int,
    bucket_stretches: int,
) -> DataFrame:
    """Return ``n_bytes, removed, kept, text`` for each document, passing ``payload`` through as ``row``."""
    shards = shard_texts(docs, shard_bytes)
    spans = stored(
        _merge_removed_spans(
            _find_occurrences(
                shards, min_length, bucket_stretches, _outermost_occurrences
            )
        ),
        "removed",
    )
    rows = docs.select(payload.alias("row"), "doc_id", text_or_empty().alias("text"))
    rows = rows.withColumn("fingerprint", fingerprint(F.col("text")))
    rows = join_lookup(rows, spans, ["fingerprint"], ["doc_id"]).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    chunks = let(
        F.col("text").cast("binary"),
        lambda content: _retained_chunks(content, F.col("removed")),
    )
    return rows.select(
        "row",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "removed",
        F.array_join(chunks, "").cast("binary").alias("kept"),
        F.array_join(
            F.transform(chunks, lambda chunk: F.make_valid_utf8(chunk)), ""
        ).alias("text"),
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    shard_bytes: int = SHARD_BYTES,
    bucket_stretches: int = MAX_SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove repeated substrings and return ``doc_id, n_bytes, removed, kept, text`` for each row.

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs elsewhere in the input, including
    in the same document. All occurrences are removed, and none crosses a document boundary. ``removed`` lists the
    maximal spans as ``start, end``. ``kept`` holds the remaining bytes, and ``text`` decodes them with U+FFFD for split
    characters. ``shard_bytes`` and ``bucket_stretches`` control task size and do not affect the result.

    Null text is treated as empty, and texts shorter than ``min_length`` are always retained. Rows with null or
    duplicate ids count as separate documents, so duplicate rows are repeats of each other. Other columns are ignored,
    and empty input produces empty output.
    """
    return _strip_repeats(
        docs, F.col("doc_id"), min_length, shard_bytes, bucket_stretches
    ).withColumnRenamed("row", "doc_id")


def without_repeats(
    docs: DataFrame,
    min_length: int = 200,
    shard_bytes: int = SHARD_BYTES,
    bucket_stretches: int = MAX_SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Replace each text with its :func:`remove_repeats` result, even if empty, preserving all rows and columns.

    Rows without repeats, including those with null text, are unchanged.
    """
    rows = _strip_repeats(
        docs, F.struct("*"), min_length, shard_bytes, bucket_stretches
    )
    return unnest_with_text(
        rows.withColumn("text", F.expr("if(size(removed) > 0, text, null)")), "text"
    )
