"""Sequence packing with a controlled source mix, using deficit round-robin over per-source token queues.

In each cycle, every queue is credited its share of one window and emits as many tokens as its credit covers. Unused
credit (the deficit) carries over. When a queue is exhausted, its share is redistributed to the others. The resulting
token stream is split into windows.

The number of tokens a queue has emitted by any cycle can be computed from the queue totals alone. Each task can thus
resume the schedule at any point with exact deficits, and the corpus forms one stream with at most one partial window.

Sources that get only a few tokens per window, or have no explicit weight, are interleaved in a shared queue by a second
deficit round-robin. It emits whole documents and is computed by sorting, so it scales to any number of sources.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.evaluation import collection_literal
from starsift.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    segment_ids,
    concat_ranges,
    batch_slices,
)
from starsift.llm.plans import (
    hash_range,
    stored,
    materialize_bucketed,
    with_exclusive_prefix_sum,
)
from starsift.llm.texts import text_or_empty
from starsift.llm.tokens import Encoder
from starsift.plans.sizing import join_lookup, partitions_for_bytes
from starsift.sources import files

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, source string, ids binary"

# Without explicit weights, sources below this fraction of all tokens are assigned to the shared queue.
MIN_QUEUE_SHARE = 1 / 512

_SLICE_TOKENS = 1 << 20
_TABLE_CELLS = 1 << 20
# Must be a power of two so that each task's row IDs start on a block boundary.
_BLOCK_ROWS = 1 << 12
# Prevents floating-point error from truncating a whole-number credit by one token.
_ROUNDING_TOLERANCE = 1e-6


class Schedule:
    """Deficit round-robin schedule for the given queue totals and weights, computable at any cycle.

    Each queue emits multiples of ``grain`` tokens and is credited a minimum of about one token per cycle.
    """

    def __init__(
        self, totals: list[int], weights: list[float], window: int, grain: int = 1
    ):
        self.totals = np.array(totals, np.int64)
        self.window = window
        self.grain = grain
        self.weights = np.maximum(
            np.array(weights, float), (sum(weights) or 1) / window
        )
        self.cycles = -(-sum(totals) // window)
        # Credit = weight * level. Between queue exhaustion levels, total credit grows by one window per cycle.
        self._dry = self.totals / self.weights
        self._levels = np.unique([0.0, *self._dry])
        self._credited = np.array(
            [
                np.minimum(self.totals, self.weights * level).sum()
                for level in self._levels
            ]
        )

    def sent(self, queue: np.ndarray, cycle: np.ndarray) -> np.ndarray:
        """Return the number of tokens ``queue`` has emitted before ``cycle``."""
        level = np.interp(cycle * self.window, self._credited, self._levels)
        credit = self.weights[queue] * level + _ROUNDING_TOLERANCE
        is_exhausted = (
            (credit >= self.totals[queue])
            | (level >= self._dry[queue])
            | (cycle >= self.cycles)
        )
        return np.where(
            is_exhausted,
            self.totals[queue],
            (credit / self.grain).astype(np.int64) * self.grain,
        )

    def cycle_of(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        """Return the cycle in which ``queue`` emits the token at ``token_offset``."""
        cycle = np.zeros(len(token_offset), np.int64)
        for bit in reversed(range(self.cycles.bit_length())):
            cycle += (self.sent(queue, cycle + (1 << bit)) <= token_offset) << bit
        return cycle

    def turn_start(self, queue: np.ndarray, cycle: np.ndarray) -> np.ndarray:
        """Return the stream offset where the turn of ``queue`` starts in ``cycle``, after all earlier queues."""
        queues = np.arange(len(self.totals))
        starts = np.zeros(len(cycle), np.int64)
        for chunk in batch_slices(np.full(len(cycle), len(queues)), _TABLE_CELLS):
            unique_cycles, inverse = np.unique(cycle[chunk], return_inverse=True)
            emitted = self.sent(queues, unique_cycles[:, None])
            sizes = self.sent(queues, unique_cycles[:, None] + 1) - emitted
            starts[chunk] = (
                emitted.sum(axis=1)[inverse]
                + (sizes.cumsum(axis=1) - sizes)[inverse, queue[chunk]]
            )
        return starts

    def place(
        self, queue: np.ndarray, doc_start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents of ``size`` tokens at queue offset ``doc_start`` on turn and window boundaries.

        Return each piece's document index, stream position and length, in document token order.
        """
        first_cycle = self.cycle_of(queue, doc_start)
        n_cycles = self.cycle_of(queue, doc_start + size - 1) - first_cycle + 1
        doc, cycle = segment_ids(n_cycles), concat_ranges(first_cycle, n_cycles)
        emitted = self.sent(queue[doc], cycle)
        start = np.maximum(doc_start[doc], emitted)
        length = (
            np.minimum((doc_start + size)[doc], self.sent(queue[doc], cycle + 1))
            - start
        )
        doc, cycle, offset_in_turn, length = (
            values[length > 0] for values in (doc, cycle, start - emitted, length)
        )
        position = self.turn_start(queue[doc], cycle) + offset_in_turn

        run_starts = np.flatnonzero(
            np.r_[
                True, (doc[1:] != doc[:-1]) | (position[1:] != (position + length)[:-1])
            ]
        )
        doc, position, end = (
            doc[run_starts],
            position[run_starts],
            position[run_starts] + np.add.reduceat(length, run_starts),
        )

        n_windows = (end - 1) // self.window - position // self.window + 1
        run = segment_ids(n_windows)
        window_start = concat_ranges(position // self.window, n_windows) * self.window
        start = np.maximum(position[run], window_start)
        return doc[run], start, np.minimum(end[run], window_start + self.window) - start


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, class included, so executors don't need the package installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


def _block_id() -> Column:
    return F.expr(f"row div {_BLOCK_ROWS}")


def _tokenize_documents(docs: DataFrame, encoder: Encoder, seed: int) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _PickleByValue(encoder)
    )

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_encoder.value.encode, batches)

    df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        encode(text_or_empty()).alias("ids"),
    )
    df = df.withColumns(
        {
            "doc_tokens": F.expr(f"octet_length(ids) div {encoder.dtype.itemsize} + 1"),
            "lot": F.xxhash64(F.lit(seed), "doc_id", "source", "ids"),
            "row": F.monotonically_increasing_id(),
        }
    )
    return df.withColumn("block", _block_id())


def _assign_queues(
    doc_sizes: DataFrame, weights: Mapping[str | None, float] | None, total_tokens: int
) -> tuple[Column, list | None]:
    """Return the queue ID column (0 is the shared queue) and the dedicated queues' weights, if provided."""
    if weights is None:
        source_totals = doc_sizes.groupBy("source").agg(
            F.sum("doc_tokens").alias("tokens")
        )
        sources = [
            row.source
            for row in source_totals.filter(
                F.col("tokens") >= total_tokens * MIN_QUEUE_SHARE
            ).collect()
        ]
    else:
        sources = list(weights)
    sources.sort(key=lambda name: (name is None, name))
    source_index = F.array_position(
        collection_literal(
            [name for name in sources if name is not None], "array<string>"
        ),
        F.col("source"),
    )
    queue = F.coalesce(
        source_index, F.lit(len(sources) if None in sources else 0)
    ).cast("int")
    return queue, weights and [weights[name] for name in sources]


def _interleave_sources(
    shared_queue: DataFrame, hash_bucket: Column, seed: int
) -> DataFrame:
    """Add the shared queue's sort key, ``turn``: the point where a source's credit covers the row and its predecessors.

    Credit is proportional to each source's token count, so no source deviates from its share by more than one document.
    Each source is advanced a seeded fraction of its next document; otherwise, sources with few documents would all be
    scheduled at the end.
    """
    df = shared_queue.withColumns(
        {"member": F.to_json(F.struct("source")), "lots": hash_bucket}
    )
    source_totals = stored(
        df.groupBy("member").agg(F.sum("doc_tokens").alias("total")), "members"
    )
    df = with_exclusive_prefix_sum(
        df, "member", ["lots"], ["lot", "row"], "doc_tokens", "sent"
    )
    df = join_lookup(df, source_totals, ["member"], ["row"], "inner")
    required_fraction = F.xxhash64(F.lit(seed), "member") / 2.0**64 + 0.5
    level = (F.col("sent") + required_fraction * F.col("doc_tokens")) / F.col("total")
    # Scale to the full int64 range, like the ``lot`` hash, so both can be range-bucketed by their leading bits.
    sort_key = ((level - 0.5) * (2.0**64 - 2.0**12)).cast("long")
    return stored(df.select(*shared_queue.columns, sort_key.alias("turn")), "turns")


def _join_queue_positions(
    tokenized: DataFrame, positions: DataFrame, n_buckets: int
) -> DataFrame:
    """Join ``queue`` and ``first`` to the tokenized rows by block, which avoids shuffling the token IDs."""
    sorted_positions = F.sort_array(F.collect_list(F.struct("row", "queue", "first")))
    positions = positions.withColumn("block", _block_id()).repartition(
        n_buckets, "block"
    )
    block_positions = positions.groupBy("block").agg(sorted_positions.alias("places"))
    position = F.col("places")[(F.col("row") % _BLOCK_ROWS).cast("int")]
    df = tokenized.join(block_positions.hint("shuffle_hash"), "block")
    return df.select(
        "doc_id",
        "source",
        "ids",
        "doc_tokens",
        position.queue.alias("queue"),
        position.first.alias("first"),
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], schedule: Schedule, dtype: np.dtype, end_id: int
):
    for batch in batches:
        for chunk in batch_slices(batch["doc_tokens"].to_numpy(), _SLICE_TOKENS):
            docs = batch[chunk]
            doc_sizes = docs["doc_tokens"].to_numpy()
            doc_index, position, length = schedule.place(
                docs["queue"].to_numpy(), docs["first"].to_numpy(), doc_sizes
            )
            id_bytes, byte_offsets = to_bytes_and_offsets(docs["ids"])
            ids = np.insert(
                id_bytes.view(dtype).astype("<u4"),
                byte_offsets[1:] // dtype.itemsize,
                end_id,
            )
            piece_offsets = sizes_to_offsets(length)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_index),
                    "start": piece_offsets[:-1]
                    - sizes_to_offsets(doc_sizes)[doc_index],
                    "length": length,
                    "doc_tokens": doc_sizes[doc_index],
                    "sequence_id": position // schedule.window,
                    "offset": position % schedule.window,
                    "source": docs["source"].take(doc_index),
                    "ids": binary_array(ids, piece_offsets * ids.itemsize),
                }
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    other_weight: float = 1.0,
    grain: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them into windows, returning ``PIECES_SCHEMA`` rows.

    Each piece begins at token ``start`` of its document and at ``offset`` in window ``sequence_id``; its ``ids`` are
    little-endian 32-bit integers. Every window but the last is full and mixes sources in proportion to ``weights``
    until they are exhausted. Unlisted sources share one queue weighted by ``other_weight``. Without weights, every
    window matches the corpus's source mix. A larger ``grain`` gives longer pieces, with proportions that hold across
    several windows rather than within each. Queue order is randomised by ``seed``, and the result is independent of
    partitioning. No tokens are dropped or duplicated.

    Unlisted sources (or, without weights, those below ``MIN_QUEUE_SHARE``) are interleaved as whole documents. Each
    stays within one document of its credit throughout the stream, but may not appear in every window.

    Null or empty text produces only ``end_id``, and a null source is treated as a regular source. Every row is packed
    in full regardless of its ID, and duplicate rows are spread across their queue. Other columns are ignored. Empty
    input returns an empty result.
    """
    if window < 1 or grain < 1 or min([other_weight, *(weights or {}).values()]) <= 0:
        raise ValueError("window, grain and weights must be positive")
    encoder = Encoder(files.read_text(docs.sparkSession, tokenizer_file))
    n_buckets = min(
        partitions_for_bytes(docs),
        int(docs.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    tokenized = materialize_bucketed(
        _tokenize_documents(docs, encoder, seed), "tokens", "block", n_buckets
    )
    total_tokens = tokenized.agg(F.sum("doc_tokens")).first()[0] or 0
    queue, source_weights = _assign_queues(tokenized, weights or None, total_tokens)

    duplicate_index = F.row_number().over(Window.partitionBy("lot").orderBy("row"))
    queued = tokenized.select(
        "row",
        "source",
        "doc_tokens",
        queue.alias("queue"),
        F.xxhash64("lot", duplicate_index).alias("lot"),
    )
    tokens_by_queue = dict(queued.groupBy("queue").sum("doc_tokens").collect())
    totals = [
        tokens_by_queue.get(queue_id, 0)
        for queue_id in range(max(tokens_by_queue, default=0) + 1)
    ]
    queue_weights = [other_weight, *source_weights] if source_weights else totals
    schedule = Schedule(
        totals,
        [weight if size else 0 for weight, size in zip(queue_weights, totals)],
        window,
        grain,
    )

    ordered = queued.withColumn("turn", F.col("lot"))
    if totals[0]:
        shared_queue = _interleave_sources(
            queued.filter(F.col("queue") == 0), hash_range(tokenized, "lot"), seed
        )
        ordered = ordered.filter(F.col("queue") != 0).unionByName(shared_queue)
    ordered = ordered.drop("source").withColumn("turns", hash_range(tokenized, "turn"))
    positions = with_exclusive_prefix_sum(
        ordered, "queue", ["turns"], ["turn", "lot", "row"], "doc_tokens", "first"
    )
    positioned = _join_queue_positions(
        tokenized,
        stored(positions.select("row", "queue", "first"), "places"),
        n_buckets,
    )
    return positioned.mapInArrow(
        partial(
            _split_into_pieces, schedule=schedule, dtype=encoder.dtype, end_id=end_id
        ),
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one ``sequence_id, n_tokens, piece_offsets, ids`` row per window.

    Token IDs are padded to ``window`` unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_bytes = F.expr(f"int(if(bit_count(n_tokens) = 1, n_tokens, {window}) * 4)")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, n_bytes, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.expr("pieces.offset as piece_offsets"),
        padded.alias("ids"),
    )
