"""Split texts into segments so that identical byte windows land in the same suffix array wherever they occur.

A window's anchor is its leftmost k-gram with the minimum hash (a minimizer; Roberts et al., 2004), which depends only
on the window's content. A segment (or stretch) is a run of consecutive windows with the same anchor. Each window
belongs to exactly one segment, and identical windows have identical anchors at the same relative offset.
"""

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import to_bytes_and_offsets, splitmix64
from starsift.llm.shards import CountLookup

# ``anchor`` is the anchor's offset in ``bytes`` and ``bucket`` is its hash. Consecutive identical segments in periodic
# text are run-length encoded: the segment occurs ``times`` times from ``start``, ``step`` bytes apart.
SEGMENTS_SCHEMA = "fingerprint binary, start int, step int, times int, bucket long, anchor int, bytes binary"

_WINDOW_BATCH_SIZE = 1 << 15
_MULTIPLIERS = splitmix64(np.arange(32)) | np.uint64(1)


def anchor_length(min_length: int) -> int:
    """Return a power-of-two length: long enough to be rare in non-repeating text, short enough to anchor many windows."""
    return min(32, 1 << max(min_length // 4, 1).bit_length() - 1)


def _window_anchors(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return the anchor position of each window in ``data``."""
    anchor_size = anchor_length(min_length)
    hashes = (data + np.uint32(1)) * np.uint32(0x9E3779B1)
    for level in range(anchor_size.bit_length() - 1):
        hashes = (
            hashes[: -(1 << level)] * _MULTIPLIERS[level].astype(np.uint32)
            + hashes[1 << level :]
        )
    minimizers = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_compared = 1
    n_candidates = min_length - anchor_size + 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_compared = n_compared + step
    return minimizers.astype(np.uint32)


def _locate_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, end, anchor and bucket. Positions refer to the concatenated texts."""
    n_windows = len(data) - min_length + 1
    run_starts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for base in range(0, n_windows, _WINDOW_BATCH_SIZE):
        batch_anchors = _window_anchors(
            data[base : base + _WINDOW_BATCH_SIZE + min_length - 1], min_length
        )
        changes = np.flatnonzero(
            np.concatenate([[True], batch_anchors[1:] != batch_anchors[:-1]])
        )
        run_starts.append(base + changes)
        anchors.append(base + batch_anchors[changes].astype(np.int64))
    anchors, first_idx = np.unique(np.concatenate(anchors), return_index=True)
    run_starts = np.concatenate(run_starts)[first_idx]

    # Windows that cross text boundaries were also anchored, so trim them here.
    text_idx = np.searchsorted(offsets, anchors, "right") - 1
    start = np.maximum(run_starts, offsets[text_idx])
    end = np.minimum(
        np.append(run_starts, n_windows)[1:] + min_length - 1, offsets[text_idx + 1]
    )
    text_idx, start, end, anchors = (
        values[end - start >= min_length] for values in (text_idx, start, end, anchors)
    )
    bucket = np.zeros(len(anchors), np.uint64)
    for i in range(anchor_length(min_length)):
        bucket += data[anchors + i] * _MULTIPLIERS[i]
    return text_idx, start, end, anchors, splitmix64(bucket)


def stretch_buckets(texts: pa.ChunkedArray, min_length: int) -> np.ndarray:
    """Return the bucket hash of each segment in the texts."""
    return _locate_segments(*to_bytes_and_offsets(texts), min_length)[-1]


def shared_stretches(shard: pa.Table, count: CountLookup, min_length: int) -> pa.Table:
    """Return a shard's segments as ``SEGMENTS_SCHEMA`` rows, skipping singleton buckets, which cannot hold a repeat."""
    data, offsets = to_bytes_and_offsets(shard["text"])
    segments = _locate_segments(data, offsets, min_length)
    is_shared = count(segments[-1]) > 1
    text_idx, start, end, anchors, bucket = (values[is_shared] for values in segments)
    step = end - start - min_length + 1
    content = data.tobytes()
    is_adjacent = np.append(False, (start + step)[:-1] == start[1:]) & (
        start > offsets[text_idx]
    )
    run_starts, strings = [], []
    for i, (lo, hi, adjacent) in enumerate(
        zip(memoryview(start), memoryview(end), memoryview(is_adjacent))
    ):
        string = content[lo:hi]
        if not adjacent or string != strings[-1]:
            run_starts.append(i)
            strings.append(string)
    run_starts = np.array(run_starts, np.int64)
    return pa.table(
        {
            "fingerprint": shard["fingerprint"].take(text_idx[run_starts]),
            "start": (start - offsets[text_idx])[run_starts].astype(np.int32),
            "step": step[run_starts].astype(np.int32),
            "times": np.diff(run_starts, append=len(start)).astype(np.int32),
            "bucket": bucket[run_starts].view(np.int64),
            "anchor": (anchors - start)[run_starts].astype(np.int32),
            "bytes": pa.array(strings, pa.binary()),
        }
    )
