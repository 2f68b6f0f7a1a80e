"""Word n-gram (shingle) sets for a batch of texts, stored as one flat array plus per-text sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starsift.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges, splitmix64


def _word_windows(
    texts: pa.ChunkedArray, width: int
) -> tuple[list[np.ndarray], np.ndarray, pa.Array]:
    """Return an array of word ids for each window position, the window count per text, and the vocabulary.

    A text with at least one but fewer than ``width`` words has one window, padded with an out-of-vocabulary id.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        sizes_to_offsets(tokens.value_lengths().to_numpy())
    ]
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_ids = np.insert(
        words.indices.to_numpy(), np.repeat(offsets[1:], padding), len(words.dictionary)
    )
    window_counts = np.maximum(lengths + padding - width + 1, 0)
    starts = concat_ranges(sizes_to_offsets(lengths + padding)[:-1], window_counts)
    return (
        [word_ids[starts + position] for position in range(width)],
        window_counts,
        words.dictionary,
    )


def _distinct_per_text(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    is_new[offsets[:-1][sizes > 0]] = True
    return values[is_new], np.bincount(segment_ids(sizes)[is_new], minlength=len(sizes))


def hashed_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are consistent across tasks."""
    columns, window_counts, vocabulary = _word_windows(texts, width)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.array([*map(xxhash.xxh3_64_intdigest, word_bytes), 0], np.uint64)
    hashes = word_hashes[columns[0]]
    for column in columns[1:]:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[column]
    return _distinct_per_text(splitmix64(hashes), window_counts)


def encode_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode each text's distinct shingles as collision-free integer ids, valid only within this batch."""
    columns, window_counts, vocabulary = _word_windows(texts, width)
    ids = columns[0]
    for column in columns[1:]:
        ids = (
            pa.array(ids.astype(np.int64) * (len(vocabulary) + 1) + column)
            .dictionary_encode()
            .indices.to_numpy()
        )
    return _distinct_per_text(ids.copy(), window_counts)
