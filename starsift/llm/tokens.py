"""Token ids for whole batches of texts, from a ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from starsift.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    splitmix64,
    batch_slices,
)

_SLICE_BYTES = 4 << 20
_ENCODE_BYTES = 32 << 10
_WORDS_TOGETHER = 64
# What a worker spends on remembering the ids of words, and the room for one word or for its ids, length included.
_MEMORY_BYTES = 64 << 20
_CELL_BYTES = 32
_FILLED = np.arange(_CELL_BYTES) < np.arange(_CELL_BYTES + 1)[:, None]
# Words that a byte-level tokenizer hands to its model in one piece, under any version of Unicode.
_UNSPLIT_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The named tokenizer file in a local folder, by default the one in the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.abspath(os.path.join(folder, name))


def _is_byte_level_bpe(definition: dict) -> bool:
    """Whether the tokenizer is plain byte-level BPE, for which :func:`_word_starts` holds."""
    splitter = definition.get("pre_tokenizer") or {}
    reaches_across = any(
        set(token["content"]) & set(" \n.,")
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in definition.get("added_tokens", [])
    )
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    marks_words = any(
        definition["model"].get(mark)
        for mark in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    return plain and not (definition.get("normalizer") or reaches_across or marks_words)


def _word_starts(data: np.ndarray, added: list[bytes]) -> np.ndarray:
    """For each position in UTF-8 bytes, whether the two sides get the same ids when they are encoded apart.

    That is so before a space that opens a word, and where a full stop, comma or line break follows an ASCII letter or
    a line break a full stop. An added token is cut out first, so the space before one belongs to the text on its left.
    """
    opens_a_word = np.arange(256) > 0x20
    # White space outside ASCII starts with one of these four bytes.
    opens_a_word[[0xC2, 0xE1, 0xE2, 0xE3, *(token[0] for token in added)]] = False
    before, after = data[:-1], data[1:]
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_break = after == ord("\n")
    starts = np.zeros(len(data) + 1, bool)
    starts[: len(after)] = (before == 0x20) & opens_a_word[after]
    starts[1:-1] |= is_letter & (
        is_break | (after == ord(".")) | (after == ord(","))
    ) | is_break & (before == ord("."))
    return starts


def _separator(model: dict, vocabulary: dict[str, int]) -> tuple[bytes, int] | None:
    """A control character that byte-level BPE merges with nothing, and its id, if merges alone decide a word's ids."""
    if model.get("type") != "BPE" or model.get("ignore_merges"):
        return None
    merged = set("".join(token for token in vocabulary if len(token) > 1))
    for byte in range(0x20):
        spelling = chr(0x100 + byte)
        if (
            spelling in vocabulary
            and not merged & {spelling, chr(byte)}
            and chr(byte) not in vocabulary
        ):
            return bytes([byte]), vocabulary[spelling]
    return None


def _to_fixed_width(values: pa.Array) -> np.ndarray:
    """Each value padded with zeros and ended by its length, which is ``_CELL_BYTES`` for any that does not fit."""
    data, edges = to_bytes_and_offsets(values)
    sizes = np.minimum(np.diff(edges), _CELL_BYTES)
    cells = sliding_window_view(np.pad(data, (0, _CELL_BYTES)), _CELL_BYTES)[
        edges[:-1]
    ] * _FILLED.take(sizes, axis=0)
    cells[:, -1] = sizes
    return cells


class _TokenCache:
    """The ids of recent short words. A word has one slot, which it takes over, so the memory follows the corpus."""

    def __init__(self):
        self._words, self._ids = np.zeros(
            (2, _MEMORY_BYTES // (2 * _CELL_BYTES), _CELL_BYTES), np.uint8
        )

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """The packed ids of distinct words; ``encode`` is asked for those that are not remembered."""
        cells = _to_fixed_width(words)
        hashes = reduce(
            lambda so_far, part: splitmix64(so_far ^ part),
            cells.view(np.uint64).T,
            np.uint64(0),
        )
        slots = (hashes % np.uint64(len(self._words))).astype(np.intp)
        differing = self._words.take(slots, axis=0).view(np.uint64) ^ cells.view(
            np.uint64
        )
        is_new = reduce(np.bitwise_or, differing.T) != 0
        held = self._ids.take(slots, axis=0)
        known = binary_array(
            held[_FILLED.take(held[:, -1], axis=0)], sizes_to_offsets(held[:, -1])
        )

        new = np.flatnonzero(is_new)
        new_ids = encode(words.take(new))
        id_cells = _to_fixed_width(new_ids)
        fitting = np.flatnonzero(
            np.maximum(cells[new, -1], id_cells[:, -1]) < _CELL_BYTES
        )
        taken, firsts = np.unique(slots[new[fitting]], return_index=True)
        self._words[taken], self._ids[taken] = (
            cells[new[fitting[firsts]]],
            id_cells[fitting[firsts]],
        )
        return pc.replace_with_mask(known, pa.array(is_new), new_ids)


class Encoder:
    """Turns texts into packed ids of ``dtype``, without added special tokens.

    Where the tokenizer allows it, only the distinct words of a batch are encoded, which gives the same ids many times
    faster. As a broadcast value, an encoder keeps its tokenizer and a bounded memory of words from task to task.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        added = {
            token["id"]: token["content"].encode()
            for token in parts.get("added_tokens", [])
        }
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._definition = definition
        self._by_word = _is_byte_level_bpe(parts)
        self._added = list(added.values())
        # A byte-level vocabulary spells each byte with one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for token, number in vocabulary.items():
            self._token_bytes[number] = len(added.get(number, token))
        self._separator = _separator(parts["model"], vocabulary)

    @cached_property
    def _memory(self) -> _TokenCache:
        return _TokenCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _unsplitting_tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.pre_tokenizer.use_regex = False
        tokenizer.model = self._tokenizer.model
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each of the texts, none of which is null."""
        encode = self._encode_by_word if self._by_word else self._tokenize
        parts = batch_slices(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
        return pa.chunked_array(
            [encode(texts[part]) for part in parts], pa.binary()
        ).combine_chunks()

    def _tokenize(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> pa.Array:
        tokenizer = tokenizer or self._tokenizer
        packed = []
        for part in batch_slices(
            pc.binary_length(texts).to_numpy() + 16, _ENCODE_BYTES
        ):
            strings = texts[part].cast(pa.string()).to_pylist()
            found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            packed += [
                np.array(encoding.ids, self.dtype).tobytes() for encoding in found
            ]
        return pa.array(packed, pa.binary())

    def _load(self) -> Tokenizer:
        # A task owns one core; the library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, edges = to_bytes_and_offsets(texts)
        starts = _word_starts(data, self._added)
        starts[edges[edges > 0] - 1] = False
        starts[edges] = True
        cuts = np.flatnonzero(starts)
        words = binary_array(data, cuts).dictionary_encode()
        distinct_ids = self._memory.look_up(words.dictionary, self._tokenize_words)
        ids, word_edges = to_bytes_and_offsets(distinct_ids.take(words.indices))
        return binary_array(ids, word_edges[np.searchsorted(cuts, edges)])

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        if self._separator is None:
            return self._tokenize_together(words)
        is_unsplit = pc.match_substring_regex(words.cast(pa.string()), _UNSPLIT_WORD)
        is_other = pc.invert(is_unsplit)
        ids = pc.replace_with_mask(
            words, is_unsplit, self._tokenize_unsplit(words.filter(is_unsplit))
        )
        return pc.replace_with_mask(
            ids, is_other, self._tokenize_together(words.filter(is_other))
        )

    def _tokenize_unsplit(self, words: pa.Array) -> pa.Array:
        """Encode runs of letters with separators between them, which spares the tokenizer its costly splitting."""
        separator, separator_id = self._separator
        data, edges = to_bytes_and_offsets(
            pc.binary_join_element_wise(words, b"", separator)
        )
        texts = binary_array(data, np.append(edges[:-1:_WORDS_TOGETHER], edges[-1]))
        ids = to_bytes_and_offsets(self._tokenize(texts, self._unsplitting_tokenizer))[
            0
        ].view(self.dtype)
        ends = np.flatnonzero(ids == separator_id)
        return binary_array(
            ids[ids != separator_id],
            np.append(0, ends - np.arange(len(ends))) * ids.itemsize,
        )

    def _tokenize_together(self, words: pa.Array) -> pa.Array:
        """Encode words as a few long texts, which is much cheaper, and part the ids again by their lengths in bytes."""
        data, edges = to_bytes_and_offsets(words)
        apart = ~_word_starts(data, self._added)[edges] | (
            np.arange(len(edges)) % _WORDS_TOGETHER == 0
        )
        apart[:-1] |= np.diff(edges) == 1
        ids = to_bytes_and_offsets(self._tokenize(binary_array(data, edges[apart])))[0]
        firsts = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids.view(self.dtype)]), edges
        )
        return binary_array(ids, firsts * self.dtype.itemsize)
