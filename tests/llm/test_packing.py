"""Tests for sequence packing: lossless round trips, per-window source proportions and round-robin scheduling."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm import tokens
from starsift.llm.packing import Schedule, assemble_sequences, pack_documents
from starsift.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, executed_plan, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("byte_bpe_50k.json")


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer(name):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\x7f",
    ]
    parts += [
        "the",
        "é",
        "😀",
        "12",
        *"!.,.Z",
        "'s",
        "'",
        "ll",
        "<|endoftext|>",
        "<",
        "\u1680",
        "ሰ",
        "\ufeff",
    ]
    texts = ["".join(rng.choices(parts, k=i % 20)) for i in range(3000)]
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    for _ in range(2):
        actual = encoder.encode(pa.array(texts)).to_pylist()
        assert [
            np.frombuffer(ids, encoder.dtype).tolist() for ids in actual
        ] == expected


def test_encodes_words_of_any_length_under_cache_pressure(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 1 << 12)
    # Synthetic words around the maximum cacheable length, some of which differ only in their last byte.
    stems = [
        letters * count
        for letters in ("a", "qz", "é", "ɏ", "×", "ሰ")
        for count in range(1, 36)
    ]
    texts = [
        f"{stem}{suffix} {stem}{suffix}"
        for stem in stems
        for suffix in ("", "b", "\x00", "\x01", "\n", "'s")
    ]
    encoder = Encoder(Path(vocabulary).read_text())
    tokenizer = Tokenizer.from_file(vocabulary)
    for batch in (
        texts,
        texts[::-1],
        [""],
        *(texts[i : i + 12] for i in range(0, len(texts), 6)),
    ):
        actual = [
            np.frombuffer(ids, encoder.dtype).tolist()
            for ids in encoder.encode(pa.array(batch)).to_pylist()
        ]
        assert actual == [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]


def test_full_cache_still_admits_new_words(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 1 << 16)
    encoder = Encoder(Path(vocabulary).read_text())
    new_batch = pa.array(["ganz andere Wörter"])
    encoder.encode(pa.array([generate_text(0, 20_000)]))
    expected = encoder.encode(new_batch)
    tokenize = encoder._tokenize
    cache_misses = []
    monkeypatch.setattr(
        encoder,
        "_tokenize",
        lambda texts, *args: cache_misses.extend(texts) or tokenize(texts, *args),
    )
    assert encoder.encode(new_batch) == expected and cache_misses == []


@pytest.mark.parametrize("grain", [1, 5])
def test_schedule_matches_deficit_round_robin(grain):
    totals = [700, 45, 0, 1300, 260]
    weights = [5, 2, 1, 1, 3]
    window = 32
    credit = [Fraction(0)] * 5
    emitted = [0] * 5
    expected = []
    while emitted != totals:
        remaining = Fraction(window)
        while remaining and (
            active_queues := [i for i in range(5) if credit[i] < totals[i]]
        ):
            total_weight = sum(weights[i] for i in active_queues)
            step = min(
                remaining / total_weight,
                *((totals[i] - credit[i]) / weights[i] for i in active_queues),
            )
            remaining -= step * total_weight
            for i in active_queues:
                credit[i] += step * weights[i]
        for i in range(5):
            deficit = credit[i] - emitted[i]
            n_tokens = (
                totals[i] - emitted[i]
                if credit[i] == totals[i]
                else deficit // grain * grain
            )
            emitted[i] += n_tokens
            expected += [i] * n_tokens
    queues = np.array([0, 1, 3, 4])
    segments = Schedule(totals, weights, window, grain).place(
        queues, np.zeros(4, int), np.array(totals)[queues]
    )
    sorted_segments = sorted(zip(segments[1], segments[0], segments[2]))
    assert [
        queues[doc] for _, doc, length in sorted_segments for _ in range(length)
    ] == expected


def test_every_token_is_packed_once_into_gapless_windows(documents, vocabulary):
    rows = [
        (100 + i, generate_text(i, i % 90), "abc"[i % 7 % 3]) for i in range(150)
    ] + EDGE_CASE_ROWS
    segments = (
        pack_documents(documents(rows), vocabulary, 1, window=256)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter()
    actual = Counter()
    position = 0
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for segment in segments:
        assert (
            divmod(position, 256) == (segment.sequence_id, segment.offset)
            and 0 < segment.length <= 256 - segment.offset
        )
        actual.update(
            (segment.doc_id, segment.doc_tokens, *token)
            for token in enumerate(unpack_token_ids(segment.ids), segment.start)
        )
        position += segment.length
    assert actual == expected and position == expected.total()


def test_windows_match_target_proportions_under_any_partitioning(
    documents, vocabulary, without_broadcasts
):
    rows = [
        (i, generate_text(i, 50), ("books", None, "web", "news")[i % 4])
        for i in range(120)
    ]
    weights = {"books": 5, None: 2, "absent": 9}
    segments = collect_rows(
        pack_documents(documents(rows, 1), vocabulary, 1, 100, weights)
    )
    assert_rows(
        pack_documents(documents(rows[::-1], 5), vocabulary, 1, 100, weights), segments
    )
    windows = defaultdict(Counter)
    for _, _, length, _, sequence_id, _, source, _ in segments:
        windows[sequence_id][source if source in weights else "other"] += length
    last_books_window = max(
        window_id for window_id in windows if windows[window_id]["books"]
    )
    assert last_books_window > 30
    for window in map(windows.get, range(last_books_window - 1)):
        assert all(
            abs(window[name] - share) <= 3
            for name, share in (("books", 62.5), (None, 25), ("other", 12.5))
        )


def test_many_small_sources_are_scheduled_fairly(documents, vocabulary):
    rows = [(i, None, f"site{i % 600}" if i % 600 else None) for i in range(2400)]
    segments = collect_rows(
        pack_documents(documents(rows), vocabulary, 1, window=600),
        "sequence_id",
        "source",
    )
    assert Counter(segments) == {
        (sequence_id, source): 1
        for sequence_id in range(4)
        for _, _, source in rows[:600]
    }


def test_unweighted_sources_are_interleaved_proportionally_in_shared_queue(
    documents, vocabulary, without_broadcasts
):
    rows = [
        (
            i,
            generate_text(i, i % 9),
            ("books", None, "", "web", "web", "web", "news")[i % 7],
        )
        for i in range(700)
    ]
    segments = pack_documents(
        documents(rows), vocabulary, 1, 64, {"books": 1}
    ).collect()
    first_segments = sorted(
        (row for row in segments if row.start == 0),
        key=lambda row: (row.sequence_id, row.offset),
    )
    shared_queue = [
        (row.source, row.doc_tokens) for row in first_segments if row.source != "books"
    ]
    assert len(shared_queue) == 600 and sum(row.length for row in segments) == sum(
        row.doc_tokens for row in first_segments
    )
    totals = Counter(source for source, size in shared_queue for _ in range(size))
    emitted = Counter()
    max_progress = 0
    for source, size in shared_queue:
        max_progress = max(max_progress, emitted[source] / totals[source])
        emitted[source] += size
        assert emitted[source] / totals[source] >= max_progress


def test_token_ids_are_not_shuffled_for_large_inputs(
    spark, documents, vocabulary, without_broadcasts
):
    rows = [(i, str(i), "abc"[i % 3]) for i in range(9000)]
    tables_before = spark.catalog.listTables()
    segments_df = pack_documents(documents(rows, 2), vocabulary, 1, window=64)
    plan = executed_plan(segments_df)
    assert "Exchange" not in plan[: re.search(r"FileScan .*\bids#", plan).start()]
    actual = defaultdict(list)
    position = 0
    tokenizer = Tokenizer.from_file(vocabulary)
    for segment in sorted(
        segments_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        assert divmod(position, 64) == (segment.sequence_id, segment.offset)
        actual[segment.doc_id] += unpack_token_ids(segment.ids)
        position += segment.length
    assert actual == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text, _ in rows
    }
    assert spark.catalog.listTables() == tables_before


def test_only_the_last_window_is_padded(documents, vocabulary):
    for n_docs, last_window in ((11, [1, 1, 1, 7, 7, 7, 7, 7]), (12, [1, 1, 1, 1])):
        sequences = assemble_sequences(
            pack_documents(documents([None] * n_docs), vocabulary, 1, 8), 8, pad_id=7
        )
        assert [
            unpack_token_ids(row.ids)
            for row in sequences.orderBy("sequence_id").collect()
        ] == [[1] * 8, last_window]


def test_empty_input(documents, vocabulary):
    assert pack_documents(documents([]), vocabulary, 1).collect() == []
