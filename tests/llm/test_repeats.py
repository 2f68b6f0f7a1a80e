"""Test suffix-array deduplication against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm.repeats import remove_repeats, repeat_groups
from starsift.llm.suffix_array import maximal_repeats
from tests.llm.corpora import EDGE_CASE_ROWS, edited, generate_text
from tests.support import assert_rows, collect_rows


def repeated_byte_masks(texts, length):
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        yield mask


def check_removal(docs, rows, length, **size_options):
    texts = [(row[1] or "").encode() for row in rows]
    expected = []
    for row, text, mask in zip(rows, texts, repeated_byte_masks(texts, length)):
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        expected.append(
            (
                row[0],
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, mask) if not removed),
            )
        )
    actual = remove_repeats(docs, length, **size_options).collect()
    assert_rows(
        [
            (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
            for row in actual
        ],
        expected,
    )


def test_removal_matches_brute_force(documents):
    passage = generate_text(50, 70)
    ascii_text = generate_text(51, 90).replace("é", "e")
    texts = [
        f"{generate_text(seed, seed % 40)} {passage} {generate_text(-seed, seed % 23)}"
        for seed in range(100, 160)
    ]
    texts += [edited(generate_text(52, 300), seed, seed % 6) for seed in range(20)]
    texts += [
        f"<{ascii_text[:200]}>",
        f"({ascii_text[:200]})",
        f"<{ascii_text[250:449]}>",
        f"({ascii_text[250:449]})",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "c" * 100_000,
        "né " * 400,
        generate_text(53, 50) * 2,
        generate_text(54, 25),
        generate_text(54, 25),
    ]
    rows = [(100 + i, text, "web") for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    check_removal(documents(rows), rows, 200, shard_bytes=100_000)
    check_removal(documents(rows), rows, 200, bucket_stretches=3)


@pytest.mark.parametrize("length", [3, 14, 33])
def test_split_buckets_find_all_repeats_in_dense_text(
    documents, without_broadcasts, length
):
    rng = random.Random(length)
    alphabet = {3: "abcdefghijklmnopqrsé", 14: "ab", 33: "aaaaaaaab"}[length]
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randint(0, 150))), None)
        for i in range(60)
    ]
    check_removal(documents(rows), rows, length, shard_bytes=4000, bucket_stretches=4)


def check_groups(docs, texts, length):
    """Assert that repeat groups are complete, maximal and unique.

    Every repeated window must also be covered by a group with the same occurrence count.
    """
    groups = defaultdict(list)
    contents = [text.encode() for text in texts]
    for repeat_id, size, doc_id, start in collect_rows(repeat_groups(docs, length)):
        groups[repeat_id, contents[doc_id][start : start + size]].append(
            (doc_id, start)
        )
    assert (
        len({repeat_id for repeat_id, _ in groups})
        == len({repeat for _, repeat in groups})
        == len(groups)
    )
    positions = [
        (doc_id, i)
        for doc_id, content in enumerate(contents)
        for i in range(len(content) - length + 1)
    ]
    window_counts = Counter(contents[doc_id][i : i + length] for doc_id, i in positions)
    covered_windows = set()
    for (_, repeat), occurrences in groups.items():
        assert sorted(occurrences) == [
            (doc_id, i)
            for doc_id, i in positions
            if contents[doc_id].startswith(repeat, i)
        ]
        for offset in (-1, len(repeat)):
            adjacent_bytes = {
                contents[doc_id][i + offset : i + offset + 1]
                for doc_id, i in occurrences
            }
            assert len(adjacent_bytes) > 1 or adjacent_bytes == {b""}
        windows = (repeat[i : i + length] for i in range(len(repeat) - length + 1))
        covered_windows |= {
            window for window in windows if window_counts[window] == len(occurrences)
        }
    assert covered_windows == {
        window for window, count in window_counts.items() if count > 1
    }


def test_groups_list_all_occurrences_and_cover_all_repeats(
    documents, without_broadcasts
):
    passage = generate_text(1, 30)
    texts = [
        f"{generate_text(seed, 9)} {passage[seed : 60 + 9 * seed]} {generate_text(-seed, 5)}"
        for seed in range(2, 12)
    ]
    texts += [
        "xy" * 40,
        *(edited(generate_text(20, 80), seed, 2) for seed in range(5)),
        generate_text(21, 20),
        generate_text(21, 20),
    ]
    check_groups(documents(texts), texts, 30)


def test_long_repeat_is_not_split_by_more_frequent_substring(documents):
    prefix, passage, suffix = (
        random.Random(seed).randbytes(1500).hex() for seed in range(3)
    )
    long_repeat = prefix + passage + suffix
    groups_df = repeat_groups(
        documents([f"é{long_repeat}<", f"{long_repeat}>", f"({passage})", None])
    )
    expected = [
        (9000, 0, 2),
        (9000, 1, 0),
        (3000, 0, 3002),
        (3000, 1, 3000),
        (3000, 2, 1),
    ]
    assert_rows(collect_rows(groups_df, "length", "doc_id", "start"), expected)


def test_empty_input_has_no_groups(documents):
    assert repeat_groups(documents([])).collect() == []


@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)), max_size=7
    ),
    st.integers(1, 6),
)
def test_maximal_repeats_match_brute_force(contexts, length):
    strings = [f"{left}|{right}".encode() for left, right in contexts]
    positions = defaultdict(list)
    for i, (string, (left, _)) in enumerate(zip(strings, contexts)):
        for start in range(len(left) + 1):
            for end in range(max(len(left) + 1, start + length), len(string) + 1):
                positions[string[start:end]].append((i, start))

    def can_extend(repeat):
        extensions = [
            extended
            for letter in (b"a", b"b")
            for extended in (letter + repeat, repeat + letter)
        ]
        return any(
            len(positions.get(extended, ())) == len(positions[repeat])
            for extended in extensions
        )

    expected = [
        (len(repeat), hits)
        for repeat, hits in positions.items()
        if len(hits) > 1 and not can_extend(repeat)
    ]
    repeats = maximal_repeats(strings, [len(left) for left, _ in contexts], length)
    assert sorted((size, sorted(hits)) for size, hits in repeats) == sorted(expected)


def test_split_multibyte_character_becomes_replacement_character(documents):
    assert_rows(
        collect_rows(remove_repeats(documents(["abcdé1", "abcdè2"]), 4), "text"),
        [("\ufffd1",), ("\ufffd2",)],
    )


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_empty_null_and_short_input(documents, texts):
    assert_rows(
        collect_rows(remove_repeats(documents(texts)), "text"),
        [(text or "",) for text in texts],
    )
