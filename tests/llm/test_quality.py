"""Tests for quality metrics against a pure-Python reference, and for each rule on a text that violates it."""

import random
import re
from collections import Counter

from starsift.llm.quality import Rule, evaluate_quality, keep_good
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, split_words
from tests.support import assert_rows, executed_plan, collect_rows


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(documents):
    rng = random.Random(0)
    parts = [
        "a ",
        "b ",
        "A ",
        "😀",
        "\n",
        "\r\n",
        " ",
        "#",
        "<>",
        "\x0b",
        "\u00a0",
        "\x1c",
    ]
    rows = [(100 + i, "".join(rng.choices(parts, k=i % 60)), None) for i in range(300)]
    rows += [*EDGE_CASE_ROWS, (9, "a " * 50_000, None)]
    result_df = evaluate_quality(documents(rows))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows(
        collect_rows(result_df, *columns),
        [(doc_id, *counts(text)) for doc_id, text, _ in rows],
    )


def test_each_rule_flags_only_its_own_violation(documents):
    # Deliberately corrupted versions of one synthetic text.
    words = generate_text(0, 120).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    failing_texts = {
        "n_words": words[:49],
        "repeat_word_ratio": words[:40] * 2,
        "mean_word_length": [word * 4 if len(word) > 3 else word for word in words],
        "symbol_ratio": [*words, "#" * 13],
        "letterless_word_ratio": [*words, *map(str, range(1000, 1040))],
        "capital_ratio": [word.upper() if len(word) > 3 else word for word in words],
        "stop_word_ratio": [word for word in words if len(word) > 4],
        "dup_line_ratio": [
            *words,
            "\nuno\ndos\ntres\nuno\ntres\ndos\ndos\nuno\nuno\ntres\ntres\nuno",
        ],
        "bullet_line_ratio": [f"\n- {line}" for line in lines],
        "ellipsis_line_ratio": [f"{line}...\n" for line in lines],
    }
    result_df = evaluate_quality(
        documents(
            [" ".join(text) for text in (*failing_texts.values(), words, words[:50])]
        )
    )
    expected = [([rule_name], False) for rule_name in failing_texts] + [([], True)] * 2
    assert collect_rows(result_df.orderBy("doc_id"), "failed_rules", "kept") == expected


def test_filtering_preserves_rows_without_shuffle_or_python_udfs(documents, frame):
    docs = documents(EDGE_CASE_ROWS)
    assert_rows(
        keep_good(docs),
        [row for row in collect_rows(docs) if len(split_words(row[1])) >= 50],
    )
    assert keep_good(docs, [Rule("n_words", most=0)]).count() == 4
    empty_df = frame(docs.schema, [])
    assert evaluate_quality(empty_df).collect() == keep_good(empty_df).collect() == []
    assert not re.search(
        "Exchange|Python|Arrow", executed_plan(evaluate_quality(empty_df))
    )
