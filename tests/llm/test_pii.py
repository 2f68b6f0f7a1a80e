"""Sanitisation against plain Python. All personal data here is made up for the test."""

import math
import random
import re
from collections import Counter

from starsift.llm import pii
from starsift.llm.pii import Policy, find_risky_terms, sanitise
from starsift.plans.sizing import BROADCAST_SETTING
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, executed_plan, collect_rows


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entity_spans_match_reference_detectors(documents):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "10.0.",
        "0255",
        "256",
        "4111 1111 ",
        "0000-0000",
        "+1 (555) ",
        *"7 😀-",
    ]
    rows = [
        (100 + i, "".join(rng.choices(parts, k=i % 22)), None) for i in range(900)
    ] + EDGE_CASE_ROWS
    actual = sanitise(documents(rows), Policy(max_disclosure=2)).collect()
    spans = [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in actual
    ]
    assert_rows(spans, [(doc_id, reference_spans(text)) for doc_id, text, _ in rows])
    assert {kind for _, doc_spans in spans for kind, _, _ in doc_spans} == set(
        REFERENCE_DETECTORS
    )
    rows_without_pii = [
        (doc_id, text) for doc_id, text, _ in rows if not reference_spans(text)
    ]
    assert_rows(
        [(row.doc_id, row.text) for row in actual if not row.spans], rows_without_pii
    )


def test_quasi_identifiers_are_generalised_or_removed(documents, without_broadcasts):
    texts = [
        "the Qorvath of Lindenau at q@x.example",
        "q@x.example and the QORVATH at Lindenau",
        f"of lindenau at q@x.example qorvath {'and ' * 30}Qorvath",
        *["one Sentence with 10.0.0.1 copied"] * 5,
        *[f"at the {generate_text(seed, 8)} of and lindwurm" for seed in range(40)],
    ]
    docs = documents(texts)
    expected = [
        ("email:q@x.example", "qorvath", 1.0, None),
        ("email:q@x.example", "lindenau", 1.0, "lind*"),
    ]
    assert_rows(find_risky_terms(docs), expected)
    result_df = sanitise(docs)
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        "the [REMOVED] of Lind* at [EMAIL]",
        "[EMAIL] and the [REMOVED] at Lind*",
        f"of lind* at [EMAIL] [REMOVED] {'and ' * 30}[REMOVED]",
        *["one Sentence with [IP] copied"] * 5,
        *texts[8:],
    ]
    assert not re.search("Python|Arrow|Pandas", executed_plan(result_df))


def test_disclosure_uses_corpus_wide_counts(documents):
    texts = ["one zed a@b.example", "two zed a@b.example", "zed", *["other"] * 97]
    actual = collect_rows(
        find_risky_terms(documents(texts), Policy(max_disclosure=0.5)),
        "term",
        "disclosure",
    )
    assert_rows(actual, [("zed", math.log((2 / 3) / 0.02) / -math.log(0.02))])


def test_redacts_name_in_greeting_correlated_with_distant_email(documents):
    signature = f"{'and ' * 30}q@x.example"
    letters = [
        f"Dear Qorvath, {generate_text(seed, 40)} {signature}" for seed in range(3)
    ]
    unrelated_texts = [f"Dear {generate_text(seed % 3, 40)}" for seed in range(30)]
    actual = collect_rows(
        sanitise(documents(letters + unrelated_texts)).orderBy("doc_id"), "text"
    )
    masked = [
        text.replace("Qorvath", "[REMOVED]").replace("q@x.example", "[EMAIL]")
        for text in letters
    ]
    assert [text for (text,) in actual] == masked + unrelated_texts


def test_adjacent_numbers_do_not_hide_card_context(documents):
    texts = [
        f"{verb} Qorvath 12, 4111 1111 1111 1111, 34" for verb in ("ask", "see")
    ] + ["ask see 12, 34"] * 20
    assert_rows(
        find_risky_terms(documents(texts)),
        [("card:4111 1111 1111 1111", "qorvath", 1.0, None)],
    )


def test_long_duplicated_passage_yields_no_risky_terms(documents):
    passage = f"{'and ' * 30}Qorvath {'and ' * 30}q@x.example {'and ' * 30}"
    texts = [f"a{i} {passage} z{i}" for i in range(5)] + ["and"] * 40
    assert find_risky_terms(documents(texts)).collect() == []


def test_disclosure_scores_match_document_level_reference(documents):
    rng, rows = random.Random(0), []
    for i in range(300):
        owners = rng.sample(range(8), rng.choice((0, 0, 0, 1, 2)))
        words = {f"n{owner}x{rng.randrange(2)}" for owner in owners} | {
            f"n{rng.randrange(4)}y0",
            f"u{i:03}",
        }
        words |= {f"n{rng.randrange(8)}x0"} if i % 5 == 0 else set()
        rows.append(
            (
                {f"{mailbox}{owner}@h.example" for owner in owners for mailbox in "pq"},
                words,
            )
        )
    texts = [
        f" {'. ' * 50}{'-' * (i % 70)} ".join(sorted(emails | words))
        for i, (emails, words) in enumerate(rows)
    ]

    def score_disclosure(entity, prefix):
        hits = [
            entity in emails
            for emails, words in rows
            for word in words
            if word.startswith(prefix)
        ]
        prior = sum(entity in emails for emails, _ in rows) / len(rows)
        return math.log(sum(hits) / len(hits) / prior) / -math.log(prior)

    pair_counts = Counter(
        (entity, word) for emails, words in rows for entity in emails for word in words
    )
    expected = [
        (
            f"email:{entity}",
            word,
            score_disclosure(entity, word),
            None if score_disclosure(entity, word[:2]) >= 0.6 else generalised,
        )
        for (entity, word), count in pair_counts.items()
        for generalised in [f"{word[:2]}*"]
        if count > 1 and score_disclosure(entity, word) >= 0.6
    ]
    assert {generalised is None for *_, generalised in expected} == {True, False}
    assert_rows(
        find_risky_terms(documents(texts), Policy(max_disclosure=0.6)), expected
    )


def test_single_occurrence_email_uses_smoothed_estimate(documents):
    texts = [
        "ask Qorvath q@x.example",
        *["one Sentence with 10.0.0.1 copied"] * 5,
        *["ask"] * 1994,
    ]
    prior = 1 / len(texts)
    expected = [
        (
            "email:q@x.example",
            "qorvath",
            math.log((1 + prior) / 2 / prior) / -math.log(prior),
            None,
        )
    ]
    assert_rows(find_risky_terms(documents(texts)), expected)


def test_two_mentions_in_one_document_count_as_separate_contexts(documents):
    texts = ["q@x.example ask Qorvath q@x.example"] * 2 + ["ask"] * 20
    assert_rows(
        find_risky_terms(documents(texts)),
        [("email:q@x.example", "qorvath", 1.0, None)],
    )


def test_scales_to_long_character_runs_and_many_matches(documents):
    texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "+1" + " " * 200_000,
        "a@b" + ".c" * 50_000,
        "a@b.example " * 3000,
    ]
    actual = collect_rows(sanitise(documents(texts)).orderBy("doc_id"), "text")
    assert actual == [(text,) for text in (*texts[:3], "[EMAIL]", "[EMAIL] " * 3000)]


def test_redacts_all_directory_names_without_matching_inside_emails(documents):
    def build_directory(verb, entry_template):
        return "".join(
            f"{verb} {entry_template.format(at=i)} {'. ' * 8}\n"
            for i in range(100, 400)
        )

    texts = [
        *(
            build_directory(verb, "{at}xyz {at}xyz@h.example")
            for verb in ("ask", "see")
        ),
        *["ask see"] * 20,
    ]
    actual = collect_rows(
        sanitise(documents(texts), Policy(context=12)).orderBy("doc_id"),
        "text",
        "spans",
    )
    masked = [build_directory(verb, "[REMOVED] [EMAIL]") for verb in ("ask", "see")]
    assert [text for text, _ in actual] == masked + texts[2:]
    assert [span[3] for span in actual[0][1]] == ["removed", "email"] * 300


def shuffle_row_counts(node):
    """Return the number of rows written by each shuffle in an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return shuffle_row_counts(node.plan())
    counts = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else []
    )
    return counts + [
        count
        for i in range(node.children().size())
        for count in shuffle_row_counts(node.children().apply(i))
    ]


def test_common_words_are_not_shuffled_when_vocabulary_exceeds_broadcast_limit(
    documents, settings, monkeypatch
):
    settings(
        {BROADCAST_SETTING: "100000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    common_words = " ".join(f"word{i:04}" for i in range(500))
    letters = [
        f"{verb} Qorvath{i} q{i}@x.example {common_words}"
        for i in range(20)
        for verb in ("ask", "see")
    ]
    glossary = " ".join(f"word{i:04}" for i in range(5000))
    shuffle_counts, original_stored = [], pii.stored

    def record_shuffle_counts(df, label):
        df.collect()
        shuffle_counts.extend(
            shuffle_row_counts(df._jdf.queryExecution().executedPlan())
        )
        return original_stored(df, label)

    monkeypatch.setattr(pii, "stored", record_shuffle_counts)
    actual = collect_rows(
        find_risky_terms(documents([*letters, glossary])), "entity", "term"
    )
    assert_rows(actual, [(f"email:q{i}@x.example", f"qorvath{i}") for i in range(20)])
    assert 5000 <= max(shuffle_counts) < 7000


def test_flags_frequent_term_correlated_with_equally_frequent_email(documents):
    texts = [f"Qorvath {'-' * i} q@x.example" for i in range(40)] + ["ask"] * 60
    assert_rows(
        find_risky_terms(documents(texts)),
        [("email:q@x.example", "qorvath", 1.0, None)],
    )


def test_empty_input(documents):
    assert sanitise(documents([])).collect() == []
