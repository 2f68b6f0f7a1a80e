"""Test indexed secret scanning against a full scan. All credentials are synthetic."""

import random
import re

import pyarrow as pa
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from starsift.llm.secrets import BASE_RULES, RULES, redact_secrets, scan_secrets
from starsift.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query, trigrams_of
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows, collect_rows

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "ab", "Abé", "bab", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?<!b)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds("(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}"])),
        st.builds("(?i:{})".format, inner),
    ),
    max_leaves=7,
)


def candidates(pattern, texts):
    query = trigram_query(pattern)
    return set(
        TrigramIndex(pa.array(texts), trigrams_of(query)).candidates(query).tolist()
    )


@hypothesis_settings(deadline=None, max_examples=200)
@given(PATTERNS)
def test_index_has_no_false_negatives(pattern):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "ab", "Abé", "bab", "B", " "], k=i % 6))
        for i in range(300)
    ]
    assert candidates(pattern, texts) >= {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }


def test_index_prunes_texts_without_required_trigrams():
    assert candidates(
        BASE_RULES[0].pattern,
        ["plain", "my API_KEY", "tok", "en", "ken oke tok", "apikey"],
    ) == {1, 4, 5}
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_base_rule_spans_match_full_scan(documents):
    def full_scan(text):
        assign_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        matches = [
            ("assign", *match.span())
            for match in re.finditer(assign_regex, text)
            if len(match[2]) >= 6
        ]
        matches += [
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ]
        matches += [
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ]
        return sorted(matches, key=lambda span: span[1])

    rng = random.Random(0)
    parts = [
        "Token=",
        "api_KEY",
        "ſecret:",
        '": "',
        " = ",
        "AKIA",
        "0123456789AB",
        "0123456789ab",
        "xyz",
        "😀",
        "\n",
    ]
    rows = [
        (100 + i, "".join(rng.choices(parts, k=i % 25)), None) for i in range(400)
    ] + EDGE_CASE_ROWS
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in scan_secrets(documents(rows), BASE_RULES).collect()
    ]
    assert_rows(actual, [(doc_id, full_scan(text or "")) for doc_id, text, _ in rows])


def test_detects_known_credential_formats(documents):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "stripe_key": "sk_live_" + "x" * 16,
        "google_key": "AIza" + "x" * 35,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "bearer": "Authorization: Bearer " + "x" * 16,
        "url_password": "://nobody:nothing@",
    }
    result_df = scan_secrets(
        documents([f"see {sample} here" for sample in samples.values()])
    ).orderBy("doc_id")
    assert [list(map(tuple, row.spans)) for row in result_df.collect()] == [
        [(kind, 4, 4 + len(sample))] for kind, sample in samples.items()
    ]


def test_redaction_changes_only_secrets(documents):
    raw_text = f'😀 token = "{"ab" * 20}" and {"0" * 24}'
    redacted_text = '😀 [REDACTED]" and [REDACTED]'
    assert_rows(
        redact_secrets(documents([*EDGE_CASE_ROWS, (9, raw_text, "a")])),
        collect_rows(documents([*EDGE_CASE_ROWS, (9, redacted_text, "a")])),
    )
    assert (
        redact_secrets(documents([])).collect()
        == scan_secrets(documents([])).collect()
        == []
    )


def test_redacts_all_secrets_in_large_document(documents):
    # Synthetic keys with separators of varying length.
    separators = [
        f"\n{'😀é' * (i % 700 if i % 50 == 0 else i % 3)} " for i in range(50_000)
    ]
    raw_text = "".join(f"{separator}{i:032x}" for i, separator in enumerate(separators))
    assert redact_secrets(documents([raw_text])).first().text.split("[REDACTED]") == [
        *separators,
        "",
    ]
