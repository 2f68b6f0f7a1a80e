"""Tests for lexicon sentiment scores against hand-computed values."""

import math

import pytest

from starsift import schemas
from starsift.operators import lexicon
from tests.awkward import THUMB
from tests.support import assert_rows, collect_rows

VALENCES = {
    "good": 2.0,
    "slow": -1.0,
    "bad": -2.0,
    "no": -1.0,
    "doubt": -1.0,
    "kind": 2.0,
    "dead": -3.0,
    ":)": 1.0,
}
ENTRIES = [
    *[{"token": token, "valence": valence} for token, valence in VALENCES.items()],
    {"token": "dead end", "valence": -2.5},
    {"token": "dead end street", "valence": -0.5},
    {"token": "top of the class", "valence": 3.0},
    *[{"token": token, "boost": 0.293} for token in ("very", "so")],
    {"token": "kind of", "boost": -0.293},
    *[{"token": token, "negates": True} for token in ("not", "never", "without")],
    {"token": THUMB, "emoji_text": "good sign"},
]

# Expected unnormalized score per text: the sum of token valences and punctuation emphasis.
BASIC_SUMS = {
    "good": 2,
    "not good": -1.48,
    "isn't good": -1.48,
    "very good": 2.293,
    "very much too slow": -1 - 0.293 * 0.9,
    "not very good": 2.293 * -0.74,
    "not one two three good": 2,
    "GOOD app": 2.733,
    "GOOD APP": 2,
    "GOOD 123": 2.733,
    "VERY good": 3.026,
    "good!!": 2.584,
    "good!!!!!!": 2 + 4 * 0.292,
    "bad?": -2,
    "bad???": -2.54,
    "bad????": -2.96,
    "good but slow": -0.5,
    "good BUT, slow but good": 1 - 1.5 + 3,
    "good bad!!!": 0,
    f"app{THUMB}": 2,
    "(good) :)": 3,
    "bank": 0,
    "": 0,
    None: 0,
}
PHRASE_SUMS = {
    "no": -1,
    "no good": -1.48,
    "no real good": -1 - 1.48,
    "no slow or bad": 0.74 + 1.48,
    "least good": -1.48,
    "the least good": -1.48,
    "at least good": 2,
    "very least good": 2 + 0.293 * 0.95,
    "kind people": 2,
    "kind of good": 2 - 0.293,
    "Kind\t of slow": -1 + 0.293,
    "never so good": 2.293 * 1.25,
    "never been this good": 2.5,
    "never good": -1.48,
    "without doubt good": 0.74 + 2,
    "without being good": -1.48,
    "a (Dead End).": -2.5,
    "not a dead end": 1.85,
    "dead end street": -0.5,
    "dead ending": -3,
    "dead. end": -3,
    "it is TOP OF THE CLASS": 3.733,
    "top of the class but slow": 1.5 - 1.5,
}


@pytest.fixture
def entries(frame):
    return frame(
        schemas.SENTIMENT_LEXICON, [{"negates": False, **entry} for entry in ENTRIES]
    )


def verdict(raw_score: float) -> tuple[float, str]:
    score = round(raw_score / math.sqrt(raw_score * raw_score + 15), 4)
    return score, (
        "positive" if score >= 0.05 else "negative" if score <= -0.05 else "neutral"
    )


@pytest.mark.parametrize(
    "sums, phrase_rules", [(BASIC_SUMS, False), (BASIC_SUMS, True), (PHRASE_SUMS, True)]
)
def test_scores(texts, entries, sums, phrase_rules):
    actual = sorted(
        collect_rows(lexicon.lexicon_verdicts(texts(sums), entries, phrase_rules))
    )
    assert {text: row[1:] for text, row in zip(sums, actual, strict=True)} == {
        text: verdict(raw_score) for text, raw_score in sums.items()
    }


def test_phrases_are_ignored_without_phrase_rules(texts, entries):
    assert_rows(
        lexicon.word_scores(texts(["no dead end"]), entries),
        [(0, 1, "no", -1.0), (0, 2, "dead", -3.0)],
    )


def test_sentiment_label_thresholds(frame):
    scores = frame(
        schemas.columns(x=schemas.DOUBLE),
        [(0.05,), (0.0499,), (-0.0499,), (-0.05,), (None,)],
    )
    labels = [
        label
        for (label,) in collect_rows(scores.select(lexicon.sentiment_label(scores.x)))
    ]
    assert labels == ["positive", "neutral", "neutral", "negative", None]


def test_large_emoji_lexicon_does_not_match_unlisted_code_points(frame, texts):
    emoji_entries = [
        {"token": chr(0x1F000 + 2 * i), "emoji_text": "good"} for i in range(3_000)
    ]
    lexicon_df = frame(
        schemas.SENTIMENT_LEXICON,
        [*emoji_entries, {"token": "]", "emoji_text": "good"}, ENTRIES[0]],
    )
    actual = lexicon.word_scores(
        texts([f"a{chr(0x1F001)}b{chr(0x1F002)}c]"]), lexicon_df
    )
    assert_rows(actual, [(0, 2, "good", 2.0), (0, 4, "good", 2.0)])


def test_long_review_is_scored_without_truncation(texts, entries):
    review = f"good bad {THUMB} bad filler " * 60_000 + "-" * 200_000 + " slow"
    assert collect_rows(lexicon.lexicon_verdicts(texts([review]), entries)) == [
        (0, *verdict(-1))
    ]
