"""Test column expressions against hand-computed results."""

import datetime
import math

import numpy as np
from pyspark.sql import functions as F

from starsift import schemas
from starsift.functions import dates, numbers, text
from tests.awkward import NBSP, THUMB


def evaluate_expression(frame, data_type, values, expression):
    df = frame(schemas.columns(at=schemas.INT, x=data_type), list(enumerate(values)))
    return [value for _, value in sorted(df.select("at", expression).collect())]


def test_tokens_are_runs_of_ascii_letters(frame):
    cases = {
        f"Can't log-in 24/7 café {THUMB}": ["can", "t", "log", "in", "caf"],
        "123": [],
        "I CANNOT, gimme; wannabe scannot": [
            "i",
            "can",
            "not",
            "gim",
            "me",
            "wannabe",
            "scannot",
        ],
        "LOG\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}N O\N{KELVIN SIGN}": [
            "logi",
            "n",
            "ok",
        ],
        None: None,
    }
    assert evaluate_expression(
        frame, schemas.STRING, cases, text.tokenize("x")
    ) == list(cases.values())
    assert evaluate_expression(
        frame, schemas.STRING, ["I gotta go now"], text.tokenize("x", 3)
    ) == [["got", "now"]]


def test_unigrams_and_bigrams_handles_short_arrays(frame):
    token_lists = [[], ["a"], ["a", "b", "a"]]
    data_type = schemas.THEME_RULES["keywords"].dataType
    assert evaluate_expression(
        frame, data_type, token_lists, text.unigrams_and_bigrams("x")
    ) == [[], ["a"], ["a", "b", "a", "a b", "b a"]]


def test_has_ethiopic_matches_only_ethiopic_unicode_block(frame):
    values = [
        "ጥሩ app",
        chr(0x1200),
        chr(0x137F),
        chr(0x11FF),
        chr(0x1380),
        f"café {THUMB}",
        "",
        None,
    ]
    assert (
        evaluate_expression(frame, schemas.STRING, values, text.has_ethiopic("x"))
        == [True] * 3 + [False] * 5
    )


def test_normalize_label_trims_unicode_whitespace(frame):
    values = [
        f"\t Very  Positive{NBSP}\r\n",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]
    expected = ["very  positive", "", "\N{ZERO WIDTH SPACE}a", None]
    assert (
        evaluate_expression(frame, schemas.STRING, values, text.normalize_label("x"))
        == expected
    )


def test_parses_only_valid_timestamps_in_strict_format(frame):
    valid = ["2026-01-31 23:59:59", "2024-02-29", "2025-03-30T02:30:00"]
    invalid = [
        "2025-02-29",
        "2025-3-1",
        "2025",
        "2025-03-01 24:00:00",
        "2025-03-01\n",
        "2025-03-01 10:00",
    ]
    invalid += ["junk", None]
    timestamps = [datetime.datetime.fromisoformat(value) for value in valid]
    nulls = [None] * len(invalid)
    assert (
        evaluate_expression(
            frame, schemas.STRING, valid + invalid, dates.parse_timestamp(F.col("x"))
        )
        == timestamps + nulls
    )
    expected_dates = [timestamp.date() for timestamp in timestamps]
    assert (
        evaluate_expression(
            frame, schemas.STRING, valid + invalid, dates.parse_date(F.col("x"))
        )
        == expected_dates + nulls
    )


def test_report_rounding_matches_numpy(frame):
    values = [1.015, 0.125, 0.135, -0.001, 2.5]
    actual = evaluate_expression(
        frame, schemas.DOUBLE, values, numbers.round_half_even(F.col("x"), 2)
    )
    assert actual == list(np.round(values, 2))
    assert math.copysign(1, actual[3]) == 1


def test_warehouse_rounding_is_half_away_from_zero(frame):
    ratio = numbers.rounded_ratio(F.col("x"), F.lit(200), 2)
    assert evaluate_expression(frame, schemas.LONG, [201, -201, 0], ratio) == [
        1.01,
        -1.01,
        0,
    ]
    assert evaluate_expression(
        frame, schemas.LONG, [1], numbers.rounded_ratio(F.col("x"), F.lit(0), 2)
    ) == [None]
    assert evaluate_expression(
        frame, schemas.DOUBLE, [0.12345 - 1e-16], numbers.round_half_away(F.col("x"), 4)
    ) == [0.1235]


def test_correlation_with_constant_is_null(frame):
    df = frame(
        schemas.columns(x=schemas.DOUBLE, y=schemas.DOUBLE),
        [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)],
    )
    assert tuple(
        df.agg(
            numbers.pearson("x", "y"), F.round(numbers.pearson("y", "-y"), 9)
        ).first()
    ) == (None, -1)
