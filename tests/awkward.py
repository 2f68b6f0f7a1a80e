"""A small synthetic dataset of edge cases for the tests, including intentionally malformed payloads.

Values are sampled from short lists, so ties, duplicate keys and nulls are common.
"""

import datetime
import json
import random
from pathlib import Path

from starsift import schemas
from tests.support import write_rows

NBSP = "\N{NO-BREAK SPACE}"
THUMB = "\N{THUMBS UP SIGN}"
HEART = "\N{HEAVY BLACK HEART}"
SCOWL = "\N{POUTING FACE}"

BANK_APPS = [
    ("Alder Bank", "app.alder", "Alder", 5),
    ("Crédit Birch, S/C", "app.birch", None, 2),
    ("Cedar & Sons' Bank", "app.cedar", "Cedar", 9),
    ("Cedar Trust", "app.cedar", "Trust", 7),
    ("Silent Bank", "app.silent", "Silent", 30),
    ("rating", "app.rating", "", 9),
]
BANKS = [
    (3, "Alder Bank", "app.old"),
    (8, "Closed Bank", "app.closed"),
    (11, "Cedar Trust", "app.cedar"),
    (12, "ALDER BANK", "app.loud"),
    (14, "Silent Bank", "app.silent"),
    (15, "rating", "app.rating"),
    (17, "St. `Elm` {Bank}", "app.elm"),
    (19, "Closed Bank", "app.closed.again"),
]
BANK_SPELLINGS = [
    *["Alder Bank"] * 8,
    *["Crédit Birch, S/C", "Cedar & Sons' Bank", "Cedar Trust"] * 3,
    *[
        " Alder Bank\t",
        f"Alder Bank{NBSP}",
        "ALDER BANK",
        "Alder_Bank",
        "Closed Bank",
        "007",
        "..",
        "a=b%20c\0",
    ],
    *["Long " * 70, "", " ", None],
]
THEME_RULES = [
    ("Alder Bank", 2, "Payments", ["transfer", "pay", "2.5%", "transfer", None]),
    ("Alder Bank", 1, "Access", ["sign", "log in", "OTP"]),
    ("Alder Bank", 5, "Looks", ["design", "screen", "é"]),
    ("Alder Bank", 7, "Unused", []),
    ("Alder Bank", 9, "Payments", ["app", "good", "(", "\\"]),
    ("Cedar Trust", -1, "Crashes", ["crash", "slow"]),
    ("Cedar Trust", 4, "Anything", [""]),
    ("Crédit Birch, S/C", 1, "T" * 101, ["bad"]),
    ("Crédit Birch, S/C", 2, "Other", ["good", "bad"]),
    ("Nowhere Bank", 1, "Access", ["sign"]),
]
LEXICON = [
    *[
        (token, value, None, False, None)
        for token, value in {"good": 1.9, "great": 3.1, "love": 3.2}.items()
    ],
    *[
        (token, value, None, False, None)
        for token, value in {"bad": -1.9, "slow": -1.0, "no": -1.2}.items()
    ],
    *[
        (token, value, None, False, None)
        for token, value in {":)": 2.0, ":d": 2.3, "<3": 1.9, "ok": 1.2}.items()
    ],
    ("dead end", -2.1, None, False, None),
    ("can't", -0.5, None, True, None),
    ("super", 2.9, 0.293, False, None),
    ("very", None, 0.293, False, None),
    ("barely", None, -0.293, True, None),
    ("not", None, None, True, None),
    ("never", None, None, True, None),
    ("but", 0.3, None, False, None),
    ("plain", None, None, False, None),
    (THUMB, None, None, False, "very GOOD sign!"),
    (HEART, 1.0, None, False, f"love {SCOWL} $1 \\"),
    (SCOWL, -2.0, None, False, ""),
    ("two", None, None, False, "no single character"),
]
WORD_FORMS = [
    ("the", None, None, True, True),
    ("not", None, "ADV", True, False),
    ("very", None, "ADV", False, True),
    ("app", None, "NOUN", False, False),
    ("apps", "app", "NOUN", False, True),
    ("crash", None, "NOUN", False, False),
    ("crashes", "crash", "NOUN", False, False),
    ("crashing", "crash", "VERB", False, False),
    ("cans", "can", "NOUN", False, False),
    ("screen", "screen", "NOUN", False, False),
    ("screens", "screen", "NOUN", False, False),
    ("transfers", "transfer", "NOUN", False, False),
    ("transfer", "payment", "NOUN", False, False),
    ("ups", "up", "NOUN", False, False),
    ("up", None, "ADP", True, True),
    ("ees", "e", "NOUN", False, False),
    ("otp", "OTP", "PROPN", False, False),
    ("can", None, "NOUN", True, False),
    ("me", "I", "NOUN", False, False),
    ("good", None, "ADJ", False, False),
    ("slow", None, "ADJ", False, False),
]
MODEL_WEIGHTS = [
    ("[bias]", 0.25),
    ("good", 1.5),
    ("bad", -1.75),
    ("not good", -3.0),
    ("slow", -0.25),
    ("24 7", 0.5),
]
ETHIOPIC_TEXTS = ["ጥሩ መተግበሪያ", "መጥፎ", "ሰላም good", "ጥሩ መተግበሪያ ", "ቀርፋፋ።", "ፈጣን"]
TRANSLATIONS = [
    ("ጥሩ መተግበሪያ", "very good app"),
    ("መጥፎ", None),
    ("ሰላም good", ""),
    ("ፈጣን", " "),
    ("good", "never used, as it is not Ethiopic"),
]
WORDS = [
    *"good GOOD Good! (good) great love bad BAD bad. slow no ok ok! OK :) :D <3 ... super plain two".split(),
    *"very VERY barely not NOT never isn't can't but BUT, 'but' ! ?? ? 123 24/7 2.5% dead end".split(),
    *"the app apps crash crashes crashing transfer transfers payment ups ees cans OTP screen screens".split(),
    *"design log in pay cannot gimme wannabe".split(),
    *[
        "café",
        "LOG\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}N",
        "O\N{KELVIN SIGN}",
        '"quoted",',
        "back\\slash\\",
    ],
    *[THUMB, HEART, f"bad{THUMB}{THUMB}", f"go{SCOWL}od"],
]
SEPARATORS = [
    *[" "] * 12,
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    NBSP,
    "\N{EM SPACE}",
    "-",
    "",
]
TIMES = [
    *[
        f"2025-{month:02d}-{day:02d} 10:00:00"
        for month in (1, 2, 4, 5, 8)
        for day in (3, 28)
    ],
    *[
        "2024-02-29",
        "2025-12-31T23:59:59",
        "2025-02-29",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-3-1",
    ],
    *[
        "2025-03-01\n",
        " 2025-03-01",
        "2025-03-01 10:00:00Z",
        "0000-01-01",
        "1500-01-01",
        "last week",
        "",
        None,
    ],
]
MALFORMED_PAYLOADS = [
    *[
        None,
        "",
        "null",
        "[]",
        '[{"score": 1}]',
        "5",
        '"text"',
        "<html>",
        '{"score": 3',
        "{'score': 3}",
    ],
    *[
        '{"score": 3} and more',
        '{"score": 3}{"score": 4}',
        '{"score": 3}, {"score": 4}',
        '{"score": 3}]',
    ],
]
LABELS = [
    *["positive", "negative"] * 5,
    *["neutral", "neutral", " Positive", f"NEGATIVE{NBSP}", "nan", "", "x" * 51, None],
]
THEMES = [
    *["Access", "Payments", "Other"] * 4,
    "other",
    "Écran",
    THUMB * 100,
    "T" * 101,
    "",
    None,
]
SOURCES = [*["Google Play"] * 12, THUMB * 50, "S" * 51, "", None]


def _text(rng: random.Random) -> str | None:
    sample = rng.random()
    if sample < 0.1:
        return rng.choice([None, "", " ", "N/A", "null", "good", "good", "123"])
    if sample < 0.2:
        return rng.choice(ETHIOPIC_TEXTS)
    text = "".join(
        rng.choice(WORDS) + rng.choice(SEPARATORS)
        for _ in range(900 if sample > 0.99 else rng.randint(1, 12))
    )
    return text.upper() if sample < 0.3 else text


def _score(rng: random.Random) -> float | None:
    if rng.random() < 0.25:
        return rng.choice(
            [
                0.0,
                0.0,
                0.05,
                -0.05,
                1.0,
                -1.0,
                1.5,
                float("nan"),
                float("inf"),
                float("-inf"),
                None,
            ]
        )
    return round(rng.triangular(-1, 1, 0.6), 4)


def _random_rating(rng: random.Random) -> int | None:
    return rng.choice([1, 1, 2, 3, 4, 4, 5, 5, 5, 5, 5, 5, 0, 6, None])


def _random_date(rng: random.Random) -> datetime.date | None:
    return rng.choice(
        [
            None,
            *[
                datetime.date(2025, month, day)
                for month in (1, 2, 4, 5, 8)
                for day in (1, 2, 28)
            ],
        ]
    )


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_PAYLOADS)
    fields = {
        "reviewId": rng.choice([f"r{rng.randrange(150)}"] * 12 + ["", None, 7]),
        "content": rng.choice(
            [_text(rng)] * 12 + [5, True, ["good"], {"content": "nested"}]
        ),
        "score": rng.choice(
            [_random_rating(rng)] * 20 + ["5", 4.0, 4.5, True, -3, 2**31, 10**30]
        ),
        "at": rng.choice([*TIMES, 20250301]),
        "extra": {"score": 1},
    }
    payload = {name: value for name, value in fields.items() if rng.random() > 0.04}
    return (
        rng.choice(["", " \n"])
        + json.dumps(payload, ensure_ascii=rng.random() < 0.5)
        + rng.choice(["", "\n"])
    )


def tables(seed: int = 1, size: int = 400) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    seq_numbers = rng.sample(range(-20, 5 * size), size - 1) + [2**62]
    app_ids = ["app.alder"] * 4 + [
        "app.birch",
        "app.cedar",
        "app.rating",
        "APP.ALDER",
        "app.unlisted",
        None,
    ]
    fetch_times = [datetime.datetime(2025, 9, day, 1) for day in (1, 2, 3)] + [None]
    payloads = [
        (
            seq,
            rng.choice(app_ids),
            rng.choice(["en"] * 9 + ["EN", None]),
            rng.choice(["et"] * 9 + ["ke", None]),
            rng.choice(fetch_times),
            _random_payload(rng),
        )
        for seq in seq_numbers
    ]
    ids = [f"r{i}" for i in range(size)] + ["R1", "r1 ", "", None] * 4
    raw_reviews = [
        (
            seq,
            rng.choice(ids),
            _text(rng),
            _random_rating(rng),
            *map(rng.choice, (TIMES, BANK_SPELLINGS, SOURCES)),
        )
        for seq in seq_numbers
    ]
    analyzed_reviews = [
        (
            *(
                seq,
                rng.choice([rng.randrange(size)] * 20 + [None]),
                _text(rng),
                _random_rating(rng),
                _random_date(rng),
            ),
            *(
                rng.choice(BANK_SPELLINGS),
                rng.choice(SOURCES),
                _score(rng),
                rng.choice(LABELS),
            ),
            *(rng.choice(LABELS), _score(rng), rng.choice(THEMES)),
        )
        for seq in seq_numbers
    ]
    reviews = [
        (
            *(
                review_id,
                rng.choice([3, 3, 3, 8, 11, 12, 15, 17, 19, 20, None]),
                _text(rng),
            ),
            *(
                rng.choice([1, 2, 4, 5, 5, None]),
                _random_date(rng),
                rng.choice(LABELS),
                _score(rng),
            ),
            *(rng.choice(THEMES), rng.choice(SOURCES)),
        )
        for review_id in seq_numbers[: size // 2]
    ]
    return {
        "store_payloads": payloads + rng.choices(payloads, k=size // 5),
        "raw_reviews": raw_reviews,
        "analyzed_reviews": analyzed_reviews,
        "reviews": reviews,
        "banks": BANKS,
        "bank_apps": BANK_APPS,
        "translations": TRANSLATIONS,
        "theme_rules": THEME_RULES,
        "sentiment_lexicon": LEXICON,
        "word_forms": WORD_FORMS,
        "model_weights": MODEL_WEIGHTS,
    }


def write_data_dir(data_dir: Path, **rows_by_table: list) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_rows(data_dir / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(data_dir)
