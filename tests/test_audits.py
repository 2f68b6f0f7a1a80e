"""Test audit and evidence queries on small synthetic inputs with hand-computed results."""

import datetime

import pytest

from starsift import queries, schemas
from tests.support import assert_rows, collect_rows, write_rows

REGISTRY = [("Alder", "alder.app", None, 1), ("Birch", "birch.app", None, 2)]
RULES = [
    ("Alder", 1, "Login", ["login", "sign", "login", None]),
    ("Alder", 2, "Look", ["design", "Colour"]),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables to a temporary dataset and runs a query on it."""

    def run_query(name: str, *args, **tables):
        for table, rows in tables.items():
            write_rows(
                tmp_path / "data" / f"{table}.parquet", schemas.TABLES[table], rows
            )
        return queries.get_queries_by_name()[name](spark, str(tmp_path / "data"), *args)

    return run_query


def make_sequenced_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [
        {"ingest_seq": seq, **defaults, **dict(zip(columns.split(), row))}
        for seq, row in enumerate(rows)
    ]


def test_feed_audit(run):
    timestamp = datetime.datetime(2025, 1, 2)
    # The second and third payloads are deliberately malformed, with a forged end-of-payload marker.
    malformed = [
        f'{{"reviewId":"a"}},{{"{marker}":1}}] junk'
        for marker in ("_end", "_end_of_payload")
    ]
    entries = [
        (seq, "alder.app", "en", "et", None, text)
        for seq, text in enumerate(["{}", *malformed, "{} {}", None])
    ]
    entries += [
        entries[0],
        (5, "alder.app", "EN", "et", timestamp, "{}"),
        (6, None, "en", "et", None, "{}"),
    ]
    assert_rows(
        run("feed_audit", store_payloads=entries, bank_apps=REGISTRY),
        [
            ("alder.app", True, 7, 1, 4, 1, 1, timestamp),
            ("birch.app", True, 0, 0, 0, 0, 0, None),
            (None, False, 1, 0, 0, 0, 1, None),
        ],
    )


def test_translation_audit(run):
    raw_rows = make_sequenced_rows(
        "bank review",
        *[("Alder", text) for text in ("ሀ", "ሀ", "ለ", "ሐ", "ሀ ", "plain")],
        (None, None),
    )
    translations = [("ሀ", "ha"), ("ለ", ""), ("ሐ", None), ("plain", "never asked for")]
    result_df = run(
        "translation_audit", raw_reviews=raw_rows, translations=translations
    )
    assert_rows(result_df, [("Alder", 6, 5, 2, 2, 1), (None, 1, 0, 0, 0, 0)])


def test_bank_coverage(run):
    rows = [(str(i), "ok", "Alder", None) for i in range(398)]
    rows += [
        ("a", "ok", "Alder", "2025-01-02T03:04:05"),
        ("b", "ok", "Alder", "2025-02-30"),
    ]
    rows += [
        ("c", "", "Birch", None),
        ("c", "too late", "Birch", None),
        ("d", "ok", "alder", "2025-01-02"),
    ]
    review_date = datetime.date(2025, 1, 2)
    assert_rows(
        run(
            "bank_coverage",
            raw_reviews=make_sequenced_rows(
                "id review bank review_time", *rows, rating=5
            ),
            bank_apps=REGISTRY,
        ),
        [
            ("Alder", True, 400, True, 399, review_date, review_date),
            ("Birch", True, 0, False, 0, None, None),
            ("alder", False, 1, False, 0, review_date, review_date),
        ],
    )


def test_duplicate_id_count_compares_values_not_hashes(run):
    # The first two texts are a deliberate xxhash64 collision.
    rows = [
        ("a", "very good app ok", 5),
        ("a", "00017607i5f8MtKq", 5),
        ("b", None, 1),
        ("b", "", 1),
    ]
    rows += [(None, None, None)] * 3 + [("c", "once", 2)]
    assert_rows(
        run(
            "duplicate_id_count",
            raw_reviews=make_sequenced_rows("id review rating", *rows),
        ),
        [(4, 3, 2, 3)],
    )
    assert_rows(
        run(
            "duplicate_id_count", raw_reviews=make_sequenced_rows("id", ("a",), ("b",))
        ),
        [(0, 0, 0, 1)],
    )


def test_noun_keywords(run):
    pos_tags = {
        "fee": "NOUN",
        "id": "NOUN",
        "thing": "NOUN",
        "app": "PROPN",
        "bad": "ADJ",
    }
    word_forms = [
        (token, None, pos, token == "thing", token == "fee")
        for token, pos in pos_tags.items()
    ]
    word_forms += [("fees", "Fee", "NOUN", False, False)]
    raw_rows = make_sequenced_rows(
        "bank review",
        ("Alder", "FEES,fee2fee bad thing id unlisted"),
        ("Alder", "app"),
        (None, "app app"),
    )
    result_df = run("noun_keywords", raw_reviews=raw_rows, word_forms=word_forms)
    assert_rows(result_df, [("Alder", 1, "fee", 3), ("Alder", 2, "app", 1)])


def test_theme_rule_audit_and_overlap(run):
    texts = ("LOGIN login", "login, sign in", "nice design", "Colour", None)
    raw_rows = make_sequenced_rows(
        "bank review", *[("Alder", text) for text in texts], ("Birch", "login")
    )
    assert_rows(
        run("theme_rule_audit", raw_reviews=raw_rows, theme_rules=RULES),
        [
            ("Alder", 1, "login", "Login", 2, 0, 1),
            ("Alder", 1, "sign", "Login", 2, 0, 1),
            ("Alder", 2, "design", "Look", 1, 1, 0),
            ("Alder", 2, "Colour", "Look", 0, 0, 0),
        ],
    )
    assert_rows(run("theme_overlap"), [("Alder", 1, 2, "Login", "Look", 3, 1, 1)])


def test_theme_evidence(run):
    rows = [
        ("Fees", " Negative", -0.5),
        ("Fees", "negative", float("nan")),
        ("Fees", None, 0.25),
    ]
    rows += [("Other", "negative", None), (None, "negative", -1.0)]
    analyzed_rows = make_sequenced_rows(
        "identified_theme vader_label vader_score", *rows, bank="\tAlder"
    )
    assert_rows(
        run("theme_evidence", analyzed_reviews=analyzed_rows),
        [
            ("Alder", "Fees", "theme", None, 3, 75.0, -0.125),
            ("Alder", "Other", "theme", None, 1, 25.0, None),
            ("Alder", "Fees", "label", "negative", 2, 200 / 3, -0.5),
            ("Alder", "Other", "label", "negative", 1, 100 / 3, None),
        ],
    )


def test_theme_example_reviews(run):
    rows = [
        (text, "positive", score)
        for text, score in zip("aabcd", (0.5, 0.9, 0.7, 0.7, 0.6))
    ]
    rows += [
        ("", "positive", 1.0),
        ("e", "neutral", 0.0),
        ("f", "NEGATIVE", -0.1),
        ("g", "negative", -0.8),
    ]
    analyzed_rows = make_sequenced_rows(
        "review vader_label vader_score", *rows, bank="Alder", identified_theme="Fees"
    )
    result_df = run("theme_example_reviews", analyzed_reviews=analyzed_rows)
    assert_rows(
        collect_rows(result_df, "vader_label", "example_rank", "ingest_seq"),
        [
            ("positive", 1, 1),
            ("positive", 2, 2),
            ("positive", 3, 3),
            ("negative", 1, 8),
            ("negative", 2, 7),
        ],
    )


def test_validate_constraints_quarantines_whole_rows(spark, run, tmp_path):
    rows = [(1, "Alder", None, "😀" * 50, "sound"), (1, "alder", 6, None, "thrice")]
    rows += [(None, "Alder", 1, "x" * 51, "twice")]
    analyzed_rows = make_sequenced_rows("review_id bank rating source review", *rows)
    violations = [
        (1, "unknown_bank", 1),
        (1, "duplicate_id", 1),
        (1, "rating_range", 1),
    ]
    violations += [(2, "missing_id", None), (2, "source_too_long", None)]
    assert_rows(
        run(
            "validate_constraints",
            str(tmp_path),
            analyzed_reviews=analyzed_rows,
            bank_apps=REGISTRY,
        ),
        violations,
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    assert_rows(
        collect_rows(quarantine_df, "review", "reason"),
        [(rows[seq][-1], reason) for seq, reason, _ in violations],
    )


def test_validate_banks_quarantines_invalid_rows_and_writes_valid_rows(
    spark, run, tmp_path
):
    long_value = "x" * 256
    banks = [
        (1, "Alder", "alder.app"),
        (2, "Alder", long_value),
        (3, "Cedar", "cedar.app"),
    ]
    reviews = [
        {"review_id": review_id, "bank_id": bank_id}
        for review_id, bank_id in enumerate((1, 2, 2, None))
    ]
    registry = [
        *REGISTRY,
        (long_value, "long.app", None, 3),
        ("Birch", None, None, 4),
        (None, "no.name", None, 5),
    ]
    assert_rows(
        run(
            "validate_banks",
            str(tmp_path),
            bank_apps=registry,
            banks=banks,
            reviews=reviews,
        ),
        [
            ("Alder", "duplicate_name", True, 3),
            ("Alder", "app_id_too_long", True, 3),
            ("Alder", "app_id_differs", False, 3),
            ("Birch", "not_stored", False, 0),
            ("Cedar", "not_registered", False, 0),
            (long_value, "name_too_long", True, 0),
            (long_value, "not_stored", False, 0),
        ],
    )
    assert_rows(spark.read.parquet(str(tmp_path / "bank_apps.parquet")), REGISTRY)
    assert_rows(
        collect_rows(
            spark.read.parquet(str(tmp_path / "bank_quarantine.parquet")),
            "origin",
            "bank_name",
            "reasons",
        ),
        [
            ("banks", "Alder", ["duplicate_name"]),
            ("banks", "Alder", ["app_id_too_long", "duplicate_name"]),
            ("registry", long_value, ["name_too_long"]),
            ("registry", "Birch", ["missing_app_id", "duplicate_name"]),
            ("registry", None, ["missing_name"]),
        ],
    )
