"""Test that text-rewriting operators pass all other columns through, so they can be chained."""

from functools import partial

import pytest

from starsift.llm.pii import sanitise_documents
from starsift.llm.repeats import without_repeats
from tests.support import assert_rows, collect_rows

# The email address is synthetic. The two preceding words occur nowhere else, so they are quasi-identifiers.
TEXT = "é to kim@mail.example"
UNCHANGED_ROWS = [(1, None, "a"), (2, "", None), (None, "plain words", "b")]


@pytest.mark.parametrize(
    "rewrite, rewritten",
    [
        (sanitise_documents, "[REMOVED] [REMOVED] [EMAIL]"),
        (partial(without_repeats, min_length=8), ""),
    ],
    ids=["personal data", "repeats"],
)
def test_only_text_and_length_columns_change(documents, rewrite, rewritten):
    docs = documents(
        [*UNCHANGED_ROWS, (3, TEXT, "a"), (3, TEXT, "a"), (3, f"1 {TEXT}", "b")]
    )
    expected_df = documents(
        [
            *UNCHANGED_ROWS,
            (3, rewritten, "a"),
            (3, rewritten, "a"),
            (3, f"1 {rewritten}", "b"),
        ]
    )
    result_df = rewrite(docs)
    assert result_df.dtypes == docs.dtypes
    assert_rows(result_df, collect_rows(expected_df))
