"""End-to-end tests for the CLI commands. The chat turns, email address and credential are synthetic."""

import itertools
import json

import pytest
from pyspark.sql.types import StructType

from starsift.llm import queries
from starsift.llm.cli import main
from starsift.llm.tokens import tokenizer_path
from tests.llm.corpora import DOCUMENTS_SCHEMA, edited, generate_text
from tests.support import assert_rows, collect_rows, write_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on rows and reads its output. List and dict options become JSON files."""
    paths = (tmp_path / f"file-{i}" for i in itertools.count())

    def to_cli_argument(option) -> str:
        if isinstance(option, list | dict):
            path = next(paths)
            path.write_text(json.dumps(option))
            return str(path)
        return str(option)

    def run_command(name, rows, *options, schema=DOCUMENTS_SCHEMA):
        output_path = str(next(paths))
        main(
            [
                name,
                write_rows(next(paths), schema, rows),
                output_path,
                *map(to_cli_argument, options),
            ]
        )
        return spark.read.parquet(output_path)

    return run_command


def as_documents(*texts, source="web"):
    return [(doc_id, text, source, len(text)) for doc_id, text in enumerate(texts)]


def test_loads_rules_from_files(run):
    rules = [{"measure": "n_words", "most": 2}, {"measure": "n_stop_words", "least": 1}]
    filtered_df = run(
        "keep-good",
        as_documents("ja nej", "ja ja ja", "the end"),
        "--rules",
        rules,
        "--stop-words",
        ["ja"],
    )
    assert collect_rows(filtered_df, "text") == [("ja nej",)]
    pages = [(1, "http://a.example/ads/1"), (2, "http://a.example/news")]
    site_rules = [{"verdict": "block", "host": "example", "path": "/ads/"}]
    verdicts_df = run(
        "judge-urls",
        pages,
        "--rules",
        site_rules,
        schema=StructType.fromDDL("page_id long, url string"),
    )
    assert_rows(
        collect_rows(verdicts_df, "page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_redacts_secrets_and_pii(run):
    docs = as_documents("ask kim@mail.example for token=abc123")
    assert collect_rows(run("redact-secrets", docs), "text") == [
        ("ask kim@mail.example for [REDACTED]",)
    ]
    assert collect_rows(run("sanitise", docs), "text") == [
        ("ask [EMAIL] for token=abc123",)
    ]


def test_detects_near_duplicate_texts_and_embeddings(run):
    docs = as_documents(
        generate_text(1, 200), edited(generate_text(1, 200), 1, 1), generate_text(2)
    )
    assert_rows(collect_rows(run("drop-near-duplicates", docs), "doc_id"), [(0,), (2,)])
    schema = StructType.fromDDL("vec_id long, embedding array<double>")
    clusters_df = run(
        "embedding-classes",
        [(1, [1.0, 0.0]), (2, [1.0, 1.0])],
        "--threshold",
        0.7,
        schema=schema,
    )
    assert_rows(collect_rows(clusters_df, "vec_id", "kept"), [(1, True), (2, False)])


def test_lists_and_removes_repeated_substrings(run):
    docs = as_documents("1shared part2", "34shared part")
    groups_df = run("repeat-groups", docs, "--min-length", 8)
    assert_rows(
        collect_rows(groups_df, "length", "doc_id", "start"), [(11, 0, 1), (11, 1, 2)]
    )
    assert_rows(
        collect_rows(run("remove-repeats", docs, "--min-length", 8), "text"),
        [("12",), ("34",)],
    )


def test_formats_chats_as_transcripts(run):
    schema = StructType.fromDDL("conv_id long, turn long, role string, text string")
    result_df = run(
        "format-chats",
        [(1, 0, "user", "hi")],
        "--transcripts",
        "--tools",
        {"add": True},
        schema=schema,
    )
    assert collect_rows(result_df, "json") == [
        ('{"messages":[{"content":"hi","role":"user"}]}',)
    ]


def test_mixing_and_packing(run):
    docs = as_documents("one two") + as_documents("three four", source="books")
    assert (
        collect_rows(run("mix", docs, "--weights", {"books": 1}), "text")
        == [("three four",)] * 2
    )
    packed_df = run(
        "pack",
        docs,
        "--tokenizer",
        tokenizer_path(queries.TOKENIZER),
        "--end-id",
        1,
        "--window",
        4,
    )
    assert_rows(collect_rows(packed_df, "sequence_id", "n_tokens"), [(0, 4), (1, 2)])


def test_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "earlier").write_text("kept")
    with pytest.raises(SystemExit):
        main(["keep-good", "unread", str(tmp_path)])
    assert (tmp_path / "earlier").read_text() == "kept"
