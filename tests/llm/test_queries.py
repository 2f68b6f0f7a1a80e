"""Tests for the built-in queries against their reference SQL, and for each pipeline stage."""

import hashlib
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm import queries, queries_sql
from starsift.llm.tokens import tokenizer_path
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, edited, generate_text
from tests.support import assert_rows, data_dir, collect_rows, write_rows


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (queries.quality_rules, "documents", queries_sql.QUALITY_COUNTS),
        (queries.filter_urls, "pages", queries_sql.URL_SITE_RULES),
        (queries.jaccard_join, "documents", queries_sql.JACCARD_COMPONENTS),
        (queries.embedding_duplicates, "embeddings", queries_sql.EMBEDDING_COMPONENTS),
    ],
    ids=["quality", "urls", "jaccard", "embeddings"],
)
def test_query_matches_reference_sql(spark, query, table, statement):
    input_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
        expected = connection.sql(statement)
        assert_rows(
            collect_rows(query(spark, input_dir), *expected.columns),
            expected.fetchall(),
        )


def test_span_digests(spark, tmp_path):
    # Synthetic credential and email address.
    text = f"é token={'a' * 24} ://u:p@h.example"
    write_rows(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [{"doc_id": 1, "text": text}]
    )
    base_spans = "assign:2:32,hex:8:32"
    email_span = "email:38:49"
    expected_secrets = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},url_password:33:40",
    )
    assert collect_rows(queries.scan_secrets(spark, str(tmp_path))) == [
        expected_secrets
    ]
    expected_pii = (
        1,
        1,
        0,
        0,
        0,
        hashlib.sha256(email_span.encode()).hexdigest(),
        email_span,
    )
    assert collect_rows(queries.sanitize_personal_data(spark, str(tmp_path))) == [
        expected_pii
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_input(spark, documents, rows):
    docs = documents(rows)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, "unused")
        assert bool(result_df.collect()) == bool(rows) and (
            name == "packing" or result_df.dtypes == docs.dtypes
        )


def test_pipeline_packs_only_documents_that_pass_every_stage(spark, tmp_path):
    texts = [generate_text(seed, 200) for seed in range(30)]
    # Add a low-quality text, a near duplicate and a synthetic credential.
    texts += [
        "too short",
        edited(texts[0], 1, 1),
        f"{generate_text(50, 200)} password={'9z' * 100}",
    ]
    rows = [
        (i, text, "web" if i % 4 else "books", len(text))
        for i, text in enumerate(texts)
    ]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copies = Counter(segment.doc_id for segment in segments if segment.start == 0)
    assert set(copies) == {*range(30), 32} and set(copies.values()) == {1, 2}
    assert all(copies[doc_id] == 2 for doc_id in copies if doc_id % 4 == 0)
    redacted = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER)).encode(
        f"{generate_text(50, 200)} [REDACTED]"
    )
    assert {segment.doc_tokens for segment in segments if segment.doc_id == 32} == {
        len(redacted.ids) + 1
    }
