"""Tests for the outputs, metrics and restart behavior of the stage jobs."""

import dataclasses
import itertools
import json
from collections import Counter
from pathlib import Path

import pytest

from starsift import schemas
from starsift.jobs import clean, collect, end_to_end
from starsift.operators.classifier import batch_classifier
from starsift.operators.translation import MAX_CONSECUTIVE_ERRORS, fetch_translations
from starsift.queries import cleaning_sql, collection_sql, end_to_end_sql
from starsift.sources.stored import StoredTable
from starsift.sources.tables import table, table_path
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_csv_rows,
    collect_rows,
    run_duckdb,
    write_rows,
)


def test_collect_keeps_latest_reviews_for_locale(spark, frame, tmp_path):
    def make_entry(seq, app, review_id, review_time, country="ke"):
        payload = json.dumps(
            {"reviewId": review_id, "content": "ok", "score": 5, "at": review_time}
        )
        return seq, app, "sw", country, None, payload

    # The last payload is intentionally truncated.
    entries = [
        *[make_entry(1, "app.alder", "b", "2025-01-03")] * 3,
        make_entry(2, "app.alder", "a", "2025-01-03"),
        make_entry(3, "app.alder", "old", "2025-01-02"),
        make_entry(4, "app.birch", "undated", None),
        make_entry(5, "app.birch", "c", "2025-01-01 08:30:00"),
        make_entry(6, "app.birch", "elsewhere", "2025-02-01", country="et"),
        (7, "app.birch", "sw", "ke", None, '{"reviewId": '),
    ]
    feed = write_rows(tmp_path / "feed.parquet", schemas.STORE_PAYLOADS, entries)
    registry = frame(schemas.BANK_APPS, awkward.BANK_APPS)
    result = collect.collect(
        spark, feed, str(tmp_path / "raw"), registry, lang="sw", country="ke", count=2
    )
    assert sorted(collect_rows(result.rows, "ingest_seq", "id")) == [
        (1, "c"),
        (2, "undated"),
        (3, "a"),
        (4, "b"),
    ]
    assert result.counts == {"raw_rows": 4, "unreadable_rows": 1}
    assert (
        collect_rows(spark.read.parquet(collect.quarantine_path(str(tmp_path / "raw"))))
        == entries[-1:]
    )
    exported = {
        row["id"]: row["review_time"]
        for row in read_csv_rows(tmp_path / "raw" / "reviews.csv")
    }
    assert exported["c"] == "2025-01-01 08:30:00" and exported["undated"] == ""


def test_merge_fetch_is_order_independent_and_idempotent(
    spark, frame, awkward_dir, tmp_path
):
    entries = awkward.tables()["store_payloads"]
    versions = collect.versions_table(spark, str(tmp_path / "versions"))
    for start in (2, 0, 2, 1):
        batch_df = frame(schemas.STORE_PAYLOADS, entries[start::3])
        collect.merge_fetch(batch_df, table(spark, awkward_dir, "bank_apps"), versions)
    assert_matches_sql(
        versions.read(), awkward_dir, collection_sql.UPSERT_EDITED_REVIEWS
    )


def test_clean_reports_counts_and_exports_all_rows(spark, awkward_dir, tmp_path):
    source = table_path(awkward_dir, "raw_reviews")
    translations = table(spark, awkward_dir, "translations")
    result = clean.clean(spark, source, str(tmp_path), translations)
    columns, (audit,) = run_duckdb(awkward_dir, cleaning_sql.CLEANING_AUDIT)
    changed_count_sql = f"SELECT count(*) FROM ({cleaning_sql.CLEAN_REVIEWS}) ANTI JOIN raw_reviews USING (ingest_seq, review)"
    translated_count = run_duckdb(awkward_dir, changed_count_sql)[1][0][0]
    assert result.counts == {
        **{name: count for (name, _), count in zip(columns, audit)},
        "translated_rows": translated_count,
    }

    assert json.loads((tmp_path / "counts.json").read_text()) == result.counts

    string_rows = [
        tuple("" if value is None else str(value) for value in row)
        for row in result.rows.collect()
    ]
    assert_rows(
        [tuple(row.values()) for row in read_csv_rows(tmp_path / "reviews.csv")],
        string_rows,
    )
    rows_with_bank = [row for row in string_rows if row[4]]
    assert_rows(
        [tuple(row.values()) for row in read_csv_rows(tmp_path / "by_bank")],
        rows_with_bank,
    )
    assert {
        row["bank"]
        for row in read_csv_rows(tmp_path / "by_bank" / "bank_slug=cedar_trust")
    } == {"Cedar Trust"}


def test_job_rejects_overwriting_its_input(spark, frame, tmp_path):
    source = write_rows(
        tmp_path / "reviews.parquet" / "part-0.parquet",
        schemas.RAW,
        [{"ingest_seq": 1}],
    )
    with pytest.raises(ValueError, match="would replace the input"):
        clean.clean(spark, source, str(tmp_path), frame(schemas.TRANSLATIONS, []))
    assert Path(source).exists()


def make_fake_translator(log_path: Path, failing: str):
    """Return a factory for a fake translator that logs each request to a file and raises on the `failing` text."""

    def translate(text: str) -> str:
        with log_path.open("a", encoding="utf-8") as stream:
            stream.write(text + "\n")
        if text == failing:
            raise ConnectionError("no answer")
        return f"english for {text}"

    return lambda: translate


def test_refresh_translates_each_text_once_and_retries_failures(
    spark, frame, texts, tmp_path
):
    raw_df = texts(["ጥሩ", "ጥሩ", "መጥፎ", "ሰላም", "ፈጣን", "good", None])
    cache = clean.translations_table(spark, str(tmp_path / "saved"))
    cache.overwrite(
        frame(schemas.TRANSLATIONS, [("ሰላም", "peace"), ("ፈጣን", ""), ("ዛሬ", None)])
    )
    first_log = tmp_path / "first.log"
    second_log = tmp_path / "second.log"

    result = clean.refresh_translations(
        raw_df, cache, make_fake_translator(first_log, failing="መጥፎ"), attempts=1
    )
    assert sorted(first_log.read_text().split()) == sorted(["ጥሩ", "መጥፎ", "ፈጣን"])
    assert result.counts == {"translated_texts": 2, "untranslated_texts": 1}
    common_rows = [
        ("ሰላም", "peace"),
        ("ዛሬ", None),
        ("ጥሩ", "english for ጥሩ"),
        ("ፈጣን", "english for ፈጣን"),
    ]
    assert_rows(result.rows, [*common_rows, ("መጥፎ", None)])

    result = clean.refresh_translations(
        raw_df, cache, make_fake_translator(second_log, failing="")
    )
    assert second_log.read_text().split() == ["መጥፎ"]
    assert_rows(result.rows, [*common_rows, ("መጥፎ", "english for መጥፎ")])


def test_fetch_retries_transient_errors_and_requests_every_text(spark, tmp_path):
    log_path = tmp_path / "requests.log"

    def connect():
        """Return a fake translator that fails every odd request and all requests after the 20th."""
        request_counter = itertools.count(1)

        def translate(text: str) -> str:
            request_number = next(request_counter)
            log_path.write_text(str(request_number))
            if request_number % 2 or request_number > 20:
                raise ConnectionError("no answer")
            return "fine"

        return translate

    texts_df = spark.range(500, numPartitions=1).selectExpr("string(id) as source_text")
    outcome_counts = Counter(
        collect_rows(
            fetch_translations(texts_df, connect, attempts=2, pause=0),
            "translated_text",
            "down",
        )
    )
    assert outcome_counts == {("fine", False): 10, (None, False): 489, (None, True): 1}
    assert int(log_path.read_text()) == 20 + 490 + MAX_CONSECUTIVE_ERRORS


def test_refresh_completes_when_most_texts_are_untranslatable(spark, texts, tmp_path):
    def connect():
        """Return a fake translator that translates one text in 50."""
        return lambda text: "fine" if int(text[2:]) % 50 == 0 else ""

    raw_df = texts([f"ጥሩ{i}" for i in range(1000)])
    cache = clean.translations_table(spark, str(tmp_path / "saved"))
    result = clean.refresh_translations(raw_df, cache, connect, connections=1)
    assert result.counts == {"translated_texts": 20, "untranslated_texts": 980}


@pytest.mark.parametrize("answered", [0, 7])
def test_outage_raises_after_saving_partial_results(spark, texts, tmp_path, answered):
    def connect():
        """Return a fake translator that fails after `answered` successful requests."""
        responses = ["fine"] * answered
        return lambda text: responses.pop()

    raw_df = texts([f"ጥሩ{i}" for i in range(99)])
    cache = clean.translations_table(spark, str(tmp_path / "saved"))
    with pytest.raises(ConnectionError):
        clean.refresh_translations(raw_df, cache, connect, connections=1, pause=0)
    assert cache.read().filter("translated_text = 'fine'").count() == answered


def test_interrupted_refresh_resumes_from_saved_translations(
    spark, texts, tmp_path, monkeypatch
):
    source_texts = [f"ጥሩ{i}" for i in range(30)]
    cache = clean.translations_table(spark, str(tmp_path / "saved"))
    log_path = tmp_path / "requests.log"

    def upsert_once_then_fail(df):
        if cache.exists():
            raise InterruptedError
        StoredTable.upsert(cache, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cache, "upsert", upsert_once_then_fail)
        clean.refresh_translations(
            texts(source_texts),
            cache,
            make_fake_translator(log_path, ""),
            texts_per_save=10,
        )
    assert 0 < cache.read().count() < 30
    clean.refresh_translations(
        texts(source_texts), cache, make_fake_translator(log_path, "")
    )
    assert (
        sorted(log_path.read_text().split()) == sorted(source_texts)
        and cache.read().count() == 30
    )


def test_restart_reruns_only_incomplete_stages(spark, awkward_dir, tmp_path):
    feeds = table_path(awkward_dir, "store_payloads")
    resources = end_to_end.Resources.from_folder(spark, awkward_dir)
    failing_resources = dataclasses.replace(
        resources, classifier=batch_classifier(lambda: 1 / 0)
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        end_to_end.run_all(spark, feeds, str(tmp_path), failing_resources)
    completed_paths = {
        path for stage in ("raw", "clean") for path in (tmp_path / stage).rglob("*")
    }
    # Simulate partial output from the failed stage.
    write_rows(
        tmp_path / "scored" / "reviews.parquet" / "part-0.parquet",
        schemas.SCORED,
        [{"ingest_seq": 1}],
    )

    result = end_to_end.run_all(spark, feeds, str(tmp_path), resources)
    assert_matches_sql(result.rows, awkward_dir, end_to_end_sql.END_TO_END_RUN)
    assert completed_paths and all(path.exists() for path in completed_paths)
    report_counts = Counter(
        path.parent.parent.name for path in tmp_path.glob("*/reports/*.csv")
    )
    assert report_counts == {"scored": 2, "final": 3, "verification": 7, "insights": 6}
    assert (
        list(read_csv_rows(tmp_path / "scored" / "reviews.csv")[0])
        == schemas.SCORED.names
    )
    assert (
        list(read_csv_rows(tmp_path / "final" / "reviews.csv")[0])
        == schemas.FINAL.names
    )

    # Simulate a crash after loading the reviews but before writing the completion marker.
    (tmp_path / "_finished" / "load").unlink()
    rerun = end_to_end.run_all(spark, feeds, str(tmp_path), failing_resources)
    assert (
        rerun.counts["inserted"] == 0
        and rerun.counts["already_present"] == result.counts["inserted"] > 0
    )
    assert_matches_sql(rerun.rows, awkward_dir, end_to_end_sql.END_TO_END_RUN)

    with pytest.raises(ValueError, match="a different run"):
        end_to_end.run_all(spark, feeds, str(tmp_path), resources, count=5)
