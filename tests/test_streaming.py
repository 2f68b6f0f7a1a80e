"""Tests that streaming jobs match their batch results regardless of arrival order, restarts or batch replays."""

import os
import random

import pytest

from starsift import schemas
from starsift.queries import streams, streams_sql
from starsift.sources.stored import StoredTable
from starsift.streaming import monitoring, stages
from starsift.streaming.arrivals import FileStreamSource
from tests import awkward
from tests.support import assert_matches_sql, collect_rows, write_rows

SOURCES = {
    "stream_ingest_payloads": "store_payloads",
    "stream_clean_reviews": "raw_reviews",
    "stream_enrich_reviews": "raw_reviews",
    "stream_load_warehouse": "analyzed_reviews",
    "stream_daily_alerts": "analyzed_reviews",
    "stream_pain_points": "analyzed_reviews",
}


class StreamInputFixture:
    """A test data directory where the source table arrives as three files of randomly ordered rows."""

    def __init__(self, input_dir, source):
        self.folder, self.source = input_dir, source
        tables = awkward.tables()
        self.rows = tables.pop(source)
        random.Random(9).shuffle(self.rows)
        for name, rows in tables.items():
            write_rows(input_dir / f"{name}.parquet", schemas.TABLES[name], rows)

    def land(self, part_index: int) -> str:
        path = self.folder / f"{self.source}.parquet" / f"{part_index}.parquet"
        write_rows(path, schemas.TABLES[self.source], self.rows[part_index::3])
        return str(self.folder)


def test_load_recovers_from_failure_between_metadata_and_review_writes(
    spark, tmp_path, monkeypatch
):
    stream_input = StreamInputFixture(tmp_path / "data", "analyzed_reviews")
    output_dir = str(tmp_path / "output")
    original_write = StoredTable._write

    def fail_on_reviews_write(table, *args, **kwargs):
        if table.schema == schemas.REVIEWS:
            raise InterruptedError("stopped")
        original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(StoredTable, "_write", fail_on_reviews_write)
        streams.stream_load_warehouse(spark, stream_input.land(0), output_dir)
    input_dir = stream_input.land(1)
    assert_matches_sql(
        streams.stream_load_warehouse(spark, input_dir, output_dir),
        input_dir,
        streams_sql.STREAM_LOAD_WAREHOUSE,
    )


def test_late_arriving_csv_replaces_and_removes_rows(spark, frame, tmp_path):
    output_dir = str(tmp_path / "output")
    header = ",".join(schemas.RAW.names)
    batches = {
        "new": "8,a,later,5,,A,S\n9,b,later,5,,A,S",
        "old": '1,a,"first\nrow",4.0,,A,S\n2,b,,5,,A,S',
    }
    for age_days, (name, lines) in zip((0, 400), batches.items()):
        path = tmp_path / "arrivals" / name / "reviews.csv"
        path.parent.mkdir(parents=True)
        path.write_text(f"{header}\n{lines}\n")
        os.utime(path, (0, path.stat().st_mtime - age_days * 86_400))
        source = FileStreamSource(str(tmp_path / "arrivals"), "csv")
        stages.clean_reviews(
            spark, source, output_dir, frame(schemas.TRANSLATIONS, [])
        ).awaitTermination()
    assert collect_rows(stages.read_clean_reviews(spark, output_dir)) == [
        (1, "a", "first\nrow", 4, None, "A", "S")
    ]


def test_streaming_ranking_drops_outranked_theme(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()

    def write_negative_reviews(theme: str, count: int) -> None:
        staging_path = tmp_path / "draft.json"
        staging_path.write_text(
            f'{{"bank": "A", "vader_label": "negative", "identified_theme": "{theme}"}}\n'
            * count
        )
        staging_path.rename(input_dir / f"{theme}.json")

    source = FileStreamSource(str(input_dir), "json", interval="100 milliseconds")
    query = monitoring.watch_pain_points(spark, source, output_dir, limit=1)
    try:
        for theme, count in (("Access", 1), ("Payments", 2)):
            write_negative_reviews(theme, count)
            query.processAllAvailable()
            assert collect_rows(
                monitoring.theme_ranking_table(spark, output_dir).read()
            ) == [("A", "pain_point", 1, theme, count)]
    finally:
        query.stop()


def test_missing_ingest_seq_fails_streaming_query(spark, frame, tmp_path):
    source = FileStreamSource(
        write_rows(
            tmp_path / "in.parquet", schemas.RAW[1:], [{"review": "good", "rating": 5}]
        )
    )
    with pytest.raises(Exception, match="has no ingest_seq"):
        stages.clean_reviews(
            spark, source, str(tmp_path / "out"), frame(schemas.TRANSLATIONS, [])
        ).awaitTermination()
