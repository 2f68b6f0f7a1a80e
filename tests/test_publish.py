"""Tests for publishing multiple stages with one sort and reading them back in file order, using synthetic reviews."""

import pytest

from starsift import schemas
from starsift.jobs import publish
from tests.support import count_plans_scanning, collect_rows, write_rows


@pytest.mark.parametrize("count", [0, 40])
def test_publishing_and_reading_stages_sorts_only_once(
    spark, tmp_path, plans_run, count
):
    texts = [[None, "same", "same", f'line\n"{i}"'][i % 4] for i in range(count)]
    rows = [{"review_id": i + 1, "review": text} for i, text in enumerate(texts)]
    source = write_rows(tmp_path / "in.parquet", schemas.FINAL, rows[::-1])
    publish.publish(spark, source, str(tmp_path), "final", earlier=["clean", "scored"])
    for stage in ("clean", "scored", "final"):
        published_df = publish.read_published(spark, str(tmp_path), stage)
        assert sorted(collect_rows(published_df, "row_no", "review")) == list(
            enumerate(texts, 1)
        )
    assert [plan.count("rangepartitioning") > 0 for plan in plans_run()].count(
        True
    ) == 1
    assert count_plans_scanning(plans_run(), source) == 1


@pytest.mark.parametrize("tasks", ["1", "3", "20"])
def test_row_numbers_follow_file_name_order_regardless_of_partitioning(
    spark, tmp_path, settings, plans_run, tasks
):
    settings({"spark.sql.files.maxPartitionNum": tasks})
    csv_dir = tmp_path / "reviews_clean.csv"
    texts = []
    csv_dir.mkdir()
    # Spark reads larger files first, so make the size order differ from the file name order.
    for part, size in enumerate([1, 5, 0, 9, 1, 3, 7]):
        records = [f"{part}-{size - i}" for i in range(size)]
        lines = ["review,rating,date,bank,source", *(f"{text},,,," for text in records)]
        (csv_dir / f"part-{part:05d}.csv").write_text("\n".join(lines) + "\n")
        texts += records
    published_df = publish.read_published(spark, str(tmp_path), "clean")
    assert sorted(collect_rows(published_df, "row_no", "review")) == list(
        enumerate(texts, 1)
    )
    assert not any("rangepartitioning" in plan for plan in plans_run())
