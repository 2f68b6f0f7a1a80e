"""Tests that multi-stage jobs avoid redundant scans without changing their results."""

from collections import Counter

from starsift.jobs import end_to_end
from starsift.queries import end_to_end_sql
from starsift.sources.stages import stage_path
from starsift.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    executed_plan,
    count_plans_scanning,
    collect_rows,
)


def run_all(spark, data_dir, output_dir):
    resources = end_to_end.Resources.from_folder(spark, data_dir)
    return end_to_end.run_all(
        spark, table_path(data_dir, "store_payloads"), str(output_dir), resources
    )


def test_pipeline_collects_row_counts_during_writes(
    spark, awkward_dir, tmp_path, plans_run
):
    result = run_all(spark, awkward_dir, tmp_path)
    plans = plans_run()
    # Raw is scanned for export and cleaning. Scored is scanned for export, aggregation and row numbering (three scans).
    assert count_plans_scanning(plans, tmp_path / "raw" / "reviews.parquet") == 2
    assert count_plans_scanning(plans, tmp_path / "scored") == 5
    assert "Join" not in executed_plan(result.rows)
    assert_matches_sql(result.rows, awkward_dir, end_to_end_sql.END_TO_END_RUN)

    raw_df, scored_df = (
        spark.read.parquet(stage_path(str(tmp_path / stage)))
        for stage in ("raw", "scored")
    )
    assert result.counts["raw_rows"] == result.counts["original_rows"] == raw_df.count()
    assert (
        result.counts["unreadable_rows"]
        == spark.read.parquet(str(tmp_path / "raw" / "unreadable.parquet")).count()
    )
    for model in ("vader", "distilbert"):
        for (label,), count in Counter(
            collect_rows(scored_df, f"{model}_label")
        ).items():
            assert result.counts[f"{model}_{label}"] == count
    assert result.counts["inserted"] == sum(
        count for (count,) in collect_rows(result.rows, "loaded_count")
    )
    assert result.counts["inserted"] + result.counts["skipped"] == scored_df.count()


def test_pipeline_reports_zero_counts_for_empty_input(spark, empty_dir, tmp_path):
    result = run_all(spark, empty_dir, tmp_path)
    assert result.rows.isEmpty() and set(result.counts.values()) == {0}
    assert {
        "raw_rows",
        "original_rows",
        "vader_neutral",
        "unscored_rows",
        "inserted",
    } <= result.counts.keys()
