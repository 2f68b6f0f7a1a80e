"""Test overlapping, replayed and interrupted deliveries, and published output layouts. All reviews are synthetic."""

import pytest

from starsift import schemas
from starsift.jobs import incremental, publish
from starsift.jobs.end_to_end import Resources
from starsift.sources.stored import StoredTable
from starsift.sources.warehouse import Warehouse
from tests.support import read_csv_rows, count_plans_scanning, collect_rows, write_rows


def test_reviews_load_exactly_once_despite_overlap_and_interruption(
    spark, frame, awkward_dir, tmp_path, monkeypatch
):
    inputs = Resources.from_folder(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    resources = (
        inputs.registry,
        inputs.translations,
        inputs.lexicon,
        inputs.classifier,
        inputs.theme_rules,
    )

    def ingest_delivery(*reviews) -> dict[str, int]:
        raw_df = frame(
            schemas.RAW,
            [
                (seq, *review, None, "Alder Bank", None)
                for seq, review in enumerate(reviews)
            ],
        )
        return incremental.add_delivery(
            raw_df, str(tmp_path), warehouse, *resources
        ).counts

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append_unseen", interrupt)
        ingest_delivery(
            ("a", "first", 5), ("b", "", 5), (None, "no id", 4), ("c", "no stars", 0)
        )
    counts = ingest_delivery(
        ("a", "edited", 1),
        ("b", "completed", 5),
        (None, "no id either", 4),
        ("d", "new", 2),
    )
    assert (counts["new_ids"], counts["inserted"], counts["skipped"]) == (1, 1, 0)
    assert ingest_delivery(("d", "new", 2))["new_ids"] == 0

    stored_df = warehouse.reviews.read().orderBy("review_id")
    assert collect_rows(stored_df, "review_id", "review_text") == [
        (1, "first"),
        (2, "no id"),
        (4, "new"),
    ]
    final_df = incremental.final_table(spark, str(tmp_path)).read().orderBy("review_id")
    assert collect_rows(final_df, "review_id", "store_id") == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
    ]


def test_delivery_avoids_redundant_scans(
    spark, frame, awkward_dir, tmp_path, plans_run
):
    inputs = Resources.from_folder(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    resources = (
        inputs.registry,
        inputs.translations,
        inputs.lexicon,
        inputs.classifier,
        inputs.theme_rules,
    )

    def ingest_delivery(*reviews) -> dict[str, int]:
        raw_df = frame(
            schemas.RAW,
            [
                (seq, *review, None, "Alder Bank", None)
                for seq, review in enumerate(reviews)
            ],
        )
        return incremental.add_delivery(
            raw_df, str(tmp_path), warehouse, *resources
        ).counts

    ingest_delivery(("a", "first", 5), (None, "no id", 4))
    warehouse.reviews.append(
        frame(
            schemas.REVIEWS, [{"review_id": 7, "review_text": "stored by another job"}]
        )
    )
    prior_plan_count = len(plans_run())
    counts = ingest_delivery(
        ("a", "edited", 1),
        (None, "no id either", 4),
        ("b", None, 3),
        ("c", "new", 2),
        ("c", "copy", 2),
    )
    plans = plans_run()[prior_plan_count:]
    assert count_plans_scanning(plans, tmp_path / "final") == 0
    assert count_plans_scanning(plans, tmp_path / "seen_ids") == 1
    assert (
        count_plans_scanning(
            plans, tmp_path / "deliveries" / "00000002" / "ids.parquet"
        )
        == 1
    )
    warehouse_plans = [
        plan
        for plan in plans
        if count_plans_scanning([plan], tmp_path / "warehouse" / "reviews")
    ]
    assert warehouse_plans and all("GreaterThan" in plan for plan in warehouse_plans)

    assert (counts["new_ids"], counts["inserted"], counts["skipped"]) == (2, 1, 0)
    assert sorted(collect_rows(warehouse.reviews.read(), "review_id")) == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]


def test_append_unseen_rechecks_keys_when_table_version_changes(spark, frame, tmp_path):
    seen_table = StoredTable(spark, str(tmp_path / "seen"), schemas.SEEN_IDS, ["id"])
    ids_df = frame(schemas.SEEN_IDS, [("a",), (None,)])
    version = seen_table.version()
    for _ in range(2):
        seen_table.append_unseen(ids_df, version)
    assert seen_table.read().count() == 2


def test_published_stage_has_documented_columns_and_order(spark, tmp_path):
    labels = [
        (3, "neutral", "positive"),
        (1, "negative", "negative"),
        (2, "positive", None),
    ]
    rows = [
        {"ingest_seq": seq, "review": str(seq), "vader_label": a, "distilbert_label": b}
        for seq, a, b in labels
    ]
    publish.publish(
        spark,
        write_rows(tmp_path / "in.parquet", schemas.SCORED, rows),
        str(tmp_path),
        "scored",
    )
    csv_rows = read_csv_rows(tmp_path / "reviews_scored.csv")
    sentiment_columns = [
        "vader_score",
        "vader_label",
        "distilbert_label",
        "distilbert_score",
        "labels_agree",
    ]
    assert list(csv_rows[0]) == [
        "review",
        "rating",
        "date",
        "bank",
        "source",
        *sentiment_columns,
    ]
    assert [(row["review"], row["labels_agree"]) for row in csv_rows] == [
        ("1", "true"),
        ("2", "false"),
        ("3", "false"),
    ]
