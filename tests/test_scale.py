"""Tests for the physical plan properties that let jobs scale to very large inputs."""

import re
from collections import Counter

import pytest

from starsift import queries, schemas
from starsift.operators import ingest, keywords, lexicon, themes, words
from starsift.operators.classifier import linear_classifier
from starsift.operators.loading import with_load_status, with_review_ids
from starsift.operators.scoring import with_sentiment
from starsift.operators.translation import translate_reviews
from starsift.plans.sizing import BROADCAST_SETTING, join_lookup
from starsift.sources.tables import table
from starsift.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    collect_rows,
    get_reference_sql,
)

NO_BROADCASTS = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def load(spark, awkward_dir):
    return lambda name: table(spark, awkward_dir, name)


def shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r" Exchange \w+\((.*)\)", plan)
    ]


def test_text_operators_run_in_jvm_and_aggregate_tokens_before_shuffle(load):
    raw_df = load("raw_reviews")
    word_forms = load("word_forms")
    review_shuffles = [["ingest_seq"]]
    theme_keys = ["bank", "identified_theme"]
    cases = [
        (lexicon.word_scores(raw_df, load("sentiment_lexicon")), []),
        (
            lexicon.lexicon_verdicts(
                raw_df, load("sentiment_lexicon"), phrase_rules=True
            ),
            review_shuffles,
        ),
        (linear_classifier(load("model_weights"))(raw_df), review_shuffles),
        (words.clean_text(raw_df, word_forms), review_shuffles),
        (
            keywords.theme_top_words(load("analyzed_reviews"), word_forms),
            [theme_keys, [*theme_keys, "word"]],
        ),
        (themes.explain_themes(raw_df, load("theme_rules")), []),
    ]
    for result, expected_keys in cases:
        plan = executed_plan(result)
        reviews_branch = plan[: plan.index("FileScan")]
        assert shuffle_keys(reviews_branch) == expected_keys
        assert not expected_keys or "partial_" in reviews_branch
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("drivers_pain_points", {"bank", "vader_label", "identified_theme"}),
        ("monthly_sentiment", {"bank", "review_date", "vader_score"}),
        ("wh_theme_counts", {"bank_id", "identified_theme"}),
    ],
)
def test_reports_prune_unused_columns(spark, awkward_dir, name, columns):
    plan = executed_plan(queries.get_queries_by_name()[name](spark, awkward_dir))
    assert (
        set(re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]))
        == columns
    )


@pytest.mark.parametrize(
    "name",
    [
        "final_reviews",
        "tfidf_vectors",
        "keyword_clusters",
        "theme_top_words",
        "score_density",
        "load_warehouse",
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, awkward_dir, settings, name):
    settings(NO_BROADCASTS)
    query = queries.get_queries_by_name()[name]
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_reference_sql(query))


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    "name", ["collect_reviews", "score_box_stats", "load_warehouse"]
)
def test_results_match_sql_when_shuffle_output_is_lost(spark, awkward_dir, name):
    query = queries.get_queries_by_name()[name]
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_reference_sql(query))


def test_skewed_text_is_salted_when_translations_exceed_broadcast_threshold(
    spark, frame, settings
):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    reviews = spark.range(30_000).selectExpr(
        "id as ingest_seq", "'ጥሩ' || if(id % 3 = 0, '', string(id)) as review"
    )
    translated_df = translate_reviews(
        reviews, frame(schemas.TRANSLATIONS, [("ጥሩ", "good"), ("ጥሩ1", "")])
    )
    actual = collect_rows(
        translated_df.selectExpr("spark_partition_id()", "translation_status")
    )
    assert max(Counter(partition_id for partition_id, _ in actual).values()) < 3_000
    assert Counter(status for _, status in actual) == {
        "translated": 10_000,
        "failed": 1,
        "missing": 19_999,
    }


def test_skewed_feature_is_salted_when_model_exceeds_broadcast_threshold(
    spark, load, settings
):
    reviews = spark.range(30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 'bad', string(id))"
    )
    reviews = reviews.toDF("ingest_seq", "review")
    broadcast_result = collect_rows(
        linear_classifier(load("model_weights"))(reviews, keep=reviews.columns)
    )
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    assert_rows(
        linear_classifier(load("model_weights"))(reviews, keep=reviews.columns),
        broadcast_result,
    )
    assert Counter(label for _, _, label, _ in broadcast_result) == {
        "negative": 10_000,
        "positive": 20_000,
    }
    joined_df = join_lookup(
        reviews.toDF("ingest_seq", "feature"),
        load("model_weights"),
        ["feature"],
        ["ingest_seq"],
    )
    assert (
        max(
            Counter(
                collect_rows(joined_df.selectExpr("spark_partition_id()", "weight"))
            ).values()
        )
        < 3_000
    )


def test_scoring_scans_reviews_once_without_shuffle(load, settings):
    raw_df = load("raw_reviews")
    lexicon_df = load("sentiment_lexicon")
    classifier = linear_classifier(load("model_weights"))
    # Use a tiny batch size so that nearly every review spans two Arrow batches.
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    scored_df = with_sentiment(raw_df, lexicon_df, classifier)
    plan = executed_plan(scored_df)
    assert (
        shuffle_keys(plan) == []
        and len(re.findall(r"FileScan parquet \[ingest_seq", plan)) == 1
    )
    expected_df = raw_df.join(
        lexicon.lexicon_verdicts(raw_df, lexicon_df), "ingest_seq"
    ).join(classifier(raw_df), "ingest_seq")
    assert_rows(scored_df, collect_rows(expected_df))


def test_tfidf_vectors_are_computed_without_shuffle(load):
    assert (
        shuffle_keys(
            executed_plan(
                keywords.tfidf_vectors(load("raw_reviews"), load("word_forms"))
            )
        )
        == []
    )


def test_review_ids_need_one_shuffle_and_no_checkpoint(spark):
    for partitions in (1, 7):
        reviews = spark.range(300_000, 0, -1, partitions).selectExpr(
            "id * id - 99 as ingest_seq", "id as place"
        )
        numbered_df = with_review_ids(reviews, start=11)
        offsets_df = numbered_df.selectExpr(
            "review_id - place as shift", "spark_partition_id() as task"
        )
        assert set(collect_rows(offsets_df.distinct())) == {
            (10, partition_id) for partition_id in range(4)
        }
    plan = executed_plan(numbered_df.where("review_id = 11"))
    assert len(shuffle_keys(plan)) == 1 and "ExistingRDD" not in plan


def test_load_status_is_computed_without_shuffle(load, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    status_df = with_load_status(
        load("analyzed_reviews"), load("bank_apps"), load("reviews")
    )
    assert shuffle_keys(executed_plan(status_df)) == []


def test_recent_entries_are_limited_before_shuffle_and_deduplicated(spark):
    entries_df = spark.range(6_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 9000, id) as entry_seq"
    )
    payloads = entries_df.selectExpr(
        "entry_seq",
        "'app' as app_id",
        "to_json(named_struct('at', string(date_add('2000-01-01', int(entry_seq))))) as payload",
    )
    recent_df = ingest.get_recent_entries(payloads, 3)
    plan = executed_plan(recent_df)
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan) and len(shuffle_keys(plan)) == 2
    )
    assert sorted(collect_rows(recent_df, "recency_rank", "entry_seq")) == [
        (1, 9000),
        (2, 5999),
        (3, 5998),
    ]


def test_skewed_bank_and_date_is_written_by_multiple_tasks(spark, frame, tmp_path):
    reviews_table = Warehouse(spark, str(tmp_path)).reviews
    reviews_table.append(
        frame(schemas.REVIEWS, [{"review_id": i, "bank_id": 1} for i in range(2_000)])
    )
    assert len(reviews_table.read().inputFiles()) > 1
