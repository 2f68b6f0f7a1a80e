"""Test the CLI stage by stage as a user would run it, passing CSV between stages."""

import json
import sys

import pytest
from pyspark import cloudpickle

from starsift import cli, schemas
from starsift.queries.end_to_end_sql import END_TO_END_RUN
from tests.support import data_dir, read_report, write_rows

RESOURCES = {
    "registry": "--registry {data}/bank_apps.parquet",
    "translations": "--translations {data}/translations.parquet",
    "lexicon": "--lexicon {data}/sentiment_lexicon.parquet",
    "weights": "--classifier weights:{data}/model_weights.parquet",
    "rules": "--theme-rules {data}/theme_rules.parquet",
    "forms": "--word-forms {data}/word_forms.parquet",
}


def connect_made_up_service():
    return lambda text: "translated"


def load_made_up_model():
    return lambda texts: [("NEGATIVE", 0.75)] * len(texts)


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Return a CLI runner that expands {data}, {out} and resource placeholders and returns the captured output."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run_command(line: str, *extra_args: str, status: int = 0) -> str:
        line = line.format(**RESOURCES, data="{data}", out="{out}")
        args = [
            arg.format(data=data_dir("sf0.001"), out=tmp_path) for arg in line.split()
        ]
        assert cli.main([*args, *extra_args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_run_all_accepts_outputs_of_translate_train_and_draft_rules(run, tmp_path):
    input_option = "--input {data}/raw_reviews.parquet"
    service = f"{__name__}:connect_made_up_service"
    run(
        f"translate {input_option} --service {service} "
        + "--output {out}/saved {translations}"
    )
    run(f"train {input_option} " + "--output {out}/model")
    run(
        "draft-rules --input {data}/analyzed_reviews.parquet --save {out}/rules {forms}"
    )
    run(
        "run-all --feeds {data}/store_payloads.parquet --output {out}/run --translations {out}/saved"
        " --classifier trained:{out}/model/model_weights.parquet --theme-rules {out}/rules {registry} {lexicon} {forms}"
    )
    assert any(
        " / " in row["identified_theme"]
        for row in read_report(tmp_path / "run" / "insights", "top_themes")
    )


def test_runs_builtin_query(run):
    assert "original_rows" in run("query cleaning_audit --data {data}")


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "How many raw rows cleaning removes, and why." in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, shown",
    [
        (
            "merge-edits --feeds {data}/store_payloads.parquet {registry}",
            "first_rating",
        ),
        (
            "stream-ingest --input {data}/store_payloads.parquet {registry}",
            "Google Play",
        ),
        (
            "stream-clean --input {data}/raw_reviews.parquet {translations}",
            "Google Play",
        ),
        (
            "stream-enrich --input {data}/raw_reviews.parquet {translations} {lexicon} {rules}"
            f" --classifier python:{__name__}:load_made_up_model",
            "-0.75",
        ),
        (
            "stream-load --input {data}/analyzed_reviews.parquet --warehouse {out}/warehouse {registry}",
            "Google Play",
        ),
        ("stream-alerts --input {data}/analyzed_reviews.parquet", "negative_count"),
        ("stream-board --input {data}/analyzed_reviews.parquet", "pain_point"),
    ],
    ids=lambda text: text.split()[0],
)
def test_incremental_job_processes_backlog_and_prints_table(run, line, shown):
    assert shown in run(line + " --output {out}")


def test_missing_input_prints_error_message(run, tmp_path):
    line = "load --input {out}/absent.csv --warehouse {out} --output {out} {registry}"
    assert "input not found" in run(line, status=1)
    assert not list(tmp_path.iterdir())


def test_run_all_loads_all_reviews_and_quarantines_overlong_bank_name(run, tmp_path):
    # Synthetic app store responses, one more than the default limit of the collect command.
    payloads = [
        json.dumps({"reviewId": str(seq), "content": "good", "score": 5})
        for seq in range(601)
    ]
    entries = [
        (seq, "app", "sw", "ke", None, payload) for seq, payload in enumerate(payloads)
    ]
    write_rows(tmp_path / "feed.parquet", schemas.STORE_PAYLOADS, entries)
    write_rows(
        tmp_path / "apps.parquet",
        schemas.BANK_APPS,
        [("Alder", "app", None, 1), ("x" * 300, "other", None, 2)],
    )
    stdout = run(
        "run-all --feeds {out}/feed.parquet --registry {out}/apps.parquet --output {out}/run --lang sw --country ke"
        " --first-id 100 {translations} {lexicon} {weights} {rules} {forms}"
    )
    assert json.loads(stdout.splitlines()[-1])["inserted"] == 601
    sql = "select concat_ws(' ', min(review_id), max(review_id), (select count(*) from banks)) from reviews"
    assert "100 700 1" in run("sql --warehouse {out}/run/warehouse", sql)
