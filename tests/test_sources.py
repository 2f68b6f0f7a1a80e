"""Stage files and updatable tables."""

import csv
import datetime
import json
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starsift import schemas
from starsift.sources import files, stages
from starsift.sources.csv import read_per_bank, write_csv, write_per_bank
from starsift.sources.stored import StoredTable
from tests.awkward import NBSP, THUMB
from tests.support import assert_rows, executed_plan, collect_rows, write_rows

NOTES_SCHEMA = schemas.columns(key=schemas.STRING, note=schemas.STRING)


def test_csv_round_trips_special_characters_with_spark_and_python_readers(
    spark, frame, tmp_path
):
    # Generate random strings from characters that commonly break CSV parsers.
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "'",
        "a",
        "ጥ",
        NBSP,
        THUMB,
        chr(0xFEFF),
    ]
    rng = random.Random(5)
    rows = [
        (str(key), "".join(rng.choices(tokens, k=rng.randint(1, 6))))
        for key in range(3000)
    ]
    rows += [(word, word) for word in ("N/A", "None", "null", "nan", "#first")] + [
        ("long", 'x"\n' * 100_000)
    ]
    path = str(tmp_path / "notes.csv")
    write_csv(frame(NOTES_SCHEMA, rows).repartition(3), path)
    assert_rows(stages.read_stage(spark, path, NOTES_SCHEMA), rows)

    csv.field_size_limit(1 << 20)
    python_rows = []
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as stream:
            python_rows += [(row["key"], row["note"]) for row in csv.DictReader(stream)]
    assert_rows(python_rows, rows)


def test_pandas_csv_rows_get_ingest_seq_in_file_order(spark, tmp_path):
    header = "id,review,rating,date,bank,source"
    (tmp_path / "b.csv").write_text(
        f"{header}\r\nz,None,4.5,2025-01-03,B,S\r\n", newline=""
    )
    (tmp_path / "a.csv").write_text(
        f'{header}\ny,"two\nlines",5.0,2025-01-02 10:00:00,A,S\nx,N/A,,,A,S\n'
    )
    assert_rows(
        stages.read_stage(spark, str(tmp_path), schemas.RAW, null_texts=["N/A"]),
        [
            (1, "y", "two\nlines", 5, "2025-01-02 10:00:00", "A", "S"),
            (2, "x", None, None, None, "A", "S"),
            (3, "z", "None", None, "2025-01-03", "B", "S"),
        ],
    )
    review_dates = collect_rows(
        stages.read_stage(spark, str(tmp_path / "b.csv"), schemas.CLEAN), "review_date"
    )
    assert review_dates == [(datetime.date(2025, 1, 3),)]


def test_reads_theme_rules_from_jsonl_or_csv(spark, tmp_path):
    rule = {
        "bank": "A",
        "priority": 1,
        "theme": "Access",
        "keywords": ["log in", "otp"],
    }
    (tmp_path / "rules.jsonl").write_text(json.dumps(rule))
    (tmp_path / "rules.csv").write_text(
        'theme,bank,priority,keywords\nAccess,A,1,"[""log in"", ""otp""]"\n'
    )
    for name in ("rules.jsonl", "rules.csv"):
        assert (
            stages.read_stage(spark, str(tmp_path / name), schemas.THEME_RULES)
            .first()
            .asDict()
            == rule
        )


def test_missing_input_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stages.read_stage(spark, str(tmp_path / "absent.csv"), schemas.RAW)
    with pytest.raises(ValueError, match="no column review_date"):
        stages.read_stage(
            spark, write_rows(tmp_path / "raw.parquet", schemas.RAW, []), schemas.CLEAN
        )
    (tmp_path / "raw.json").write_text('{"review": "good"}')
    with pytest.raises(Exception, match="has no ingest_seq"):
        stages.read_stage(spark, str(tmp_path / "raw.json"), schemas.RAW).collect()


def test_read_feeds_unions_mixed_formats_and_keeps_duplicates(spark, tmp_path):
    entry = {"entry_seq": 1, "app_id": "app.alder", "payload": "{}"}
    (tmp_path / "feed.json").write_text(json.dumps(entry))
    paths = [
        str(tmp_path / "feed.json"),
        write_rows(tmp_path / "feed.parquet", schemas.STORE_PAYLOADS, [entry]),
    ]
    assert (
        collect_rows(stages.read_feeds(spark, paths), "entry_seq", "payload")
        == [(1, "{}")] * 2
    )


def test_write_per_bank_partitions_by_slug_and_removes_stale_partitions(
    frame, tmp_path, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    output_dir = tmp_path / "by_bank"
    for banks in (["Old Bank"], ["Alder Bank", "ALDER BANK", "Crédit S/C", "", None]):
        write_per_bank(
            frame(schemas.CLEAN, [{"bank": bank} for bank in banks]), str(output_dir)
        )
    assert {path.name for path in output_dir.glob("bank_slug=*")} == {
        "bank_slug=alder_bank",
        "bank_slug=crédit_s%2Fc",
    }


def test_slugs_within_name_limits_round_trip_through_partition_paths(
    spark, frame, tmp_path
):
    output_dir = tmp_path / "by_bank"
    within_limit = ["a" * 70, "b" * 245, "/" * 81, "007"]
    too_long = ["c" * 246, "/" * 82, "\0"]
    write_per_bank(
        frame(schemas.CLEAN, [{"bank": bank} for bank in within_limit + too_long]),
        str(output_dir),
    )
    assert all(
        (output_dir / f"bank_slug={slug.replace('/', '%2F')}").is_dir()
        for slug in within_limit
    )
    (output_dir / "bank_slug=007").rename(output_dir / "bank_slug=008")
    actual = collect_rows(
        read_per_bank(spark, str(output_dir), schemas.CLEAN), "bank_slug"
    )
    assert_rows(actual, [(slug,) for slug in (*within_limit[:3], "008", *too_long)])


def test_key_lookups_prune_buckets_and_appends_are_compacted(spark, tmp_path):
    def make_ids(start: int, end: int):
        return spark.range(start, end).selectExpr("nullif(string(id), '0') as id")

    seen_ids = StoredTable(spark, str(tmp_path), schemas.SEEN_IDS, ["id"], buckets=4)
    for start in range(0, 900, 100):
        seen_ids.append(make_ids(start, start + 100))
    assert len(seen_ids.read().inputFiles()) == 4 and seen_ids.read().count() == 900
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket#\d+L = ",
        executed_plan(seen_ids.rows_matching(make_ids(0, 1))),
    )
    assert collect_rows(seen_ids.unseen(make_ids(-1, 2))) == [("-1",)]


def test_list_names_handles_special_characters(spark, tmp_path):
    assert (
        files.list_names(spark, str(tmp_path))
        == files.list_names(spark, str(tmp_path / "absent"))
        == []
    )
    names = sorted(["a, b", "crédit%2F", "two\nlines", "write=1"])
    for name in names:
        (tmp_path / name).touch()
    assert files.list_names(spark, str(tmp_path)) == names


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), NOTES_SCHEMA, ["key"])


def test_writes_apply_in_order_and_reads_are_snapshot_isolated(table, frame):
    assert not table.exists() and table.read().count() == 0
    table.append(frame(NOTES_SCHEMA, [("a", "1"), (None, "1")]))
    snapshot_df = table.read()
    table.upsert(frame(NOTES_SCHEMA, [("a", "2"), ("b", "2")]))
    table.append(frame(NOTES_SCHEMA, [("c", "3")]))
    table.upsert(frame(NOTES_SCHEMA, [("b", None), (None, "4")]))
    table.create()
    assert_rows(table.read(), [("a", "2"), ("b", None), ("c", "3"), (None, "4")])
    batch_df = frame(NOTES_SCHEMA, [("c", ""), ("c", ""), (None, ""), ("z", "")])
    assert_rows(table.rows_matching(batch_df), [("c", "3"), (None, "4")])
    table.overwrite(table.read().where("key > 'a'"))
    assert_rows(table.read(), [("b", None), ("c", "3")])
    table.drop()
    assert not table.exists() and table.read().count() == 0
    assert_rows(snapshot_df, [("a", "1"), (None, "1")])


def test_failed_write_leaves_table_unchanged(table, frame, monkeypatch):
    table.append(frame(NOTES_SCHEMA, [("a", "1")]))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            table.read().withColumn(
                "note", F.raise_error(F.lit("stopped")).cast("string")
            )
        )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "write_note", None)
        table.upsert(frame(NOTES_SCHEMA, [("a", "written but never noted")]))
    assert_rows(table.read(), [("a", "1")])
    table.upsert(frame(NOTES_SCHEMA, [("a", "2")]))
    assert_rows(table.read(), [("a", "2")])
    assert table.unused_folders()


def test_read_stage_rejects_updatable_table(spark, table, frame):
    table.append(frame(NOTES_SCHEMA, [("a", "1")]))
    with pytest.raises(ValueError, match="updatable table"):
        stages.read_stage(spark, table.folder, NOTES_SCHEMA)


def test_modifying_table_copy_leaves_source_unchanged(table, frame, tmp_path):
    source_path = Path(
        write_rows(tmp_path / "source.parquet", NOTES_SCHEMA, [("a", "1"), ("b", "1")])
    )
    original_bytes = source_path.read_bytes()
    table.start_from(str(source_path))
    table.upsert(frame(NOTES_SCHEMA, [("a", "2")]))
    table.compact()
    assert_rows(table.read(), [("a", "2"), ("b", "1")])
    assert source_path.read_bytes() == original_bytes


def test_many_upserts_are_compacted(table, frame):
    for i in range(10):
        table.upsert(frame(NOTES_SCHEMA, [("same", str(i)), (str(i), "new")]))
    assert_rows(table.read(), [("same", "9"), *[(str(i), "new") for i in range(10)]])
    assert len({Path(path).parent for path in table.read().inputFiles()}) < 4
