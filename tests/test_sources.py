"""Tests for published outputs, incremental tables and CSV files."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerloom.sources import csv_files, incremental
from ledgerloom.sources.incremental import IncrementalTable, by_month
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.scratch import shared_folder, stage
from tests.support import collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 5) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    schema = "day date, name string, value bigint"
    return IncrementalTable(spark, tmp_path, schema, by_month("day"), ["name"])


def make_changes_df(table, *rows):
    return table.spark.createDataFrame(list(rows), table.schema)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    def fail_after_writing(path):
        spark.range(2).write.parquet(path)
        raise RuntimeError("stopped")

    output = Output(spark, tmp_path / "not" / "there" / "yet")
    with pytest.raises(FileNotFoundError):
        output.folder()
    output.publish(spark.range(1).write.parquet)
    with pytest.raises(RuntimeError):
        output.publish(fail_after_writing)
    assert spark.read.parquet(output.folder()).count() == 1
    assert output.obsolete_folders() == []

    output.publish(spark.range(3).write.parquet)
    assert spark.read.parquet(output.folder()).count() == 3
    assert [Path(path).name for path in output.obsolete_folders()] == [
        "v000001",
        "v000002",
    ]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        Output(spark, tmp_path).publish(spark.range(1).write.parquet)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upsert_rewrites_only_affected_partitions(table):
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    initial_rows = [
        (JANUARY, "a", 1),
        (FEBRUARY, "a", 2),
        (FEBRUARY, "a", 3),
        (FEBRUARY, "b", 4),
    ]
    table.upsert(make_changes_df(table, *initial_rows), ["day", "name"])
    january_files = table.read([202401]).inputFiles()
    table.upsert(
        make_changes_df(table, (FEBRUARY, "a", 5), (MARCH, "a", 6)), ["day", "name"]
    )
    assert [value for *_, value in collect_sorted_rows(table.read())] == [1, 5, 4, 6]
    assert table.read([202401]).inputFiles() == january_files
    assert table.output.obsolete_folders() == []


def test_single_row_update_reads_and_rewrites_one_bucket_after_table_grows(
    spark, table, monkeypatch
):
    def make_names_df(start, end):
        columns = f"DATE '{JANUARY}' AS day", "string(id) AS name", "1 AS value"
        return spark.range(start, end).selectExpr(*columns)

    monkeypatch.setattr(incremental, "BUCKET_BYTES", 20_000)
    table.add_up(make_names_df(0, 6000), ["day", "name"], "first")
    initial_partitions = table.locate(make_names_df(0, 6000)).partitions
    for _ in range(2):
        table.add_up(make_names_df(0, 30_000), ["day", "name"], "second")
    files_before = set(table.read().inputFiles())
    assert (
        len(files_before) > 2 * len(initial_partitions) > 2
        and table.read(initial_partitions).count() == 30_000
    )

    single_row_update = table.locate(make_names_df(7, 8))
    assert len(table.read(single_row_update.partitions).inputFiles()) == 1
    table.add_up(single_row_update, ["day", "name"], "third")
    assert len(files_before ^ set(table.read().inputFiles())) == 2
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (1, 24_000),
        (2, 5999),
        (3, 1),
    ]


def test_bulk_loaded_partition_is_bucketed_on_first_upsert(spark, table, monkeypatch):
    def make_names_df(day, start, end):
        columns = f"DATE '{day}' AS day", "string(id) AS name", "1L AS value"
        return spark.range(start, end).selectExpr(*columns)

    monkeypatch.setattr(incremental, "BUCKET_BYTES", 20_000)
    table.append(
        make_names_df(JANUARY, 0, 9000).union(make_names_df(FEBRUARY, 0, 9000))
    )
    assert table.output.current().parts == [
        "v000001/part=202401",
        "v000001/part=202402",
    ]

    inserts_df = make_names_df(FEBRUARY, 9000, 9100).union(
        make_names_df(MARCH, 0, 9000)
    )
    table.upsert(
        make_changes_df(table, (FEBRUARY, "7", 2)),
        ["day", "name"],
        additions=inserts_df,
    )
    buckets = set(table.output.current().parts) - {
        "v000001/part=202401",
        "v000002/part=202403",
    }
    assert all(
        bucket.startswith("v000002/") and bucket.endswith("202402")
        for bucket in buckets
    )
    assert len(table.read([202402]).inputFiles()) == len(buckets) > 1
    assert collect_sorted_rows(table.read().groupBy("day", "value").count()) == [
        (JANUARY, 1, 9000),
        (FEBRUARY, 1, 9099),
        (FEBRUARY, 2, 1),
        (MARCH, 1, 9000),
    ]


def test_batch_replay_is_idempotent(table):
    for label in ("batch-0", "batch-1", "batch-1"):
        table.add_up(make_changes_df(table, (JANUARY, "a", 2)), ["day", "name"], label)
    assert collect_sorted_rows(table.read()) == [(JANUARY, "a", 4)]


def test_null_keys_are_not_appended_twice(table):
    table.append_unseen(make_changes_df(table, (JANUARY, None, 1)), ["day", "name"])
    table.append_unseen(
        make_changes_df(table, (JANUARY, None, 2), (JANUARY, "", 3)), ["day", "name"]
    )
    table.append_unseen(make_changes_df(table), ["day", "name"])
    assert collect_sorted_rows(table.read()) == [(JANUARY, None, 1), (JANUARY, "", 3)]


def test_repeated_appends_are_compacted_into_one_file(table, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_APPENDS", 3)
    for name in "abcc":
        table.append_unseen(
            make_changes_df(table, (JANUARY, name, 1)), ["day", "name"], label=name
        )
    assert [name for _, name, _ in collect_sorted_rows(table.read())] == ["a", "b", "c"]
    assert len(table.read().inputFiles()) == 1


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic strings that cover every combination of CSV special characters.
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product('a ,"\\\r\n', repeat=size)
    ]
    texts += [
        None,
        "None",
        "null",
        "\\N",
        "#x",
        "\t",
        "\ufeffé🎁",
        "\x00",
        "a\x00b",
        "x" * 200_000,
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, ["first", "number", "last"])
    csv_files.write_csv(df, f"{tmp_path}/csv")
    assert collect_sorted_rows(
        csv_files.read_csv(spark, f"{tmp_path}/csv", df.schema)
    ) == collect_sorted_rows(df)


def test_bucketed_csv_lookup_reads_only_matching_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 100)
    df = spark.range(500).selectExpr("id % 50 AS key", "id")
    csv_dir = tmp_path / "csv"
    csv_files.write_bucketed_csv(df, str(csv_dir), "key", ["id"], ["key", "id"])
    assert len(list(csv_dir.glob("bucket=*"))) == 5
    for bucket_dir in csv_dir.glob("bucket=*"):
        if not any("\n7," in file.read_text() for file in bucket_dir.glob("*.csv")):
            (bucket_dir / "damaged.csv").write_text("key,id\nreading this,would fail\n")
    result = csv_files.read_bucketed_csv(
        spark, str(csv_dir), "key bigint, id bigint", "key", 7
    )
    assert collect_sorted_rows(result) == [(7, row_id) for row_id in range(7, 500, 50)]


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
