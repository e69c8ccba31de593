"""Tests for exports, intermediate tables and fault-tolerant state."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from profitloom.operators.columns import small_frame
from profitloom.operators.concurrency import run_concurrently
from profitloom.storage import state
from profitloom.storage.files import list_names
from profitloom.storage.sinks import publish, write_export
from profitloom.storage.state import StateTable
from profitloom.storage.workspace import (
    iterate,
    materialize,
    shared_folder,
    temporary_tables,
)
from tests.support.comparison import assert_rows_equal, read_csv_report

# Synthetic strings that exercise quoting and escaping.
EDGE_CASE_STRINGS = [
    "a,b",
    'say ""hi"',
    '\\"\\',
    "one\r\ntwo\rthree\n",
    " \tpadded ",
    "午後",
    "#",
    "None",
    "",
]
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def awkward(spark):
    rows = [(text, DST_GAP_TIMESTAMP, 0.1 + 0.2) for text in EDGE_CASE_STRINGS] + [
        (None, None, None)
    ]
    return small_frame(spark, rows, "text string, moment timestamp_ntz, amount double")


def test_csv_export_is_readable_outside_spark(awkward, tmp_path):
    records = read_csv_report(Path(write_export(awkward, str(tmp_path), "table")))
    assert sorted(record["text"] for record in records) == sorted(
        [*EDGE_CASE_STRINGS, ""]
    )
    assert {record["moment"] for record in records} == {"2024-03-10T02:30:00", ""}


def test_json_export_preserves_nulls_and_unicode(awkward, tmp_path):
    part_files = Path(write_export(awkward, str(tmp_path), "table", "json")).glob(
        "part-*"
    )
    content = "".join(path.read_text(encoding="utf-8") for path in part_files)
    records = [json.loads(line) for line in content.splitlines()]
    assert {"text": None, "moment": None, "amount": None} in records
    assert {"text": "", "moment": "2024-03-10T02:30:00", "amount": 0.1 + 0.2} in records
    assert "午後" in content


def test_publish_overwrites_only_target_report(spark, awkward, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    publish(spark.range(5), "report", str(tmp_path))
    assert_rows_equal(publish(awkward, "report", str(tmp_path)), awkward.collect())
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_cleanup_removes_only_tables_created_in_scope(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3), "outside"))
    with temporary_tables(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3), "inside"))
        assert scoped_file.is_relative_to(shared_folder(spark))
    assert unscoped_file.exists() and not scoped_file.exists()


def count_tables_with_label(spark, label):
    return len(
        list(Path(urlparse(shared_folder(spark)).path).glob(f"profitloom/{label}-*"))
    )


def test_iterate_retains_only_latest_intermediate_table(spark):
    table_counts = []

    def has_converged(rows):
        table_counts.append(count_tables_with_label(spark, "counter"))
        return rows.first().id == 3

    def increment(rows):
        return rows.selectExpr("id + 1 AS id")

    with temporary_tables(spark):
        assert_rows_equal(
            iterate(spark.range(1), increment, has_converged, "counter"), [(3,)]
        )
    assert table_counts == [1, 1, 1, 1]
    assert count_tables_with_label(spark, "counter") == 0


def test_cleanup_removes_table_after_failed_write(spark):
    failing_df = spark.range(1).select(
        raise_error("stopped for the test").cast("int").alias("id")
    )
    with pytest.raises(PySparkException), temporary_tables(spark):
        materialize(failing_df, "unfinished")
    assert count_tables_with_label(spark, "unfinished") == 0


def test_cleanup_removes_tables_created_by_concurrent_actions(spark):
    with temporary_tables(spark):
        run_concurrently(spark, [lambda: materialize(spark.range(3), "threaded")] * 2)
        assert count_tables_with_label(spark, "threaded") == 2
    assert count_tables_with_label(spark, "threaded") == 0


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def changes(spark, **amounts):
    return small_frame(spark, list(amounts.items()), "key string, amount bigint")


@pytest.mark.parametrize("max_changes", [0, 2])
def test_replayed_batch_is_not_double_counted(spark, tmp_path, max_changes):
    table = StateTable(spark, str(tmp_path), add_up, max_changes)
    for batch_id in range(5):
        table.merge(changes(spark, a=1, abandoned=1), batch_id)
        table.merge(changes(spark, a=1, b=batch_id), batch_id)
    assert table.next_batch() == 5
    assert_rows_equal(table.read(), [("a", 5), ("b", 10)])
    stale_dirs = table.stale_folders()
    active_files = table.read().inputFiles()
    assert stale_dirs and not any(
        stale_dir in file for stale_dir in stale_dirs for file in active_files
    )


def test_batch_lists_only_recent_commit_markers(spark, tmp_path, monkeypatch):
    for version in range(998):
        marker_dir = tmp_path.joinpath("commits", *state._marker_folders(version))
        marker_dir.mkdir(parents=True, exist_ok=True)
        (marker_dir / f"{version:012d}-{version}-full-expired").touch()
    listed_names = set()

    def list_names_spy(session, directory):
        listed_names.update(names := list_names(session, directory))
        return names

    monkeypatch.setattr(state, "list_names", list_names_spy)
    table = StateTable(spark, str(tmp_path), add_up)
    table.replace(changes(spark, a=1))
    for batch_id in (999, 1000):
        table.merge(changes(spark, a=batch_id), batch_id)
    assert table.next_batch() == 1001
    assert_rows_equal(table.read(), [("a", 2000)])
    assert len(listed_names) < 120


def test_top_level_commit_markers_are_treated_as_oldest(spark, tmp_path):
    commit_name = f"{0:012d}-0-full-first"
    changes(spark, a=1).write.parquet(str(tmp_path / "data" / commit_name))
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / commit_name).touch()
    table = StateTable(spark, str(tmp_path), add_up)
    table.merge(changes(spark, a=2), table.next_batch())
    assert table.next_batch() == 2
    assert_rows_equal(table.read(), [("a", 3)])


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), add_up)
    table.merge(changes(spark, a=1), 0)
    amount = when(col("id") < 98, 1).otherwise(raise_error("stopped for the test"))
    failing_df = spark.range(99).select(lit("a").alias("key"), amount.alias("amount"))
    with pytest.raises(PySparkException):
        table.merge(failing_df, 1)
    assert table.next_batch() == 1
    assert_rows_equal(table.read(), [("a", 1)])
