"""Test the end-to-end pipelines and the CLI by checking their output files."""

import csv
import gzip
import io
import json

import pytest

from profitloom.cli import main
from profitloom.incremental import StoredRetention
from profitloom.plans.delivery import Output
from profitloom.plans.etl import etl_full_run
from profitloom.plans.reporting import bi_full_run
from profitloom.plans.warehouse import warehouse_load
from profitloom.registry import JOBS, LOADS, STREAMS
from profitloom.sources import Sources
from profitloom.specs import get_query_sql
from profitloom.streaming import LiveChannelMonths
from tests.support.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    read_csv_report,
)


def test_etl_rerun_overwrites_all_outputs(spark, small_dir, odd_dir, tmp_path):
    etl_full_run(spark, small_dir, str(tmp_path))
    manifest_df = etl_full_run(spark, odd_dir, str(tmp_path))
    assert_matches_sql(manifest_df, get_query_sql("etl_full_run"), odd_dir)
    for name, _, row_count, _ in manifest_df.filter("file_format = 'csv'").collect():
        assert len(read_csv_report(tmp_path / f"{name}.csv")) == row_count

    part_files = (tmp_path / "master_transactions.json").glob("part-*")
    json_rows = [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]
    csv_rows = read_csv_report(tmp_path / "master_transactions.csv")
    assert sorted(
        (str(row["row_id"]), row["transaction_log"] or "") for row in json_rows
    ) == sorted((row["row_id"], row["transaction_log"]) for row in csv_rows)
    products = read_csv_report(tmp_path / "analytics_sku_performance.csv")
    revenues = [float(product["total_revenue"]) for product in products]
    assert revenues == sorted(revenues, reverse=True)
    assert len(read_csv_report(tmp_path / "dropped_row_audit.csv")) == 7
    assert len(read_csv_report(tmp_path / "join_quality_report.csv")) == 4


def test_etl_compresses_order_lines_for_large_input(spark, bulky_dir, tmp_path):
    def decompress_parts(name):
        part_files = (tmp_path / name).glob("part-*")
        return [
            io.StringIO(gzip.decompress(part.read_bytes()).decode())
            for part in part_files
        ]

    def get_sorted_logs(records):
        return sorted(
            (int(row["row_id"]), row["transaction_log"] or "") for row in records
        )

    manifest_df = etl_full_run(spark, bulky_dir, str(tmp_path))
    assert_matches_sql(manifest_df, get_query_sql("etl_full_run"), bulky_dir)
    master_logs = get_sorted_logs(JOBS["build_master"](spark, bulky_dir).collect())
    clean_logs = get_sorted_logs(JOBS["clean_transactions"](spark, bulky_dir).collect())
    for name, expected in {
        "master_transactions": master_logs,
        "transactions_clean": clean_logs,
    }.items():
        csv_rows = (
            row
            for part in decompress_parts(f"{name}.csv")
            for row in csv.DictReader(part)
        )
        assert get_sorted_logs(csv_rows) == expected
    json_rows = (
        json.loads(line)
        for part in decompress_parts("master_transactions.json")
        for line in part
    )
    assert get_sorted_logs(json_rows) == master_logs
    assert len(read_csv_report(tmp_path / "etl_manifest.csv")) == 12


def test_etl_rejects_unknown_compression_before_writing(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="compression"):
        etl_full_run(spark, empty_dir, str(tmp_path), compression="zip")
    assert not list(tmp_path.iterdir())


def test_manifest_is_populated_only_after_successful_run(
    spark, small_dir, tmp_path, monkeypatch
):
    original_write = Output.write

    def failing_write(output, output_dir):
        if output.name == "customer_cohorts":
            raise ConnectionError("stopped for the test")
        return original_write(output, output_dir)

    bi_full_run(spark, small_dir, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Output, "write", failing_write)
        bi_full_run(spark, small_dir, str(tmp_path))
    assert read_csv_report(tmp_path / "reporting_manifest.csv") == []

    for name, row_count, _ in bi_full_run(spark, small_dir, str(tmp_path)).collect():
        assert len(read_csv_report(tmp_path / f"{name}.csv")) == row_count
    (summary,) = read_csv_report(tmp_path / "board_summary.csv")
    assert (summary["order_table"], summary["delisted_share"]) == (
        "order_ledger",
        "0.2",
    )


def test_warehouse_is_overwritten_after_interrupted_load(
    spark, small_dir, odd_dir, tmp_path
):
    warehouse_load(spark, small_dir, "retail", str(tmp_path / "the shop's tables"))
    # Dropping the table leaves its data files, simulating a load that failed before registering it.
    spark.sql("DROP TABLE retail.raw_transactions")
    counts_df = warehouse_load(spark, odd_dir, "retail")
    assert_matches_sql(counts_df, get_query_sql("warehouse_load"), odd_dir)
    enriched_df = spark.table("retail.master_transactions_enriched")
    assert_matches_sql(enriched_df, get_query_sql("raw_master"), odd_dir)
    assert [folder.name for folder in tmp_path.iterdir()] == ["the shop's tables"]


def test_warehouse_name_must_be_valid_identifier(spark, small_dir):
    with pytest.raises(ValueError, match="warehouse name"):
        warehouse_load(spark, small_dir, "two words")


@pytest.mark.parametrize(
    "name", ["monthly_merged_table", "customer_purchase_behavior", "bottom10_skus"]
)
def test_report_rerun_overwrites_previous_output(
    spark, small_dir, odd_dir, tmp_path, name
):
    JOBS[name](spark, small_dir, str(tmp_path))
    report_df = JOBS[name](spark, odd_dir, str(tmp_path))
    assert_matches_sql(report_df, get_query_sql(name), odd_dir)
    records = read_csv_report(tmp_path / f"{name}.csv")
    assert (list(records[0]), len(records)) == (report_df.columns, report_df.count())


def test_each_row_is_written_once_as_valid_or_quarantined(
    spark, small_dir, odd_dir, tmp_path
):
    for data_dir in (small_dir, odd_dir):
        JOBS["quarantine_invalid_lines"](spark, data_dir, str(tmp_path))
    ledger_df = Sources(spark, odd_dir).ledger
    valid_df = spark.read.parquet(str(tmp_path / "valid_lines.parquet"))
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    assert rejected_df.columns == [*ledger_df.columns, "reason"]
    written_ids_df = valid_df.select("row_id").union(rejected_df.select("row_id"))
    assert_rows_equal(written_ids_df, ledger_df.select("row_id").collect())


def test_cli_lists_every_job_with_description(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS | LOADS | STREAMS)


@pytest.mark.usefixtures("spark")
def test_cli_runs_batch_job(small_dir, tmp_path):
    path_args = ["--data-dir", small_dir, "--output-dir", str(tmp_path)]
    options = ["--format", "csv", "--assumptions", '{"dead_stock_days": 9999}']
    assert main(["run", "dead_stock_share", *path_args, *options]) == 0
    (result,) = read_csv_report(tmp_path / "dead_stock_share_result.csv")
    assert result["dead_stock_count"] == "0"


def test_cli_runs_incremental_load(spark, small_dir, tmp_path):
    path_args = ["--data-dir", small_dir, "--output-dir", str(tmp_path)]
    assert main(["load", "update_retention", *path_args]) == 0
    stored_df = StoredRetention(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, get_query_sql("cohort_retention"), small_dir)


def test_cli_runs_streaming_job(spark, small_dir, tmp_path):
    feed_dir = str(tmp_path / "feed")
    table_dir = str(tmp_path / "table")
    Sources(spark, small_dir).ledger.write.parquet(feed_dir)
    path_args = ["--feed", feed_dir, "--data-dir", small_dir, "--output-dir", table_dir]
    assert main(["stream", "follow_channels", *path_args, "--partitions", "2"]) == 0
    stored_df = LiveChannelMonths(spark, table_dir).read()
    assert_matches_sql(stored_df, get_query_sql("unrounded_channel_months"), small_dir)


@pytest.mark.usefixtures("spark")
def test_cli_reports_missing_input_and_unsupported_option(tmp_path, caplog, capsys):
    command = [
        "run",
        "spend_mix",
        "--data-dir",
        str(tmp_path),
        "--output-dir",
        str(tmp_path),
    ]
    assert main(command) == 1
    assert "has no marketing_spend.parquet" in caplog.text
    with pytest.raises(SystemExit):
        main([*command, "--cutoff", "2025-01-01"])
    assert "spend_mix takes no --cutoff" in capsys.readouterr().err
