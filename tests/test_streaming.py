"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import os
import re
import time
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from profitloom.incremental.master import StoredMaster
from profitloom.master.profiles import customer_dimension
from profitloom.master.table import PRODUCT_COLUMNS, build_master_table
from profitloom.products.catalog import product_dimension
from profitloom.sources import Sources
from profitloom.specs import expand_statement, get_query_sql
from profitloom.storage import workspace
from profitloom.storage.state import StateTable
from profitloom.streaming import jobs
from profitloom.streaming.feed import LedgerFeed
from profitloom.streaming.master import LiveMaster
from profitloom.streaming.totals import LiveBuyers, LiveChannelMonths, LiveDailyRevenue
from tests.support import odd_tables, tables
from tests.support.comparison import assert_matches_sql, assert_rows_equal
from tests.support.plans import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def table_dir(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a function that streams randomly ordered rows as three files.

    It injects one failure between the sink write and the checkpoint commit.
    """
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    feed = LedgerFeed(spark, str(feed_dir), files_per_batch=1, state_partitions=3)

    def fail_after(write_fn):
        def wrapper(*args):
            write_fn(*args)
            raise ConnectionError("stopped for the test")

        return wrapper

    def run(start_query, rows=None):
        rows = rows or odd_tables.generate_raw_tables()["order_ledger"]
        Random(0).shuffle(rows)

        def write_input_file(index):
            batch = tables.make_arrow_table("order_ledger", rows[index::3])
            pq.write_table(batch, feed_dir / f"{index}.parquet")

        write_input_file(0)
        start_query(feed).awaitTermination()
        write_input_file(1)
        with monkeypatch.context() as patch:
            patch.setattr(StateTable, "merge", fail_after(StateTable.merge))
            patch.setattr(
                StoredMaster, "write_load", fail_after(StoredMaster.write_load)
            )
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_query(feed).awaitTermination()
        write_input_file(2)
        start_query(feed).awaitTermination()

    return run


def test_master_rows_are_appended_exactly_once(spark, odd_dir, table_dir, replay):
    replay(lambda feed: jobs.follow_master(feed, table_dir, odd_dir))
    master = LiveMaster(spark, table_dir)
    assert_matches_sql(
        master.read().drop("load_id"), get_query_sql("build_master"), odd_dir
    )
    quarantine_sql = "SELECT l.*, reason FROM order_ledger l JOIN $quarantine_invalid_lines USING (row_id)"
    assert_matches_sql(
        master.read_quarantine().drop("load_id"),
        expand_statement(quarantine_sql),
        odd_dir,
    )


def test_streaming_master_uses_zstd_and_prunes_product_columns(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed = LedgerFeed(spark, str(tmp_path / "feed"))
    output_dir = tmp_path / "kept"
    Sources(spark, odd_dir).ledger.write.parquet(feed.folder)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(output_dir))
    jobs.follow_master(feed, str(output_dir), odd_dir).awaitTermination()
    for dir_pattern in (
        "master/rows/*/*",
        "profitloom/customers-*",
        "profitloom/products-*",
    ):
        footers = [
            pq.read_metadata(file)
            for file in output_dir.glob(f"{dir_pattern}/*.parquet")
        ]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }
    products_file = next(output_dir.glob("profitloom/products-*/*.parquet"))
    assert pq.read_schema(products_file).names == ["product_id", *PRODUCT_COLUMNS]


def test_dimension_joins_do_not_shuffle_line_amounts(spark, odd_dir):
    sources = Sources(spark, odd_dir)
    dimensions = customer_dimension(sources.profiles), product_dimension(
        sources.catalog
    )
    plan = get_physical_plan(build_master_table(sources.ledger, *dimensions))
    exchange_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert "transaction_log" in exchange_inputs
    assert not re.findall("line_revenue|line_cogs|line_margin", exchange_inputs)


def test_channel_months_count_distinct_values_across_batches(
    spark, odd_dir, table_dir, replay
):
    replay(lambda feed: jobs.follow_channels(feed, table_dir, odd_dir))
    channel_months_df = LiveChannelMonths(spark, table_dir).read()
    assert_matches_sql(
        channel_months_df, get_query_sql("unrounded_channel_months"), odd_dir
    )


def test_streaming_buyer_totals_match_batch_report(spark, odd_dir, table_dir, replay):
    replay(lambda feed: jobs.follow_buyers(feed, table_dir))
    batch_sql = "SELECT * EXCLUDE (aov, purchase_frequency_per_month) FROM $customer_purchase_behavior"
    assert_matches_sql(
        LiveBuyers(spark, table_dir).read(), expand_statement(batch_sql), odd_dir
    )


def test_redelivered_order_lines_are_deduplicated(spark, table_dir, replay):
    unique_lines = [
        tables.make_order_line(),
        tables.make_order_line(transaction_log=""),
        tables.make_order_line(order_date=" 2024-01-15", return_flag=1),
        tables.make_order_line(
            day="2019-06-01 23:59:59", category=None, quantity=None, return_flag=None
        ),
        tables.make_order_line(customer=None),
    ]
    rows = [line | {"row_id": row_id} for row_id, line in enumerate(unique_lines * 6)]
    original_conf = spark.conf.getAll
    replay(lambda feed: jobs.follow_daily_revenue(feed, table_dir), rows)
    daily_revenue_df = LiveDailyRevenue(spark, table_dir).read()
    expected_late_row = (date(2019, 6, 1), "(none)", 1, 0, 0.0, 0.0, 0)
    assert_rows_equal(
        daily_revenue_df,
        [(date(2024, 1, 15), "Bedding", 3, 3, 30.0, 9.0, 1), expected_late_row],
    )
    assert spark.conf.getAll == original_conf


def test_backfilled_file_with_old_mtime_is_processed(spark, tmp_path, table_dir):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for customer_id, mtime in {"CUST-1": time.time(), "CUST-2": 1e9}.items():
        path = feed_dir / f"{customer_id}.parquet"
        pq.write_table(
            tables.make_arrow_table(
                "order_ledger", [tables.make_order_line(customer_id)]
            ),
            path,
        )
        os.utime(path, (mtime, mtime))
        jobs.follow_buyers(
            LedgerFeed(spark, str(feed_dir)), table_dir
        ).awaitTermination()
    assert LiveBuyers(spark, table_dir).read().count() == 2
