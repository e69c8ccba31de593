"""Test that hot customer keys are spread across partitions even when skew is hard to detect."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from profitloom.models import queries, returns
from profitloom.operators.joins import lookup
from profitloom.streaming import totals
from profitloom.streaming.feed import LedgerFeed
from tests.support import tables
from tests.support.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")

ORDER_LINE_COUNT = 12_000


def record_largest_task_shares(monkeypatch, module) -> list[float]:
    """Record the fraction of rows in the largest partition for each customer join in the module."""
    shares = []

    def instrumented_join(fact_df, dimension_df, key, **options):
        joined_df = lookup(fact_df, dimension_df, key, **options)
        if key == "customer_id":
            partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
            shares.append(max(partition_sizes.values()) / partition_sizes.total())
        return joined_df

    monkeypatch.setattr(module, "lookup", instrumented_join)
    return shares


def test_stream_started_on_empty_feed_handles_skew(spark, tmp_path, monkeypatch):
    shares = record_largest_task_shares(monkeypatch, totals)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    profiles_df = tables.make_dataframe(
        spark, "customer_profiles", [tables.make_profile_row("CUST-1", channel="Email")]
    )
    live_table = totals.LiveChannelMonths(spark, str(tmp_path / "table"))
    query = live_table.start(
        LedgerFeed(spark, str(feed_dir), interval="100 milliseconds"), profiles_df
    )
    try:
        pq.write_table(
            tables.make_arrow_table(
                "order_ledger", [tables.make_order_line()] * ORDER_LINE_COUNT
            ),
            tmp_path / "new",
        )
        (tmp_path / "new").rename(feed_dir / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        live_table.read(),
        [
            (
                "2024-01",
                "Email",
                1,
                1,
                10.0 * ORDER_LINE_COUNT,
                None,
                10.0 * ORDER_LINE_COUNT,
            )
        ],
    )
    assert max(shares) < 0.25


def test_return_risk_model_handles_hot_key_variants_and_rare_category(
    spark, tmp_path, monkeypatch
):
    shares = record_largest_task_shares(monkeypatch, returns)
    ledger = [
        tables.make_order_line(
            f"app:CUST-1/{n}", category=f"Common {n % 11}", return_flag=int(n % 10 == 0)
        )
        for n in range(ORDER_LINE_COUNT)
    ]
    ledger += [
        tables.make_order_line(category=name, return_flag=1)
        for name in ("Rare", " RARE") * 100
    ]
    ledger += [
        tables.make_order_line(day="2024-03-01", category=name)
        for name in ("Common 1", "New", "rare")
    ]
    data_dir = tables.write_tables(tmp_path, order_ledger=ledger)
    predictions = sorted(
        queries.return_risk_model(spark, data_dir, date(2024, 2, 1)).collect()
    )
    common_prob, unseen_prob, rare_prob = (
        row.return_probability for row in predictions
    )
    assert max(common_prob, unseen_prob) < 0.2 < 0.8 < rare_prob
    assert max(shares) < 0.25
