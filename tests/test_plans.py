"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from profitloom.registry import QUERIES
from tests.support.plans import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that captures the physical plans of a job's result and all its writes."""
    dataframe_cls = type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget
    write_plans = []

    def recording_writer(df):
        write_plans.append(get_physical_plan(df))
        return original_write_getter(df)

    monkeypatch.setattr(dataframe_cls, "write", property(recording_writer))
    return lambda name: "\n".join(
        [get_physical_plan(QUERIES[name](spark, small_dir)), *write_plans]
    )


def get_ledger_scan_columns(plans):
    """Return the set of columns read by each ledger scan."""
    schemas = re.findall(
        r"order_ledger\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plans
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "name",
    [
        "build_master",
        "board_summary",
        "customer_profitability",
        "dead_stock_bundles",
        "executive_kpis",
        "linked_accounts",
        "next_product_recommendations",
        "parse_transaction_log",
        "revenue_step_change",
        "scan_keyed_json",
        "sku_savings_scenarios",
        "winback_targets",
    ],
)
def test_no_cross_join_forced_broadcast_or_python_udf(plans_of, name):
    assert not re.findall(
        r"Cartesian|NestedLoop|BroadcastExchange|Python|InArrow", plans_of(name)
    )


@pytest.mark.parametrize("name", ["customer_profitability", "bottom_fraction_skus"])
def test_global_ranking_avoids_single_partition_shuffle(plans_of, name):
    assert "SinglePartition" not in plans_of(name)


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("cohort_retention", set()),
        ("monthly_cac_by_channel", set()),
        (
            "customers_by_channel_month",
            {"row_id", "order_id", "quantity", "selling_price"},
        ),
        ("customer_purchase_behavior", {"order_id", "quantity", "selling_price"}),
        ("revenue_bridge", {"product_id", "quantity", "selling_price"}),
        ("winback_targets", {"category", "quantity", "selling_price"}),
    ],
)
def test_ledger_is_scanned_once_with_column_pruning(plans_of, name, needed):
    assert get_ledger_scan_columns(plans_of(name)) == [
        {"customer_id", "order_date", *needed}
    ]


def test_dates_and_profiles_are_parsed_once(plans_of):
    plan = plans_of("customers_by_channel_month")
    assert (
        plan.count("regexp_extract(order_date")
        == plan.count("from_json(StructField")
        == 1
    )
    # The second from_json is a fallback for documents with a type mismatch in the first parse.
    assert plan.count("from_json(") == 2
    assert re.search(
        r"(?s)envelope_misfit\) THEN transform\(.*from_json\(MapType", plan
    )


def test_filters_are_pushed_down(plans_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(quantity,0\)", plans_of("revenue_bridge")
    )


def test_window_group_limit_is_applied_before_shuffle(plans_of):
    assert re.search(r"row_number\(\), 2, Partial", plans_of("repeat_rate_30d"))
