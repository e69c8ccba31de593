"""Tests for report behavior beyond the SQL specs: ordering, options, bounds and decisions."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from itertools import product
from random import Random

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.finance.pnl import DuplicateFilingPolicy, aggregate_monthly_filings
from profitloom.finance.revenue import build_margin_cube
from profitloom.marketing import budget
from profitloom.marketing.spend import spend_by_month
from profitloom.master.ledger import standardize_dates, valid_lines
from profitloom.master.profiles import customer_dimension
from profitloom.master.table import build_master_table
from profitloom.operators.columns import small_frame
from profitloom.products import bundles
from profitloom.products.catalog import product_dimension
from profitloom.registry import JOBS
from profitloom.session import session_settings
from profitloom.sources import Sources
from profitloom.specs import get_query_sql
from profitloom.storage import workspace
from tests.support import tables
from tests.support.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
)

CHANNEL_MONTH_SCHEMA = (
    "month_key string, channel string, spend double, new_customers bigint,"
    " avg_projected_ltv double, cac double, ltv_to_cac double"
)
RESPONSE_CURVE_SCHEMA = (
    "channel string, monthly_spend double, monthly_customers double, customer_value double,"
    " elasticity double"
)


def run_specification_query(name, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_query_sql(name)).fetchall()


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("customers_by_channel_month", lambda row: (row.order_month, row.acq_channel)),
        ("sku_performance", lambda row: -row.total_revenue),
        ("cohort_retention", lambda row: (row.cohort_month, row.months_later)),
        ("customer_cohorts", lambda row: row.cohort_month),
        ("cohort_by_channel", lambda row: (row.cohort_month, -row.customers)),
        (
            "channel_cac_ltv",
            lambda row: (row.ltv_to_cac is None, -(row.ltv_to_cac or 0)),
        ),
        ("bottom10_skus", lambda row: row.contribution_proxy),
    ],
)
def test_report_rows_are_sorted(spark, small_dir, name, key):
    sort_keys = [key(row) for row in JOBS[name](spark, small_dir).collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("clean_transactions", "Dropped 2 of 3 ledger rows"),
        ("clean_customers", "Excluded 2 of 4 profiles"),
        ("build_master", "acq_channel is null in 1 of 1 rows"),
    ],
)
def test_cleaning_logs_data_quality_counts(spark, tmp_path, caplog, name, message):
    lock_variants = [{"lock": True}, {"lock": None}, {"lock": False}, {}]
    data_dir = tables.write_tables(
        tmp_path,
        order_ledger=[
            tables.make_order_line(),
            tables.make_order_line(customer=None),
            tables.make_order_line(day="2024-02-30"),
        ],
        customer_profiles=[
            tables.make_profile_row(f"CUST-{n}", channel="Email", **lock)
            for n, lock in enumerate(lock_variants)
        ],
    )
    with caplog.at_level("INFO", "profitloom"):
        JOBS[name](spark, data_dir)
    assert message in caplog.text


def test_parses_custom_date_formats(spark):
    raw_dates = [
        " 17/03/2025",
        "10.03.2024 02:30:00.250",
        "2024-01-05",
        "30/02/2024",
        "03-17-25",
        None,
    ]
    ledger_df = tables.make_dataframe(
        spark, "order_ledger", [tables.make_order_line(day=day) for day in raw_dates]
    )
    lines_df = valid_lines(
        standardize_dates(ledger_df, "dd/MM/yyyy", "dd.MM.yyyy HH:mm:ss.SSS")
    )
    expected = [
        datetime(2025, 3, 17),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 5),
    ]
    assert_rows_equal(lines_df.select("order_date"), zip(expected))


def test_conflicting_master_column_names_are_suffixed(spark, small_dir):
    sources = Sources(spark, small_dir)
    ledger_df = sources.ledger.selectExpr(
        "*", "'till' AS device", "0.5D AS return_rate"
    )
    customers_df = customer_dimension(sources.profiles)
    products_df = product_dimension(sources.catalog)
    master_df = build_master_table(ledger_df, customers_df, products_df)
    assert {"device_customer", "return_rate_sku"} < set(master_df.columns)
    assert_rows_equal(
        master_df.select("device", "return_rate").distinct(), [("till", 0.5)]
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (DuplicateFilingPolicy.SUM_ALL, (200.0, 30, 10)),
        (DuplicateFilingPolicy.SUM_LABOR, (100.0, 30, 5)),
        (DuplicateFilingPolicy.KEEP_FIRST, (100.0, 10, 5)),
    ],
)
def test_duplicate_monthly_filings_follow_policy(spark, policy, expected):
    filing = {"pnl_month": "2024-01", "gross_revenue": 100.0, "warehouse_rent": 5}
    pnl_df = tables.make_dataframe(
        spark, "monthly_pnl", [filing | {"monthly_labor_cost": n} for n in (10, 20)]
    )
    monthly_df = aggregate_monthly_filings(pnl_df, policy)
    assert_rows_equal(
        monthly_df.select("gross_revenue", "monthly_labor_cost", "warehouse_rent"),
        [expected],
    )


def test_spend_pivot_includes_all_channels_by_default(spark):
    channels = ["Email", " Email", "EMAIL", "Spend", "A.b c", None]
    rows = [
        {"spend_month": "2024-01", "channel": name, "ad_spend": 1.0}
        for name in channels
    ]
    (month_row,) = spend_by_month(
        tables.make_dataframe(spark, "marketing_spend", rows)
    ).collect()
    assert list(month_row.asDict().items()) == [
        ("spend_month", "2024-01"),
        ("marketing_spend", 6.0),
        ("marketing_a_b_c", 1.0),
        ("marketing_email", 1.0),
        ("marketing_email_", 2.0),
        ("marketing_spend_", 1.0),
    ]


def test_board_summary_applies_custom_assumptions(spark, small_dir):
    default_summary = JOBS["board_summary"](spark, small_dir).first()
    custom_assumptions = replace(
        DEFAULTS, reallocated_spend_share=0.5, delisted_share=0.0
    )
    custom_summary = JOBS["board_summary"](
        spark, small_dir, assumptions=custom_assumptions
    ).first()
    assert custom_summary.marketing_savings == pytest.approx(
        2 * default_summary.marketing_savings
    )
    assert custom_summary.sku_savings == 0 < default_summary.sku_savings
    with pytest.raises(ValueError, match="delisted_share"):
        Assumptions(delisted_share=20)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_customer_and_order_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx_rows = sorted(JOBS["approx_active_customers"](spark, data_dir).collect())
    exact_rows = sorted(run_specification_query("exact_active_customers", data_dir))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.05, abs=2)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values_by_month = defaultdict(list)
    for month, value in sorted(run_specification_query("order_values", data_dir)):
        values_by_month[month].append(value)
    monthly_rows = JOBS["approx_order_value_quantiles"](spark, data_dir).collect()
    assert sorted(row.order_month for row in monthly_rows) == list(values_by_month)
    for row in monthly_rows:
        values = values_by_month[row.order_month]
        n = len(values)
        assert row[1:4] == pytest.approx((n, sum(values) / n, values[-1]))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = math.floor((quantile - 0.002) * n - 1)
            max_rank = math.ceil((quantile + 0.002) * n + 1)
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


@pytest.mark.parametrize("bulk_lines", [0, 5])
def test_bundles_match_sql_with_bulk_orders(spark, tmp_path, bulk_lines):
    rng = Random(0)
    item_ranges = [range(20), range(15, 40), range(40, 60), range(55, 70)]
    orders = [
        rng.sample(items, len(items) - 2) for items in item_ranges for _ in range(3)
    ]
    orders += [rng.sample(rng.choice(item_ranges), 2) for _ in range(60)]
    orders += [[item] for item in (*range(0, 70, 3), *range(40, 60)) for _ in range(30)]
    data_dir = tables.write_tables(
        tmp_path,
        order_ledger=[
            tables.make_order_line(order_id=str(order_id), product_id=f"P{item}")
            for order_id, items in enumerate(orders)
            for item in items
        ],
        sku_catalog=[
            {
                "product_id": f"P{n}",
                "average_days_in_inventory": 90,
                "gross_margin": rng.random(),
            }
            for n in range(65)
        ],
    )
    sources = Sources(spark, data_dir)
    baskets = bundles.order_baskets(valid_lines(sources.ledger), bulk_lines)
    products_df = product_dimension(sources.catalog)
    partners_df = bundles.dead_stock_partners(baskets, products_df)
    assert_matches_sql(partners_df, get_query_sql("dead_stock_bundles"), data_dir)
    families_df = bundles.product_families(baskets, products_df)
    assert_matches_sql(families_df, get_query_sql("bundle_families"), data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "customer_behavior_enriched",
        "monthly_cac_by_channel",
        "projected_vs_realized_ltv",
    ],
)
def test_reports_handle_profiles_skewed_to_one_customer(spark, tmp_path, name):
    profile_keys = ["CUST-2", *(f"CUST-1_{suffix}" for suffix in range(400))]
    data_dir = tables.write_tables(
        tmp_path,
        order_ledger=[tables.make_order_line(f"CUST-{suffix}") for suffix in (1, 2, 3)],
        customer_profiles=[
            tables.make_profile_row(key, channel="Email", tier="Basic", ltv=n)
            for n, key in enumerate(profile_keys)
        ],
    )
    assert_matches_sql(JOBS[name](spark, data_dir), get_query_sql(name), data_dir)


def make_channel_months(spark, rows):
    """Build monthly metrics from (month, channel, spend, customers) rows with an LTV of 100."""
    metric_rows = []
    for month, channel, spend, customers in rows:
        unit_economics = (
            (100.0, spend / customers, 100 * customers / spend)
            if customers
            else [None] * 3
        )
        metric_rows.append(
            (f"2024-{month:02d}", channel, float(spend), customers, *unit_economics)
        )
    return small_frame(spark, metric_rows, CHANNEL_MONTH_SCHEMA)


def test_elasticity_is_fitted_from_history_or_falls_back_to_prior(spark):
    informative_history = [(n, "clear", n**4, 10 * n) for n in range(1, 7)]
    sparse_history = [(1, "new", 50, 5), (1, "idle", 9, 0), (2, "idle", 7, 0)]
    monthly_df = make_channel_months(spark, informative_history + sparse_history)
    curves_df = budget.fit_response_curves(monthly_df).select(
        "channel", "customer_value", "elasticity"
    )
    assert_rows_equal(
        curves_df, [("clear", 100.0, 0.25), ("new", 100.0, 0.5), ("idle", 0.0, 0.5)]
    )


def test_budget_shifts_match_grid_search_optimum(spark):
    curves = [
        ("costly", 1000.0, 10.0, 100.0, 0.4),
        ("cheap", 400.0, 30.0, 80.0, 0.3),
        ("middling", 400.0, 4.0, 100.0, 0.5),
        ("idle", 200.0, 0.0, 0.0, 0.5),
    ]

    def compute_gain(shifts):
        return sum(
            customers * value * ((1 + 100 * shift / spend) ** elasticity - 1)
            for shift, (_, spend, customers, value, elasticity) in zip(shifts, curves)
        )

    shift_ranges = (
        range(-int(spend // 200), int(spend // 200) + 1) for _, spend, *_ in curves
    )
    max_gain = max(
        compute_gain(shifts) for shifts in product(*shift_ranges) if sum(shifts) == 0
    )
    plan = sorted(
        budget.recommend_budget_shifts(
            small_frame(spark, curves, RESPONSE_CURVE_SCHEMA), steps=20
        ).collect()
    )
    assert (plan[0].from_channel, plan[0].to_channel, plan[0].moved_spend) == (
        "idle",
        "cheap",
        100,
    )
    assert [step.step_no for step in plan] == list(range(1, len(plan) + 1))
    assert plan[-1].cumulative_value_gain == pytest.approx(max_gain)


def test_missing_criteria_in_two_consecutive_months_triggers_action(spark):
    history = [
        (1, 100, 10),
        (2, 200, 20),
        (3, 400, 21),
        (4, 200, 10),
        (5, 100, 10),
        (6, 100, 0),
    ]
    history += [(8, 100, 2), (9, 100, 2), (10, 100, 2)]
    monthly_df = make_channel_months(
        spark, [(month, "Email", *metrics) for month, *metrics in history]
    )
    results_df = budget.evaluate_experiments(
        monthly_df, budget.PassCriteria(baseline_months=1)
    )
    assert_rows_equal(
        results_df.select(
            "month_key", "test_kind", "missed_criteria", "missed_twice", "action"
        ),
        [
            ("2024-02", "ramp", None, False, "continue"),
            ("2024-03", "ramp", "marginal_cac", False, "watch"),
            ("2024-04", "cut", "cac|ltv_to_cac|volume", True, "restore_budget"),
            ("2024-05", "cut", None, False, "continue"),
            ("2024-06", "steady", "efficiency", False, "watch"),
            ("2024-09", "steady", "efficiency", False, "watch"),
            ("2024-10", "steady", "efficiency", True, "pause_channel"),
        ],
    )


def test_budget_readout_normalizes_channel_names(spark, sample_dir):
    readout_df = JOBS["budget_test_readout"](spark, sample_dir)
    assert_rows_equal(readout_df.select("channel").distinct(), zip(DEFAULTS.channels))


def compute_net_changes(spark, curves):
    changes = defaultdict(float)
    for step in budget.recommend_budget_shifts(
        small_frame(spark, curves, RESPONSE_CURVE_SCHEMA)
    ).collect():
        changes[step.from_channel] -= step.moved_spend
        changes[step.to_channel] += step.moved_spend
    return changes


def test_small_efficient_channel_gains_budget(spark):
    curves = [("large", 985.0, 10.0, 100.0, 0.5), ("tiny", 15.0, 15.0, 100.0, 0.5)]
    assert compute_net_changes(spark, curves) == pytest.approx(
        {"large": -7.5, "tiny": 7.5}
    )


def test_reallocates_budget_across_many_equally_funded_channels(spark):
    changes = compute_net_changes(
        spark, [(f"{n:02}", 100.0, float(n), 100.0, 0.5) for n in range(1, 61)]
    )
    # A 50% spend cut loses 29% of customers and a 50% increase gains 22%, so cuts stop at channel 26.
    expected = {f"{n:02}": -50 for n in range(1, 27)} | {
        f"{n:02}": 50 for n in range(35, 61)
    }
    assert changes == pytest.approx(expected)


def test_budget_cuts_are_evaluated_on_blended_metrics(spark):
    history = [(1, "Email", 100, 50), (1, "Podcast", 300, 3), (1, "Video", 300, 3)]
    history += [(2, "Email", 100, 54), (2, "Podcast", 100, 1), (3, "Email", 100, 20)]
    results_df = budget.evaluate_experiments(make_channel_months(spark, history))
    cuts_df = results_df.filter("test_kind = 'cut'")
    assert_rows_equal(
        cuts_df.select(
            "month_key", "channel", "spend", "blended_cac", "missed_criteria"
        ),
        [
            ("2024-02", "Podcast", 100.0, 200 / 55, None),
            ("2024-02", "Video", 0.0, 200 / 55, None),
            ("2024-03", "Podcast", 0.0, 5.0, "volume"),
        ],
    )


def test_spend_pivot_respects_session_pivot_max_values(spark):
    rows = [
        {"spend_month": "2024-01", "channel": f"{n:04}", "ad_spend": 2.0}
        for n in range(1_001)
    ]
    spend_df = tables.make_dataframe(spark, "marketing_spend", rows)
    assert_rows_equal(spend_by_month(spend_df), [("2024-01", 2_002.0, *[2.0] * 1_001)])
    with session_settings(spark, {"spark.sql.pivotMaxValues": "9"}):
        with pytest.raises(ValueError, match="pivotMaxValues"):
            spend_by_month(spend_df)


def test_order_with_many_categories_is_counted_once_per_cube_cell(spark):
    single_line_df = valid_lines(
        tables.make_dataframe(spark, "order_ledger", [tables.make_order_line()])
    )
    lines_df = single_line_df.withColumn(
        "category", explode(sequence(lit(1), lit(100_000)))
    )
    cube_df = build_margin_cube(
        lines_df.withColumn("category", col("category").cast("string"))
    )
    cell_counts_df = cube_df.groupBy(
        col("rolled_up") >= 4, "line_count", "order_count"
    ).count()
    assert_rows_equal(cell_counts_df, [(False, 1, 1, 400_000), (True, 100_000, 1, 4)])


def test_overlapping_bulk_orders_do_not_materialize_pairs(spark, tmp_path):
    rng, scratch_dir = Random(1), tmp_path / "scratch"
    orders = [rng.sample(range(600), 300) for _ in range(20)]
    orders += [rng.sample(range(600, 6_000), 20) for _ in range(200)]
    ledger = [
        tables.make_order_line(order_id=str(order_id), product_id=f"P{item}")
        for order_id, items in enumerate(orders)
        for item in items
    ]
    catalog = [
        {
            "product_id": f"P{n}",
            "average_days_in_inventory": 90,
            "gross_margin": rng.random(),
        }
        for n in range(6_000)
    ]
    data_dir = tables.write_tables(tmp_path, order_ledger=ledger, sku_catalog=catalog)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "shared_folder", lambda _: str(scratch_dir))
        for name in ("dead_stock_bundles", "bundle_families"):
            assert_matches_sql(
                JOBS[name](spark, data_dir), get_query_sql(name), data_dir
            )
    row_counts = [
        ds.dataset(table).count_rows()
        for table in (scratch_dir / "profitloom").iterdir()
    ]
    assert max(row_counts) < len(ledger)
