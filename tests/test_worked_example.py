"""Validate reports on a small example dataset against hand-calculated results.

By default, an order line has a unit price of 10, a unit cost of 4, shipping of 2 and a fee of 1.
"""

from datetime import date, datetime, timedelta

import pytest

from profitloom.registry import JOBS
from tests.support import files, tables
from tests.support.tables import make_order_line, make_profile_row

JANUARY = "2024-01"
FEBRUARY = "2024-02"
MARCH = "2024-03"


def make_pnl_row(month, gross_revenue, labor_cost):
    return {
        "pnl_month": month,
        "gross_revenue": gross_revenue,
        "total_cogs": 0.4 * gross_revenue,
        "total_discounts": 0.1 * gross_revenue,
        "total_shipping": 50.0,
        "total_payment_fees": 10.0,
        "actual_net_revenue": 0.8 * gross_revenue,
        "monthly_labor_cost": labor_cost,
        "warehouse_rent": 100,
    }


def make_product_row(product_id, gross_margin, eco_friendly):
    return {
        "product_id": product_id,
        "category": "Bedding",
        "eco_friendly": eco_friendly,
        "total_revenue": 100.0,
        "total_units_sold": 10,
        "gross_margin": gross_margin,
        "average_days_in_inventory": 90,
        "return_rate": 0.1,
        "storage_cost_per_unit": 3.0,
    }


def make_ad_spend_row(month, channel, amount):
    return {"spend_month": month, "channel": channel, "ad_spend": amount}


SHOP_TABLES = {
    "orders (customer, order_date, qty, CostPrice, SellingPrice)": [
        ("CUST-1", "2023-12-24", 2, 1, 5),
        ("CUST-9", "2024-01-01", 1, 1, "junk"),
    ]
}
INPUT_TABLES = {
    "order_ledger": [
        make_order_line(
            "CUST-1", "2024-01-10", order_id="A", product_id="Good", quantity=4
        ),
        make_order_line("CUST-1", "2024-01-10", order_id="A", product_id="Poor"),
        make_order_line("CUST-1", "2024-02-05", order_id=None, product_id="Poor"),
        *[
            make_order_line(
                "CUST-2",
                "2024-02-01",
                order_id="B",
                product_id="Good",
                transaction_log="promo=X",
            )
        ]
        * 2,
        make_order_line(
            " CUST-2", "2024-03-20", order_id="C", product_id=None, return_flag=1
        ),
    ],
    "customer_profiles": [
        make_profile_row(
            "CUST-1",
            channel="Email",
            ltv=60,
            risk=10,
            tier="Gold",
            ip="::1",
            goals=["a", "b"],
        ),
        make_profile_row(
            "CUST-2", channel="Email", ltv=50, risk=20, tier="Gold", ip="::1"
        ),
    ],
    "sku_catalog": [
        make_product_row("Good", 0.8, "yes"),
        make_product_row("Poor", 0.2, "False"),
    ],
    "rate_card": [
        {
            "category": "Bedding",
            "handling_type": "Standard",
            "monthly_storage_fee_per_unit": 6.0,
        }
    ],
    "marketing_spend": [
        make_ad_spend_row(JANUARY, "Email", 20.0),
        make_ad_spend_row(JANUARY, "EMAIL", 5.0),
        make_ad_spend_row(FEBRUARY, "Email", 10.0),
        make_ad_spend_row(MARCH, "Email", 15.0),
    ],
    "monthly_pnl": [
        make_pnl_row(JANUARY, 1e3, 200),
        make_pnl_row(FEBRUARY, 500.0, 300),
        make_pnl_row(JANUARY, 1e3, 50),
    ],
    "ops_log": [
        {"raw_line": f"{month}~Kim~250~100~10~0~0.1~1~1"}
        for month in (JANUARY, FEBRUARY)
    ],
    "shop_databases": [
        {"file_name": "shop.db", "file_bytes": files.build_sqlite_db(SHOP_TABLES)}
    ],
}

_EXPECTED_EXPORT = (
    "row_id acq_channel line_margin is_dead_stock",
    [(1, "Email", 21.0, False), (2, "Email", 3.0, True), (3, "Email", 3.0, True)]
    + [(4, "Email", 3.0, False), (5, "Email", 3.0, False), (6, None, 3.0, None)],
)
EXPECTED_CHANNEL_AND_BUYER_OUTPUTS = {
    "marketing_pivot": (
        "spend_month marketing_spend marketing_email marketing_podcast",
        [
            (JANUARY, 25.0, 20.0, 0.0),
            (FEBRUARY, 10.0, 10.0, 0.0),
            (MARCH, 15.0, 15.0, 0.0),
        ],
    ),
    "weekly_channel_scorecard": (
        "week_start repeat_customers order_count margin aov",
        [
            (date(2024, 1, 8), 0, 1, 24.0, 50.0),
            (date(2024, 1, 29), 0, 1, 6.0, 20.0),
            (date(2024, 2, 5), 1, 0, 3.0, None),
        ],
    ),
    "top_segments": ("", [("channel", 1, "Email", 2)]),
    "monthly_cac_by_channel": (
        "month_key channel cac ltv_to_cac",
        [(JANUARY, "Email", 20.0, 3.0), (JANUARY, "EMAIL", None, None)]
        + [(FEBRUARY, "Email", 10.0, 5.0), (MARCH, "Email", None, None)],
    ),
    "customer_purchase_behavior": (
        "customer_id order_count revenue aov purchase_frequency_per_month cohort_month",
        [
            ("CUST-1", 2, 60.0, 30.0, 2.0, JANUARY),
            ("CUST-2", 2, 30.0, 15.0, 60.8 / 49, FEBRUARY),
        ],
    ),
    "customer_behavior_enriched": (
        "revenue projected_ltv",
        [(60.0, 60.0), (30.0, 50.0)],
    ),
    "customer_cohorts": (
        "",
        [
            (JANUARY, 1, 100.0, 2.0, 30.0, 60.0, 60.0, 10.0),
            (FEBRUARY, 1, 100.0, 2.0, 15.0, 30.0, 50.0, 20.0),
        ],
    ),
    "cohort_by_channel": (
        "",
        [
            (JANUARY, "Email", 1, 2.0, 60.0, 60.0),
            (FEBRUARY, "Email", 1, 2.0, 30.0, 50.0),
        ],
    ),
    "cohort_retention": (
        "cohort_month months_later retention_rate",
        [(JANUARY, 0, 1.0), (JANUARY, 1, 1.0), (FEBRUARY, 0, 1.0), (MARCH, 0, 1.0)],
    ),
    "retention_curve": ("", [(0, 3, 1.0, 1.0), (1, 1, 1.0, 1.0)]),
    "cohort_matrix": (
        "cohort_month month_1 month_2 month_3",
        [
            (JANUARY, 1.0, 0.0, None),
            (FEBRUARY, 0.0, None, None),
            (MARCH, None, None, None),
        ],
    ),
    "customer_reactivation": (
        "",
        [(JANUARY, 1, 1, 0, 0, 0), (FEBRUARY, 2, 1, 1, 0, 0), (MARCH, 1, 0, 1, 0, 1)],
    ),
    "customer_profitability": (
        "",
        [("CUST-1", 3, 2700, True, 1, 2700), ("CUST-2", 3, 900, True, 2, 3600)],
    ),
    "projected_vs_realized_ltv": ("", [("Email", "Gold", 2, 2, 55.0, 45.0, 10.0)]),
    "linked_accounts": (
        "group_key group_size locked_in_group",
        [("usr_profile_CUST-1", 2, 0)] * 2,
    ),
}

# Longer order history: daily sales triple on day 60, and the top customer has only one order.
DAYS = [str(date(2024, 1, 1) + timedelta(offset)) for offset in range(100)]
HISTORY_TABLES = INPUT_TABLES | {
    "order_ledger": [
        *(
            make_order_line(day=day, quantity=1 if offset < 60 else 3)
            for offset, day in enumerate(DAYS)
        ),
        make_order_line("CUST-2", DAYS[0], quantity=500, category=None),
        make_order_line("CUST-3", DAYS[40], category=None),
        make_order_line("CUST-4", "2024-02-30"),
    ],
    "customer_profiles": [
        *(make_profile_row(f"CUST-{i}", channel="Email", ltv=90) for i in (1, 2, 3)),
        make_profile_row("CUST-4", channel="Video", ltv=90),
    ],
    "marketing_spend": [
        make_ad_spend_row(JANUARY, "Email", 20.0),
        make_ad_spend_row(FEBRUARY, "Email", 10.0),
        make_ad_spend_row(JANUARY, "Video", 100.0),
    ],
}
EXPECTED_HISTORY_OUTPUTS = {
    "quarantine_invalid_lines": ("customer_id reason", [("CUST-4", "unreadable_date")]),
    "revenue_step_change": ("", [("bedding", date(2024, 3, 1), 10.0, 30.0)]),
    "winback_targets": ("", [("CUST-2", 500_000, datetime(2024, 1, 1), 99, None)]),
    "marginal_cac_fit": (
        "channel slope marginal_cac average_cac can_scale",
        [("Email", 0.1, 10.0, 10.0, True), ("Video", None, None, None, False)],
    ),
    "budget_reallocation": ("", [("Video", "Email", 25.0, 22.5, 1.875)]),
    "reallocation_lift": (
        "",
        [("Video", "Email", 20.0, 0.2, 2.0, 1.8, 0.09, 0.36, 204.3, 817.2)],
    ),
}


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("history"), **HISTORY_TABLES)


def test_budget_optimization_increases_email_spend_to_cap(spark, history_dir):
    last_step = max(JOBS["budget_mix_optimization"](spark, history_dir).collect())
    assert (last_step.from_channel, last_step.to_channel) == ("Video", "Email")
    actual = (
        last_step.from_spend_after,
        last_step.to_spend_after,
        last_step.cumulative_value_gain,
    )
    assert actual == pytest.approx((92.5, 22.5, 90 * 1.5 * (1.5**0.5 - 1)))
