"""Reporting pipeline for monthly profit, buyers, cohorts, channels, products and the board summary."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.customers import behavior
from profitloom.finance.board import build_monthly_financials, summarize_savings
from profitloom.marketing.acquisition import channel_efficiency, efficiency_sort_order
from profitloom.plans.delivery import Output, deliver
from profitloom.products.contribution import product_contributions, lowest_contributors
from profitloom.sources import Sources
from profitloom.storage.workspace import materialize, new_folder, temporary_tables


def bi_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    date_formats: Sequence[str] = (),
    roles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish seven reporting tables and the board summary directly from the raw sources.

    The order table and its column roles are inferred and logged, and the summary records the table
    name. Pass ``roles``, such as ``{"price_column": "NetPrice"}``, to override the inference.
    Returns the manifest of the eight outputs. A rerun overwrites all outputs.
    """
    output_dir = output_dir or new_folder(spark, "reporting")
    with temporary_tables(spark):
        outputs = _build_outputs(
            Sources(spark, data_dir, date_formats), assumptions, roles or {}
        )
        return deliver(spark, outputs, output_dir, "reporting").drop("file_format")


def _build_outputs(
    sources: Sources, assumptions: Assumptions, roles: Mapping[str, str]
) -> list[Output]:
    orders = sources.discover_orders(**roles)
    contributions = product_contributions(
        sources.catalog, sources.rate_card, assumptions
    )
    financials = build_monthly_financials(
        sources.pnl, sources.spend, contributions, assumptions.channels
    )
    efficiency = materialize(
        channel_efficiency(sources.spend, sources.profiles), "channels"
    )
    buyers = materialize(behavior.compute_purchase_behavior(orders.lines), "buyers")
    enriched = materialize(
        behavior.with_profiles(buyers, sources.profiles), "enriched-buyers"
    )

    cohorts = behavior.summarize_cohorts(enriched)
    channel_cohorts = behavior.summarize_cohorts_by_channel(enriched)
    summary = summarize_savings(
        sources.pnl, sources.spend, contributions, efficiency, assumptions
    )
    summary = summary.withColumn("order_table", lit(orders.table_name))
    return [
        Output("monthly_merged_table", financials, "ebitda_proxy"),
        Output("customer_purchase_behavior", buyers, "revenue"),
        Output("customer_behavior_enriched", enriched, "projected_ltv"),
        Output("customer_cohorts", cohorts, "customers", ["cohort_month"]),
        Output(
            "cohort_by_channel",
            channel_cohorts,
            "customers",
            behavior.cohort_channel_sort_order(),
        ),
        Output(
            "channel_cac_ltv", efficiency, "total_ad_spend", efficiency_sort_order()
        ),
        Output(
            "bottom10_skus",
            lowest_contributors(contributions),
            "contribution_proxy",
            ["risk_rank"],
        ),
        Output("board_summary", summary, "sku_savings"),
    ]
