"""Single-row summaries of finance, product and marketing metrics for board reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.finance import pnl
from profitloom.functions.numbers import nan_to_null, percent, total
from profitloom.functions.text import lenient_flag
from profitloom.marketing.budget import reallocation_savings
from profitloom.marketing.spend import spend_by_month
from profitloom.operators.concurrency import run_concurrently
from profitloom.operators.joins import materialize_single_row, with_scalars
from profitloom.products.contribution import catalog_metrics, storage_total
from profitloom.sources.keyed_json import flatten_profiles

# Assumptions published alongside the savings estimates that depend on them.
REPORTED_ASSUMPTIONS = (
    "unrecovered_return_share",
    "delisted_share",
    "avoidable_return_loss_share",
    "reallocated_spend_share",
)


def build_monthly_financials(
    filings: DataFrame,
    spend: DataFrame,
    contributions: DataFrame,
    channels: Sequence[str] | None,
) -> DataFrame:
    """Return each month's first filing with its marketing spend, storage cost and EBITDA proxy."""
    monthly_pnl = pnl.aggregate_monthly_filings(filings)
    return pnl.with_ebitda_proxy(
        monthly_pnl, spend_by_month(spend, channels), storage_total(contributions)
    )


def summarize_savings(
    filings: DataFrame,
    spend: DataFrame,
    contributions: DataFrame,
    efficiency: DataFrame,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Summarize period profit, savings from delisting and spend reallocation, and assumptions used.

    ``efficiency`` holds CAC and LTV per channel.
    """
    savings_tasks = [
        lambda: materialize_single_row(catalog_metrics(contributions, assumptions)),
        lambda: materialize_single_row(reallocation_savings(efficiency, assumptions)),
    ]
    product_metrics, marketing_metrics = run_concurrently(
        filings.sparkSession, savings_tasks
    )
    financials = pnl.with_ebitda_proxy(
        pnl.aggregate_monthly_filings(filings),
        spend_by_month(spend, ()),
        product_metrics,
    )
    return with_scalars(
        pnl.aggregate_period_totals(financials), product_metrics, marketing_metrics
    ).select(
        "pnl_months",
        "total_net_revenue",
        "total_ebitda_proxy",
        "ebitda_margin_pct",
        "storage_cost_total",
        col("total_savings").alias("sku_savings"),
        pnl.to_margin_points("total_savings").alias("sku_uplift_pts"),
        "worst_channel",
        "best_channel",
        "marketing_savings",
        pnl.to_margin_points("marketing_savings").alias("marketing_uplift_pts"),
        *(lit(getattr(assumptions, name)).alias(name) for name in REPORTED_ASSUMPTIONS),
    )


def compute_headline_kpis(
    filings: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return a single row of profit, catalog and customer KPIs."""
    profit = total("estimated_operating_profit")
    net_revenue = total("actual_net_revenue")
    pnl_kpis = pnl.compute_operating_profit(pnl.aggregate_monthly_filings(filings)).agg(
        count("*").alias("pnl_months_clean"),
        count_if(col("source_rows_for_month") > 1).alias("duplicate_months"),
        total("gross_revenue").alias("total_gross_revenue"),
        net_revenue.alias("total_net_revenue"),
        profit.alias("estimated_operating_profit"),
        percent(profit, net_revenue).alias("estimated_operating_margin_pct"),
    )
    revenue = nan_to_null("total_revenue")
    eco_revenue = when(lenient_flag("eco_friendly"), revenue)
    product_kpis = catalog.agg(
        count("*").alias("sku_rows"),
        total(revenue).alias("sku_total_revenue"),
        total("total_units_sold").alias("sku_total_units"),
        percent(total(eco_revenue), total(revenue)).alias("eco_revenue_share_pct"),
    )
    customer_kpis = flatten_profiles(
        profiles, "projected_ltv", "return_rate_pct", "is_fraud"
    ).agg(
        count("*").alias("profile_count"),
        avg("projected_ltv").alias("avg_projected_ltv"),
        avg("return_rate_pct").alias("avg_modeled_return_risk_pct"),
        count_if("is_fraud").alias("fraud_locked_profiles"),
    )
    filing_count = filings.agg(count("*").alias("pnl_rows_raw"))
    return with_scalars(filing_count, pnl_kpis, product_kpis, customer_kpis)
