"""Profit and loss (P&L) reporting jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.finance import board, orders, pnl, revenue
from profitloom.functions.numbers import total
from profitloom.marketing.acquisition import channel_efficiency
from profitloom.master.ledger import valid_lines
from profitloom.operators.joins import materialize_single_row
from profitloom.products.contribution import product_contributions
from profitloom.sources import Sources
from profitloom.sources.delimited import parse_shift_lines
from profitloom.storage.sinks import publish, read_export, write_export
from profitloom.storage.workspace import materialize, new_folder, temporary_tables

log = logging.getLogger(__name__)


def clean_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly EBITDA waterfall and cost rates, summing all filings for each month."""
    return pnl.build_ebitda_waterfall(Sources(spark, data_dir).pnl)


def negative_ebitda_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss-making months and the worst EBITDA margin for each year."""
    return pnl.summarize_losses_by_year(clean_pnl(spark, data_dir))


def cost_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly waterfall from gross revenue to EBITDA, without double-counting revenue."""
    monthly_df = pnl.aggregate_monthly_filings(
        Sources(spark, data_dir).pnl, pnl.DuplicateFilingPolicy.SUM_LABOR
    )
    return pnl.build_yearly_cost_waterfall(monthly_df)


def monthly_operating_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating profit from each month's first filing, with the month's filing count."""
    return pnl.compute_operating_profit(
        pnl.aggregate_monthly_filings(Sources(spark, data_dir).pnl)
    )


def best_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the highest and lowest operating profit."""
    return pnl.find_best_and_worst_months(monthly_operating_profit(spark, data_dir))


def monthly_merged_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Publish the monthly profit after marketing spend and allocated storage cost."""
    sources = Sources(spark, data_dir)
    contributions_df = product_contributions(
        sources.catalog, sources.rate_card, assumptions
    )
    financials_df = board.build_monthly_financials(
        sources.pnl, sources.spend, contributions_df, assumptions.channels
    )
    return publish(financials_df, "monthly_merged_table", output_dir)


def period_ebitda(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return net revenue and profit after marketing and storage, totaled over all filed months."""
    sources = Sources(spark, data_dir)
    contributions_df = product_contributions(
        sources.catalog, sources.rate_card, assumptions
    )
    financials_df = board.build_monthly_financials(
        sources.pnl, sources.spend, contributions_df, channels=()
    )
    return pnl.aggregate_period_totals(financials_df)


def board_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Publish period profit and the two savings levers. Only the export includes assumptions."""
    sources = Sources(spark, data_dir)
    contributions_df = product_contributions(
        sources.catalog, sources.rate_card, assumptions
    )
    efficiency_df = channel_efficiency(sources.spend, sources.profiles)
    with temporary_tables(spark):
        inputs = (sources.pnl, sources.spend, contributions_df, efficiency_df)
        summary_df = materialize_single_row(
            board.summarize_savings(*inputs, assumptions)
        )
    return publish(summary_df, "board_summary", output_dir).drop(
        *board.REPORTED_ASSUMPTIONS
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of headline profit, catalog and customer KPIs."""
    sources = Sources(spark, data_dir)
    return board.compute_headline_kpis(sources.pnl, sources.catalog, sources.profiles)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into assortment, volume and price effects."""
    return revenue.build_price_volume_bridge(
        valid_lines(Sources(spark, data_dir).ledger)
    )


def revenue_step_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point in each category's daily revenue."""
    return revenue.detect_level_shifts(valid_lines(Sources(spark, data_dir).ledger))


def margin_and_returns_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, margin, shipping and returns by category, region and carrier."""
    return revenue.build_margin_cube(valid_lines(Sources(spark, data_dir).ledger))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly order value distribution, to show if large orders inflate the mean."""
    return revenue.compute_order_value_distribution(
        valid_lines(Sources(spark, data_dir).ledger)
    )


def order_economics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each order's size, revenue and margin, with eco-packing and sign-off flags."""
    sources = Sources(spark, data_dir)
    null_order_id_count = valid_lines(sources.ledger.filter("order_id IS NULL")).count()
    log.info(
        "%d valid lines have no order id and belong to no order", null_order_id_count
    )
    orders_df = orders.aggregate_order_totals(
        valid_lines(sources.ledger), sources.catalog
    )
    path = write_export(
        orders_df, output_dir or new_folder(spark, "orders"), "orders", "parquet"
    )
    return read_export(spark, path, orders_df.schema)


def product_net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's net profit after allocated labor, rent, marketing and storage."""
    sources = Sources(spark, data_dir)
    contributions_df = product_contributions(sources.catalog, sources.rate_card)
    financials_df = board.build_monthly_financials(
        sources.pnl, sources.spend, contributions_df, channels=()
    )
    sales_df = materialize(
        orders.aggregate_monthly_product_sales(valid_lines(sources.ledger)),
        "product-months",
    )
    overhead_df = materialize(
        orders.compute_monthly_overhead(financials_df, sales_df), "overhead"
    )
    unallocated_df = overhead_df.filter("month_revenue IS NULL")
    month_count, amount = unallocated_df.agg(
        count("*"), sum(map(total, orders.OVERHEAD_COLUMNS))
    ).first()
    log.info(
        "%.2f of overhead in %d filed months had no revenue to be spread over",
        amount,
        month_count,
    )
    return orders.compute_product_net_profit(sales_df, overhead_df)
