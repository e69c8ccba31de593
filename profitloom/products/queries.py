"""Product analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.finance import pnl
from profitloom.master.ledger import valid_lines
from profitloom.master.profiles import unlocked_customers
from profitloom.operators.joins import with_scalars
from profitloom.products import bundles, catalog, contribution, rate_card, sales
from profitloom.sources import Sources
from profitloom.storage.sinks import publish


def _performance(sources: Sources) -> DataFrame:
    return sales.product_performance(
        valid_lines(sources.ledger),
        unlocked_customers(sources.profiles),
        catalog.product_dimension(sources.catalog),
    )


def clean_skus(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return the cleaned product catalog with per-unit storage burden and a dead stock flag."""
    return catalog.product_dimension(Sources(spark, data_dir).catalog, assumptions)


def clean_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage rate card with categories normalized to match the catalog."""
    return rate_card.normalize_categories(Sources(spark, data_dir).rate_card)


def dead_stock_share(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute the share of catalog products that are both slow-moving and low-margin."""
    return catalog.dead_stock_summary(clean_skus(spark, data_dir, assumptions))


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest catalog revenue."""
    return catalog.top_revenue_category(clean_skus(spark, data_dir))


def high_return_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the highest catalog return rate."""
    return catalog.most_returned(clean_skus(spark, data_dir))


def sku_storage_margin_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as star, costly, thin or dead_weight by storage burden and margin."""
    return catalog.storage_margin_quadrants(clean_skus(spark, data_dir))


def sku_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger totals per product with catalog attributes, sorted by descending revenue."""
    return _performance(Sources(spark, data_dir)).orderBy(
        *sales.performance_sort_order()
    )


def worst_margin_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four sold products with the lowest gross margin, and their total line margin."""
    return sales.lowest_margin_products(_performance(Sources(spark, data_dir)))


def sku_contribution(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute each product's contribution after storage fees and unrecovered returns."""
    sources = Sources(spark, data_dir)
    return contribution.product_contributions(
        sources.catalog, sources.rate_card, assumptions
    )


def bottom10_skus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Publish the risk list: the ten products with the lowest contribution, in ascending order."""
    bottom_skus = contribution.lowest_contributors(
        sku_contribution(spark, data_dir, assumptions)
    )
    return publish(bottom_skus, "bottom10_skus", output_dir, ["risk_rank"])


def bottom_fraction_skus(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """List the delisting candidates that `sku_rationalization` is based on."""
    contributions = sku_contribution(spark, data_dir, assumptions)
    return contribution.delisted_products(contributions, assumptions).rows


def delisting_exposure(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute the margin at risk on products co-purchased with each delisting candidate."""
    lines = valid_lines(Sources(spark, data_dir).ledger)
    return bundles.attached_margins(
        lines, bottom_fraction_skus(spark, data_dir, assumptions)
    )


def sku_rationalization(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Estimate savings and margin uplift from delisting the bottom products (20% by default)."""
    contributions = sku_contribution(spark, data_dir, assumptions)
    savings = contribution.delisting_savings(contributions, assumptions)
    revenue = pnl.sum_net_revenue(
        pnl.aggregate_monthly_filings(Sources(spark, data_dir).pnl)
    )
    uplift = pnl.to_margin_points("total_savings")
    return with_scalars(savings, revenue).withColumn("margin_uplift_pts", uplift)


def sku_savings_scenarios(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute delisting savings for each storage fee level and delisting percentage."""
    contributions = sku_contribution(spark, data_dir, assumptions)
    return contribution.savings_scenarios(contributions, assumptions)


def reconcile_storage_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's catalog storage cost with the vendor's rate card."""
    sources = Sources(spark, data_dir)
    return rate_card.compare_fees(sources.catalog, sources.rate_card)


def reconcile_catalog_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile catalog totals with the ledger, including unknown and unsold products."""
    lines = valid_lines(Sources(spark, data_dir).ledger)
    return sales.compare_catalog_totals(lines, clean_skus(spark, data_dir))


def dead_stock_bundles(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Recommend up to three healthy products to bundle with each dead stock product."""
    baskets = bundles.order_baskets(valid_lines(Sources(spark, data_dir).ledger))
    return bundles.dead_stock_partners(
        baskets, clean_skus(spark, data_dir, assumptions)
    )


def bundle_families(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Group co-purchased products into families and count the dead stock in each."""
    baskets = bundles.order_baskets(valid_lines(Sources(spark, data_dir).ledger))
    return bundles.product_families(baskets, clean_skus(spark, data_dir, assumptions))
