"""Customer and cohort analytics jobs."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from profitloom.customers import behavior, retention, sales_sources, value
from profitloom.customers.accounts import group_linked_accounts
from profitloom.master.ledger import buyer_lines, valid_lines
from profitloom.sources import Sources, discovery
from profitloom.sources.file_sets import skip_bad_files
from profitloom.storage.sinks import publish, read_export, write_export
from profitloom.storage.workspace import new_folder, temporary_tables

# Set the price column explicitly; inference could mistake a shop's cost price for its selling price.
SHOP_ROLES = MappingProxyType({"price_column": "SellingPrice"})


def _enrich_customers(sources: Sources) -> DataFrame:
    customers = behavior.compute_purchase_behavior(valid_lines(sources.ledger))
    return behavior.with_profiles(customers, sources.profiles)


def customer_purchase_behavior(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
    roles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish each customer's orders, revenue, frequency and cohort from a ledger of any schema."""
    orders = Sources(spark, data_dir, date_formats).discover_orders(**(roles or {}))
    customers = behavior.compute_purchase_behavior(orders.lines)
    return publish(customers, "customer_purchase_behavior", output_dir)


def customer_behavior_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish customer behavior enriched with channel, tier, projected LTV, risk and region."""
    enriched = _enrich_customers(Sources(spark, data_dir))
    return publish(enriched, "customer_behavior_enriched", output_dir)


def customer_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a comparison of the first-order cohorts by size, repeat rate, value and risk."""
    cohorts = behavior.summarize_cohorts(_enrich_customers(Sources(spark, data_dir)))
    return publish(cohorts, "customer_cohorts", output_dir, ["cohort_month"])


def cohort_by_channel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish customer metrics by cohort month and acquisition channel."""
    cohorts = behavior.summarize_cohorts_by_channel(
        _enrich_customers(Sources(spark, data_dir))
    )
    return publish(
        cohorts, "cohort_by_channel", output_dir, behavior.cohort_channel_sort_order()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each first-order cohort."""
    retention_table = retention.build_retention_table(
        valid_lines(Sources(spark, data_dir).ledger)
    )
    return retention_table.orderBy(*retention.COHORT_KEYS)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all cohorts into one retention curve by months since the first order."""
    retention_table = retention.build_retention_table(
        valid_lines(Sources(spark, data_dir).ledger)
    )
    return retention.compute_average_retention_curve(retention_table)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention into one row per cohort and a column for each of its first 24 months."""
    activity = retention.collect_active_months(
        valid_lines(Sources(spark, data_dir).ledger)
    )
    return retention.build_retention_matrix(retention.count_active_by_cohort(activity))


def customer_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly new, retained, reactivated and lapsed customers to explain flat retention."""
    lines = buyer_lines(valid_lines(Sources(spark, data_dir).ledger))
    return retention.compute_monthly_customer_flows(
        retention.collect_active_months(lines)
    )


def customer_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by profit, with cumulative margin to show profit concentration."""
    return value.rank_customers_by_profit(valid_lines(Sources(spark, data_dir).ledger))


def winback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lapsed high-value customers and their top category by revenue."""
    sources = Sources(spark, data_dir)
    return value.find_lapsed_top_customers(
        valid_lines(sources.ledger), sources.profiles
    )


def projected_vs_realized_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lifetime value projected at signup with realized revenue."""
    sources = Sources(spark, data_dir)
    return value.compute_ltv_projection_errors(
        valid_lines(sources.ledger), sources.profiles
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group profiles by shared IP addresses and click ids to detect duplicates and fraud rings."""
    return group_linked_accounts(Sources(spark, data_dir).profiles)


def consolidate_sales_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roles: Mapping[str, str] = SHOP_ROLES,
) -> DataFrame:
    """Write ledger and shop sales to one table, and summarize each customer's sales by source.

    Also write reports of the table and columns read from each shop file, and of skipped files.
    """
    sources = Sources(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "sales")
    with temporary_tables(spark):
        shop_schemas = discovery.with_layouts(sources.shop_databases).drop("file_bytes")
        write_export(
            discovery.choose_order_tables(shop_schemas, **roles),
            output_dir,
            "shop_columns",
        )
        shop_lines = discovery.shop_lines(sources.shop_databases, **roles)
        shop_lines = skip_bad_files(shop_lines, "shop_databases", output_dir)
        sales = sales_sources.union_sales_sources(
            valid_lines(sources.ledger), shop_lines
        )
        path = write_export(sales, output_dir, "sales", "parquet")
    return sales_sources.summarize_sales_by_source(
        read_export(spark, path, sales.schema)
    )
