"""ETL pipeline producing seven cleaned tables, the master table and three analytical datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.customers.retention import COHORT_KEYS, build_retention_table
from profitloom.finance.pnl import build_ebitda_waterfall
from profitloom.fulfillment.shifts import monthly_operations
from profitloom.marketing.activity import MONTH_AND_CHANNEL, monthly_activity
from profitloom.marketing.spend import spend_by_month_and_channel
from profitloom.master.ledger import valid_lines
from profitloom.master.profiles import customer_dimension
from profitloom.master.quality import null_counts, source_audit
from profitloom.master.table import build_master_table
from profitloom.plans.delivery import Output, deliver
from profitloom.products.catalog import product_dimension
from profitloom.products.rate_card import normalize_categories
from profitloom.products.sales import performance_sort_order, product_performance
from profitloom.sources import Sources
from profitloom.sources.delimited import parse_shift_lines
from profitloom.storage.sinks import choose_compression
from profitloom.storage.workspace import materialize, new_folder, temporary_tables


def etl_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    date_formats: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Clean all sources, build the master table and publish it with three analytical datasets.

    Returns the manifest of the twelve outputs. Data quality reports on dropped rows and post-join
    null counts are written alongside them. A rerun overwrites all outputs.

    ``compression`` (gzip or none) applies to the three outputs at order line grain.
    By default they are compressed if the ledger is large.
    """
    with temporary_tables(spark):
        outputs, checks = _build_outputs(
            Sources(spark, data_dir, date_formats), assumptions, compression
        )
        return deliver(
            spark, outputs, output_dir or new_folder(spark, "etl"), "etl", **checks
        )


def _build_outputs(
    sources: Sources, assumptions: Assumptions, compression: str | None
) -> tuple[list[Output], dict[str, DataFrame]]:
    # Open every source before processing to fail fast if one is missing.
    order_lines = valid_lines(sources.ledger)
    products = product_dimension(sources.catalog, assumptions)
    operations = monthly_operations(parse_shift_lines(sources.shift_log))
    rate_card = normalize_categories(sources.rate_card)
    pnl = build_ebitda_waterfall(sources.pnl)
    spend = spend_by_month_and_channel(sources.spend)
    codec = choose_compression(sources.ledger, compression)

    # Both tables are reused, so materialize them to parse the JSON and run the joins only once.
    customers = materialize(customer_dimension(sources.profiles), "customers")
    master = materialize(
        build_master_table(sources.ledger, customers, products), "master"
    )

    channel_activity = monthly_activity(master)
    performance = product_performance(order_lines, customers, products)
    retention = build_retention_table(master)
    outputs = [
        Output("master_transactions", master, "line_margin", compression=codec),
        Output(
            "master_transactions",
            master,
            "line_margin",
            file_format="json",
            compression=codec,
        ),
        Output("transactions_clean", order_lines, "line_revenue", compression=codec),
        Output(
            "analytics_customers_by_channel_month",
            channel_activity,
            "total_orders",
            MONTH_AND_CHANNEL,
        ),
        Output(
            "analytics_sku_performance",
            performance,
            "total_units_sold",
            performance_sort_order(),
        ),
        Output(
            "analytics_cohort_retention", retention, "customers_active", COHORT_KEYS
        ),
        Output("customers_clean", customers, "projected_ltv"),
        Output("sku_clean", products, "inventory_cost_burden"),
        Output("pnl_clean", pnl, "ebitda"),
        Output("ops_clean", operations, "total_labor_cost"),
        Output("marketing_clean", spend, "spend"),
        Output("warehouse_clean", rate_card, "monthly_storage_fee_per_unit"),
    ]
    audit = source_audit(sources, customers)
    return outputs, {
        "dropped_row_audit": audit,
        "join_quality_report": null_counts(master),
    }
