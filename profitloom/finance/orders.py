"""Order-level economics and product profitability after overhead allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from profitloom.functions.numbers import HALF_CENT, total
from profitloom.functions.text import lenient_flag
from profitloom.operators.joins import lookup

APPROVAL_THRESHOLD_UNITS = 3

# Maps each overhead cost to its source column in the monthly financials.
OVERHEAD_COLUMNS = {
    "labor_cost": "monthly_labor_cost",
    "rent_cost": "warehouse_rent",
    "marketing_cost": "marketing_spend",
    "storage_cost": "estimated_warehouse_storage_cost",
}


def aggregate_order_totals(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order. Order ids are reused, so the key includes customer."""
    eco_products = (
        catalog.filter(lenient_flag("eco_friendly")).select("product_id").distinct()
    )
    lines_with_order_id = lines.filter(col("order_id").isNotNull())
    flagged_lines = lookup(
        lines_with_order_id,
        eco_products.withColumn("eco", lit(1)),
        "product_id",
        spread_by=["row_id"],
    )
    units = total(when(col("quantity") > 0, col("quantity")))
    return flagged_lines.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"),
        count("*").alias("line_count"),
        count_distinct("product_id").alias("product_count"),
        units.alias("units"),
        total("line_revenue").alias("revenue"),
        total("shipping_cost").alias("shipping_cost"),
        total("line_margin").alias("margin"),
        (count("eco") > 0).alias("needs_eco_packing"),
        (units > APPROVAL_THRESHOLD_UNITS).alias("needs_signoff"),
    )


def aggregate_monthly_product_sales(lines: DataFrame) -> DataFrame:
    """Sum revenue and margin per product and month, grouping null product ids under ``(none)``."""
    product_id = coalesce("product_id", lit("(none)")).alias("product_id")
    return lines.groupBy(product_id, "order_month").agg(
        total("line_revenue").alias("revenue"), total("line_margin").alias("margin")
    )


def compute_monthly_overhead(financials: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each filed month's `OVERHEAD_COLUMNS` and any ``month_revenue`` to allocate by."""
    monthly_revenue = sales.groupBy("order_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    costs = (
        col(column).cast("double").alias(name)
        for name, column in OVERHEAD_COLUMNS.items()
    )
    overhead = financials.select(col("pnl_month").alias("order_month"), *costs)
    return overhead.join(
        monthly_revenue.filter(col("month_revenue") >= HALF_CENT), "order_month", "left"
    )


def compute_product_net_profit(sales: DataFrame, overhead: DataFrame) -> DataFrame:
    """Compute each product's margin less monthly overhead, allocated pro rata by revenue."""
    allocatable_overhead = overhead.filter(col("month_revenue").isNotNull())
    revenue_share = col("revenue") / col("month_revenue")
    allocated_costs = {
        name: total(revenue_share * col(name)) for name in OVERHEAD_COLUMNS
    }
    return (
        lookup(sales, allocatable_overhead, "order_month", spread_by=["product_id"])
        .groupBy("product_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("margin").alias("margin"),
            *(cost.alias(name) for name, cost in allocated_costs.items()),
            (F.sum("margin") - sum(allocated_costs.values())).alias("net_profit"),
            total(when(revenue_share.isNull(), col("revenue"))).alias(
                "uncosted_revenue"
            ),
        )
    )
