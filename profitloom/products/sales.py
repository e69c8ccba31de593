"""Per-product sales metrics from the ledger, enriched and reconciled with the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    when,
)

from profitloom.functions.numbers import safe_divide, round_half_even, total
from profitloom.master.ledger import valid_return_flag
from profitloom.operators.joins import lookup, full_outer_join
from profitloom.operators.ranking import top_rows
from profitloom.operators.sizing import materialize_for_size_stats

_CATALOG_COLUMNS = (
    "gross_margin_pct",
    "return_rate",
    "storage_cost_per_unit",
    "inventory_cost_burden",
    "is_dead_stock",
)


def performance_sort_order() -> list[Column]:
    """Return the output sort order for `product_performance`."""
    return [desc("total_revenue"), asc("product_id"), asc("category")]


def product_performance(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute master table totals per product and ledger category, with catalog attributes.

    The master table duplicates a line for each profile of its customer. To match that fan-out,
    lines are weighted by a join to only the few duplicate customer ids, and the catalog is joined
    after aggregation. This avoids shuffling the ledger itself.
    """
    duplicate_ids = customers.groupBy("customer_id").count().filter(col("count") > 1)
    keyed_lines = lines.dropna(subset=["product_id", "category"])
    weighted = lookup(
        keyed_lines,
        materialize_for_size_stats(duplicate_ids, "repeated-ids"),
        "customer_id",
        spread_by=["row_id"],
    )
    weight = coalesce("count", lit(1))

    def weighted_sum(column: str) -> Column:
        return total(col(column) * weight)

    priced_line_count = F.sum(when(col("selling_price").isNotNull(), weight))
    totals = weighted.groupBy("product_id", "category").agg(
        round_half_even(weighted_sum("line_revenue"), 2).alias("total_revenue"),
        weighted_sum("quantity").alias("total_units_sold"),
        round_half_even(weighted_sum("line_margin"), 2).alias("total_line_margin"),
        round_half_even(
            safe_divide(weighted_sum("selling_price"), priced_line_count), 2
        ).alias("avg_selling_price"),
        weighted_sum("return_flag").alias("returned_orders"),
        count_distinct("order_id").alias("total_orders"),
    )
    return totals.join(
        products.select("product_id", *_CATALOG_COLUMNS), "product_id", "left"
    )


def lowest_margin_products(performance: DataFrame, top_n: int = 4) -> DataFrame:
    """Return the sold products with the lowest gross margin, and their total line margin."""
    margins = performance.filter(col("gross_margin_pct").isNotNull()).select(
        "product_id", "category", "gross_margin_pct", "total_line_margin"
    )
    return top_rows(
        margins, ["gross_margin_pct", "product_id", "category"], top_n, "margin_rank"
    )


def compare_catalog_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare catalog and ledger revenue, units and returns, keeping unmatched products."""
    catalog_totals = products.select(
        "product_id", "total_revenue", "total_units_sold", "return_rate"
    )
    ledger_totals = (
        lines.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            total("line_revenue").alias("ledger_revenue"),
            total("quantity").alias("ledger_units"),
            avg(valid_return_flag()).alias("ledger_return_rate"),
        )
    )
    return full_outer_join(
        "product_id", catalog=catalog_totals, ledger=ledger_totals
    ).select(
        "product_id",
        "found_in",
        col("total_revenue").alias("catalog_revenue"),
        "ledger_revenue",
        col("total_units_sold").alias("catalog_units"),
        "ledger_units",
        (col("ledger_units") - col("total_units_sold")).alias("units_difference"),
        col("return_rate").alias("catalog_return_rate"),
        "ledger_return_rate",
    )
