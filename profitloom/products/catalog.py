"""The product dimension and metrics derived solely from the buying team's catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    when,
)

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.functions.numbers import percent, round_half_even, total
from profitloom.functions.text import marker_to_null, strict_flag
from profitloom.operators.columns import nans_to_nulls
from profitloom.operators.joins import with_scalars
from profitloom.operators.ranking import rank_all, row_count_for_share, top_rows


def product_dimension(
    catalog: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Clean the catalog and add the per-unit storage cost until sale and a dead stock flag."""
    inventory_days = col("average_days_in_inventory")
    is_slow_moving = inventory_days > assumptions.dead_stock_days
    is_low_margin = col("gross_margin") < assumptions.dead_stock_margin
    products = nans_to_nulls(catalog).withColumns(
        {
            "color": marker_to_null("color"),
            "eco_friendly": strict_flag("eco_friendly"),
            "inventory_cost_burden": col("storage_cost_per_unit") * inventory_days,
            "is_dead_stock": coalesce(is_slow_moving & is_low_margin, lit(False)),
        }
    )
    return products.withColumnRenamed("gross_margin", "gross_margin_pct")


def dead_stock_summary(products: DataFrame) -> DataFrame:
    """Return one row with the product count and the dead stock count and percentage."""
    counts = products.agg(
        count("*").alias("sku_count"),
        count_if("is_dead_stock").alias("dead_stock_count"),
    )
    return counts.withColumn("dead_stock_pct", percent("dead_stock_count", "sku_count"))


def top_revenue_category(products: DataFrame) -> DataFrame:
    """Return the category with the highest catalog revenue, rounded to cents."""
    category_revenue = (
        products.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(round_half_even(total("total_revenue"), 2).alias("total_revenue"))
    )
    return category_revenue.orderBy(desc("total_revenue"), "category").limit(1)


def most_returned(products: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products with the highest catalog return rate."""
    return_rates = products.select("product_id", "category", "return_rate").dropna(
        subset="return_rate"
    )
    return top_rows(
        return_rates, [desc("return_rate"), "product_id"], top_n, "return_rank"
    )


def storage_margin_quadrants(products: DataFrame) -> DataFrame:
    """Classify each product by storage burden and margin relative to the exact lower medians."""
    measures = ["gross_margin_pct", "inventory_cost_burden"]
    valid_products = products.dropna(subset=measures)

    # Compute both medians from a single ranking: all margins sort before all burdens.
    unpivoted = valid_products.unpivot("product_id", measures, "measure", "value")
    ranking = rank_all(unpivoted, ["measure", "value", "product_id"], "place")
    rows_per_measure = ranking.size // len(measures)
    median_rank = row_count_for_share(rows_per_measure, 0.5)
    medians = ranking.rows.filter(
        col("place").isin(median_rank, rows_per_measure + median_rank)
    ).agg(
        min_by("value", "place").alias("median_margin"),
        max_by("value", "place").alias("median_burden"),
    )

    is_high_cost = col("inventory_cost_burden") > col("median_burden")
    is_low_margin = col("gross_margin_pct") < col("median_margin")
    quadrant = (
        when(is_high_cost & is_low_margin, "dead_weight")
        .when(is_high_cost, "costly")
        .when(is_low_margin, "thin")
    )
    return with_scalars(valid_products, medians).select(
        "product_id",
        "category",
        "inventory_cost_burden",
        "gross_margin_pct",
        quadrant.otherwise("star").alias("quadrant"),
    )
