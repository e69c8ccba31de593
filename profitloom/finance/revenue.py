"""Revenue breakdowns and change analysis over valid order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from profitloom.functions.dates import day_of, month_from_index, month_index
from profitloom.functions.numbers import total
from profitloom.functions.text import normalize_label
from profitloom.operators.joins import salt_hot_keys, with_scalars
from profitloom.operators.sizing import estimate_partition_count
from profitloom.storage.workspace import materialize

CUBE_DIMENSIONS = ("category", "ship_region", "shipping_provider")

# Target compressed input size per partition. The per-order cube cells are far larger in memory.
_CUBE_PARTITION_BYTES = 4 * 2**20

# Gains within this fraction of a series' sum of squares differ only by rounding and count as ties.
_TIE_TOLERANCE = 1e-14


def build_price_volume_bridge(lines_df: DataFrame) -> DataFrame:
    """Decompose monthly revenue change into gained and lost products, volume and price effects."""
    sales_df = (
        lines_df.filter(col("quantity") > 0)
        .dropna(subset=["product_id", "selling_price"])
        .groupBy("product_id", "order_month")
        .agg(F.sum("quantity").alias("units"), F.sum("line_revenue").alias("amount"))
    )
    # Emit each product-month twice: as the current period and as the next month's prior period.
    shifted_df = sales_df.withColumn("ahead", explode(lit([0, 1])))
    month = month_index("order_month") + col("ahead")
    paired_df = shifted_df.groupBy("product_id", month.alias("month")).agg(
        *(
            F.sum(when(col("ahead") == offset, col(measure))).alias(
                f"{prefix}_{measure}"
            )
            for offset, prefix in enumerate(("new", "old"))
            for measure in ("units", "amount")
        )
    )
    new_amount = col("new_amount")
    old_amount = col("old_amount")
    new_price = new_amount / col("new_units")
    old_price = old_amount / col("old_units")
    monthly_df = paired_df.groupBy("month").agg(
        F.sum(new_amount).alias("revenue"),
        total(old_amount).alias("prior_revenue"),
        total(when(old_amount.isNull(), new_amount)).alias("gained_revenue"),
        total(when(new_amount.isNull(), old_amount)).alias("lost_revenue"),
        total((col("new_units") - col("old_units")) * old_price).alias("volume_effect"),
        total((new_price - old_price) * col("new_units")).alias("price_effect"),
    )
    sales_months_df = monthly_df.filter(col("revenue").isNotNull())
    return sales_months_df.select(
        month_from_index("month").alias("order_month"), "*"
    ).drop("month")


def _build_daily_revenue_series(lines_df: DataFrame) -> DataFrame:
    """Return daily revenue per category, zero-filled over all days with a sale in any category.

    The calendar has one entry per day, so it stays small regardless of the number of lines.
    """
    daily_df = lines_df.groupBy("category", day_of("order_date").alias("day")).agg(
        total("line_revenue").alias("revenue")
    )
    daily_df = materialize(
        daily_df.withColumn("category", normalize_label("category")), "daily-revenue"
    )
    categorized_df = daily_df.filter(col("category") != "")
    calendar_df = daily_df.agg(collect_set("day").alias("days"))
    zero_fill_df = with_scalars(
        categorized_df.select("category").distinct(), calendar_df
    ).select("category", explode("days").alias("day"), lit(0.0).alias("revenue"))
    padded_df = categorized_df.unionByName(zero_fill_df)
    return padded_df.groupBy("category", "day").agg(F.sum("revenue").alias("revenue"))


def detect_level_shifts(lines_df: DataFrame, min_days: int = 28) -> DataFrame:
    """Find the change point that best splits each category's daily revenue into two mean levels.

    Minimizing squared error is equivalent to maximizing the length-weighted difference in segment
    means, so running sums score all splits in one pass. Ties go to the earliest day.
    """
    category_window = Window.partitionBy("category")
    before_window = category_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = category_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    splits_df = _build_daily_revenue_series(lines_df).select(
        "category",
        col("day").alias("change_day"),
        avg("revenue").over(before_window).alias("mean_before"),
        avg("revenue").over(after_window).alias("mean_after"),
        count("*").over(before_window).alias("days_before"),
        count("*").over(after_window).alias("days_after"),
        F.sum(col("revenue") ** 2).over(category_window).alias("energy"),
    )
    n_before = col("days_before")
    n_after = col("days_after")
    gain = (
        (col("mean_after") - col("mean_before")) ** 2
        * n_before
        * n_after
        / (n_before + n_after)
    )
    gain_threshold = F.max(gain).over(category_window) - _TIE_TOLERANCE * col("energy")
    return (
        splits_df.filter(least(n_before, n_after) >= min_days)
        .withColumn("is_best", gain >= gain_threshold)
        .filter("is_best")
        .groupBy("category")
        .agg(F.min(struct("change_day", "mean_before", "mean_after")).alias("split"))
        .select("category", "split.*")
    )


def build_margin_cube(lines_df: DataFrame) -> DataFrame:
    """Build a cube of lines, orders, revenue, margin, shipping and returns by `CUBE_DIMENSIONS`.

    ``rolled_up`` is a grouping bitmask with one bit per rolled-up dimension, shown as ``(all)``.

    Lines are repartitioned by order, with a partition count that scales with input size. Each task
    counts its own orders in the eight grouping sets, so the counts are additive. Only hot order
    ids are salted across several tasks and need a distinct count afterwards.
    """
    dimensions = {name: coalesce(name, lit("(none)")) for name in CUBE_DIMENSIONS}
    measures = {
        "revenue": col("line_revenue"),
        "margin": col("line_margin"),
        "shipping_cost": col("shipping_cost"),
        "returned_revenue": when(col("return_flag") == 1, col("line_revenue")),
    }
    salted_df = salt_hot_keys(
        lines_df,
        "order_id",
        ["row_id", *CUBE_DIMENSIONS],
        lambda df: df.withColumns(dimensions | measures),
    )
    num_partitions = estimate_partition_count(
        lines_df,
        _CUBE_PARTITION_BYTES,
        lines_df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = salted_df.withColumn(
        "route", xxhash64("order_id", "salt")
    ).repartition(num_partitions, "route")
    # The next two aggregations include the partition key (route), so they need no extra shuffle.
    order_keys = ("route", "order_id", "salt")
    orders_df = partitioned_df.groupBy(*order_keys, *CUBE_DIMENSIONS).agg(
        count("*").alias("line_count"), *(F.sum(name).alias(name) for name in measures)
    )
    grouping_cols = (
        when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        .otherwise("(all)")
        .alias(name)
        for name, bit in zip(CUBE_DIMENSIONS, (4, 2, 1), strict=True)
    )
    cells_df = (
        orders_df.withColumn("rolled_up", explode(lit(list(range(8)))))
        .groupBy(*order_keys, "rolled_up", *grouping_cols)
        .agg(*(F.sum(name).alias(name) for name in ("line_count", *measures)))
    )
    unsalted_order_count = count(when(col("salt").isNull(), col("order_id")))
    salted_order_count = count_distinct(when(col("salt").isNotNull(), col("order_id")))
    return cells_df.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        F.sum("line_count").alias("line_count"),
        (unsalted_order_count + salted_order_count).alias("order_count"),
        *(total(name).alias(name) for name in measures),
    )


def compute_order_value_distribution(
    lines_df: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Compute the exact mean and maximum and the approximate quantiles of order value per month.

    The quantiles come from a mergeable sketch with a relative rank error of at most
    ``1 / accuracy``.
    """
    orders_df = (
        lines_df.filter(col("order_id").isNotNull())
        .groupBy("order_month", "customer_id", "order_id")
        .agg(total("line_revenue").alias("value"))
    )
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return orders_df.groupBy("order_month").agg(
        count("*").alias("order_count"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        quantiles[0].alias("p50_value"),
        quantiles[1].alias("p90_value"),
        quantiles[2].alias("p99_value"),
    )
