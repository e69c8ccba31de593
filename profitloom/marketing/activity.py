"""Post-acquisition customer activity metrics by acquisition channel and promotion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    quarter,
    row_number,
    substring,
    timestamp_add,
    to_date,
    when,
)

from profitloom.functions.dates import month_index, month_key, week_start
from profitloom.functions.documents import extract_log_value
from profitloom.functions.numbers import HALF_CENT, safe_divide, round_half_even, total
from profitloom.master.ledger import valid_return_flag
from profitloom.operators.joins import with_scalars
from profitloom.storage.workspace import materialize

MONTH_AND_CHANNEL = ("order_month", "acq_channel")

# 2^14 registers: an HLL sketch takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def monthly_activity(master: DataFrame) -> DataFrame:
    """Aggregate distinct customers and orders, revenue and line-weighted LTV by month and channel."""
    order_count = count_distinct("order_id")
    revenue = total("line_revenue")
    return (
        master.filter(col("acq_channel").isNotNull())
        .groupBy(*MONTH_AND_CHANNEL)
        .agg(
            count_distinct("customer_id").alias("unique_customers"),
            order_count.alias("total_orders"),
            round_half_even(revenue, 2).alias("total_revenue"),
            round_half_even(avg("projected_ltv"), 2).alias("avg_projected_ltv"),
            round_half_even(safe_divide(revenue, order_count), 2).alias(
                "avg_order_value"
            ),
        )
    )


def all_time_activity(monthly: DataFrame) -> DataFrame:
    """Roll up `monthly_activity` by channel. Each customer is counted once per active month."""
    return monthly.groupBy("acq_channel").agg(
        F.sum("unique_customers").alias("customer_months"),
        F.sum("total_revenue").alias("total_revenue"),
        avg("avg_projected_ltv").alias("avg_projected_ltv"),
    )


def decompose_revenue_change(monthly: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change in `monthly_activity` into three effects.

    ``customer_effect`` measures the change in customer count, ``mix_effect`` the shift in channel
    mix at prior-month rates, and ``spend_effect`` the change in customer spend within channels.
    """
    month = month_index("order_month")
    customers = col("unique_customers")
    revenue = col("total_revenue")
    prior_month_window = (
        Window.partitionBy("acq_channel").orderBy(month).rangeBetween(-1, -1)
    )
    expected_revenue = coalesce(
        customers * F.max(revenue / customers).over(prior_month_window), revenue
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("unique_customers", "total_revenue", "expected")
    )
    current = (
        monthly.withColumn("expected", expected_revenue)
        .groupBy("order_month")
        .agg(*sum_exprs)
    )
    current = materialize(current, "monthly-mix")
    prior = current.select(
        (month + 1).alias("next_month"),
        revenue.alias("prior_revenue"),
        (revenue / customers).alias("prior_rate"),
    )
    revenue_at_prior_mix = customers * col("prior_rate")
    return current.join(prior, month == col("next_month")).select(
        "order_month",
        revenue.alias("revenue"),
        "prior_revenue",
        (revenue_at_prior_mix - col("prior_revenue")).alias("customer_effect"),
        (col("expected") - revenue_at_prior_mix).alias("mix_effect"),
        (revenue - col("expected")).alias("spend_effect"),
    )


def promotion_metrics(lines: DataFrame) -> DataFrame:
    """Compute order value, margin and return rate per promo code; a null code is the control group."""
    order_count = count_distinct("order_id")
    revenue = total("line_revenue")
    revenue_with_margin = F.sum(
        when(col("line_margin").isNotNull(), col("line_revenue"))
    )
    with_promo_code = lines.withColumn(
        "promo_code", extract_log_value("transaction_log", "promo")
    )
    return with_promo_code.groupBy("promo_code").agg(
        count("*").alias("line_count"),
        order_count.alias("order_count"),
        revenue.alias("revenue"),
        safe_divide(revenue, order_count).alias("aov"),
        safe_divide(F.sum("line_margin"), revenue_with_margin).alias("margin_rate"),
        avg(valid_return_flag()).alias("return_share"),
    )


def weekly_scorecard(attributed_lines: DataFrame) -> DataFrame:
    """Compute order value, repeat customers, returns and margin per customer by week and channel.

    Grouping sets pre-aggregate the lines to customer and order level in one pass. The window that
    finds a customer's first week therefore holds one row per week, regardless of line count.
    """
    keys = ["week_start", "acq_channel"]
    grouping_sets = [[*keys, "customer_id"], [*keys, "order_id"]]
    pre_aggregated = (
        attributed_lines.withColumn("week_start", week_start("order_date"))
        .groupingSets(grouping_sets, *keys, "customer_id", "order_id")
        .agg(
            total("line_revenue").alias("revenue"),
            total("line_margin").alias("margin"),
            F.sum(valid_return_flag()).alias("returned"),
            count(valid_return_flag()).alias("flagged"),
        )
    )
    first_week = F.min("week_start").over(Window.partitionBy("customer_id", "order_id"))
    is_customer = col("customer_id").isNotNull()

    def sum_customer_rows(col_name: str) -> Column:
        return total(when(is_customer, col(col_name)))

    customer_count = count("customer_id")
    order_count = count("order_id")
    return (
        pre_aggregated.withColumn("seen_before", first_week < col("week_start"))
        .groupBy(*keys)
        .agg(
            customer_count.alias("customers"),
            count_if(is_customer & col("seen_before")).alias("repeat_customers"),
            count_if(is_customer & (col("margin") >= HALF_CENT)).alias(
                "profitable_customers"
            ),
            order_count.alias("order_count"),
            sum_customer_rows("revenue").alias("revenue"),
            sum_customer_rows("margin").alias("margin"),
            safe_divide(sum_customer_rows("revenue"), order_count).alias("aov"),
            safe_divide(sum_customer_rows("margin"), customer_count).alias(
                "margin_per_customer"
            ),
            safe_divide(
                sum_customer_rows("returned"), sum_customer_rows("flagged")
            ).alias("return_share"),
        )
    )


def first_and_repeat_order_dates(lines: DataFrame) -> DataFrame:
    """Return each customer's first two distinct order dates as ``start`` and ``comeback``."""
    order_dates = lines.select("customer_id", "order_date").distinct()
    date_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    # Spark applies this limit in each task before the shuffle, avoiding skew from large accounts.
    first_two = order_dates.withColumn("visit", date_rank).filter(col("visit") <= 2)
    return first_two.groupBy("customer_id").agg(
        F.min("order_date").alias("start"),
        F.max(when(col("visit") == 2, col("order_date"))).alias("comeback"),
    )


def early_repeat_rates(
    lines: DataFrame, customers: DataFrame, days: int = 30
) -> DataFrame:
    """Compute the repeat purchase rate within ``days`` of the first order, by cohort and channel.

    Customers with an incomplete observation window are excluded to avoid biasing the rate downward.
    """
    repeat_cutoff = timestamp_add("DAY", lit(days), "start")
    latest_order_date = lines.agg(F.max("order_date").alias("latest"))
    counts = (
        with_scalars(first_and_repeat_order_dates(lines), latest_order_date)
        .filter(repeat_cutoff <= col("latest"))
        .join(customers.select("customer_id", "acq_channel"), "customer_id")
        .distinct()
        .groupBy(month_key("start").alias("cohort_month"), "acq_channel")
        .agg(
            count("*").alias("eligible_customers"),
            count_if(col("comeback") <= repeat_cutoff).alias("repeat_customers"),
        )
    )
    return counts.withColumn(
        "repeat_rate", safe_divide("repeat_customers", "eligible_customers")
    )


def monthly_sketches(attributed_lines: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of customers and orders by month and channel."""

    def build_sketch(col_name: str) -> Column:
        # HLL sketches ignore empty strings, which are valid IDs here, so prefix every value.
        return hll_sketch_agg(concat(lit("#"), col_name), SKETCH_PRECISION)

    return attributed_lines.groupBy(*MONTH_AND_CHANNEL).agg(
        count("*").alias("line_count"),
        build_sketch("customer_id").alias("customers"),
        build_sketch("order_id").alias("orders"),
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge `monthly_sketches` to estimate distinct counts by month, quarter, year and all time."""
    year = substring("order_month", 1, 4)
    period_labels = {
        "month": col("order_month"),
        "quarter": format_string("%s-Q%d", year, quarter(to_date("order_month"))),
        "year": year,
        "all": lit("all"),
    }
    id_cols = ["acq_channel", "line_count", "customers", "orders"]
    return (
        sketches.withColumns(period_labels)
        .unpivot(id_cols, list(period_labels), "period_kind", "period_label")
        .groupBy("acq_channel", "period_kind", "period_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
    )
