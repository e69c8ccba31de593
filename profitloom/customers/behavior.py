"""Per-customer purchase metrics and cohort summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
)

from profitloom.functions.dates import elapsed_days, month_key
from profitloom.functions.numbers import total
from profitloom.master.ledger import buyer_lines
from profitloom.master.profiles import buyer_ids, buyer_profiles
from profitloom.operators.joins import join_one_to_many, with_scalars

DAYS_PER_MONTH = 30.4


def aggregate_customer_revenue(lines: DataFrame) -> DataFrame:
    """Sum ``revenue`` per customer, using one less shuffle than `aggregate_customer_totals`."""
    return (
        buyer_lines(lines)
        .groupBy("customer_id")
        .agg(total("line_revenue").alias("revenue"))
    )


def aggregate_customer_totals(lines: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, and first and last order date by ``customer_id``.

    A customer's null order ids count as one order. Pre-aggregating by order mitigates skew by
    distributing a high-volume account across all tasks.
    """
    orders = lines.groupBy("customer_id", "order_id").agg(
        F.sum("line_revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        total("revenue").alias("revenue"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def with_days_since_last_order(totals: DataFrame) -> DataFrame:
    """Add the days from each customer's ``last_order_date`` to the latest order date overall.

    The row with a null ``customer_id`` counts toward that latest date and is then dropped.
    """
    with_latest_date = with_scalars(
        totals, totals.agg(F.max("last_order_date").alias("latest"))
    )
    days_idle = elapsed_days("last_order_date", "latest").alias("days_idle")
    return with_latest_date.filter(col("customer_id").isNotNull()).select(
        *totals.columns, days_idle
    )


def with_purchase_metrics(totals: DataFrame) -> DataFrame:
    """Add AOV, purchase frequency, repeat flag and cohort to `aggregate_customer_totals` output."""
    order_count = col("order_count")
    active_days = elapsed_days("first_order_date", "last_order_date") + 1
    active_months = greatest(active_days / DAYS_PER_MONTH, lit(1.0))
    return totals.withColumns(
        {
            "aov": col("revenue") / order_count,
            "purchase_frequency_per_month": order_count / active_months,
            "repeat_customer": order_count > 1,
            "cohort_month": month_key("first_order_date"),
        }
    )


def compute_purchase_behavior(lines: DataFrame) -> DataFrame:
    """Return one row per customer with order totals and purchase metrics."""
    return with_purchase_metrics(aggregate_customer_totals(buyer_lines(lines)))


def with_profiles(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join customers to their profiles, including locked ones, with one row per match."""
    attributes = buyer_profiles(
        profiles,
        acquisition_channel="acq_channel",
        customer_tier="loyalty_tier",
        projected_ltv="projected_ltv",
        modeled_return_risk_pct="return_rate_pct",
        macro_region="macro_region",
    )
    customer_ids = buyer_ids(profiles)
    enriched = join_one_to_many(
        customers,
        attributes,
        "customer_id",
        child_id="profile_key",
        child_keys=customer_ids,
    )
    return enriched.drop("profile_key")


def summarize_cohorts(enriched: DataFrame) -> DataFrame:
    """Compute size and average metrics per cohort. Averages count a customer once per profile."""
    return enriched.groupBy("cohort_month").agg(
        count_distinct("customer_id").alias("customers"),
        avg(100 * col("repeat_customer").cast("int")).alias("repeat_rate_pct"),
        avg("order_count").alias("avg_orders"),
        avg("aov").alias("avg_aov"),
        avg("revenue").alias("avg_revenue"),
        avg("projected_ltv").alias("avg_projected_ltv"),
        avg("modeled_return_risk_pct").alias("avg_modeled_return_risk_pct"),
    )


def summarize_cohorts_by_channel(enriched: DataFrame) -> DataFrame:
    """Compute customer count and average metrics per cohort month and acquisition channel."""
    return (
        enriched.filter(col("acquisition_channel").isNotNull())
        .groupBy("cohort_month", "acquisition_channel")
        .agg(
            count_distinct("customer_id").alias("customers"),
            avg("order_count").alias("avg_orders"),
            avg("revenue").alias("avg_revenue"),
            avg("projected_ltv").alias("avg_projected_ltv"),
        )
    )


def cohort_channel_sort_order() -> list[Column]:
    """Return the sort order for publishing `summarize_cohorts_by_channel` output."""
    return [asc("cohort_month"), desc("customers"), asc("acquisition_channel")]
