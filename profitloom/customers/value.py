"""Customer profitability and lifetime value. Rankings use integer cents so that ties are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, struct, when

from profitloom.customers.behavior import (
    aggregate_customer_revenue,
    with_days_since_last_order,
)
from profitloom.functions.numbers import or_zero, to_cents
from profitloom.master.ledger import buyer_lines, normalize_ids
from profitloom.master.profiles import buyer_profiles, join_buyers
from profitloom.operators.joins import with_scalars
from profitloom.operators.ranking import rank_all, row_count_for_share
from profitloom.storage.workspace import materialize


def rank_customers_by_profit(lines: DataFrame) -> DataFrame:
    """Rank all customers by descending margin and add the cumulative margin."""
    customers = (
        buyer_lines(lines)
        .groupBy("customer_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(to_cents("line_margin")).alias("margin_cents"),
        )
        .withColumn("is_profitable", col("margin_cents") > 0)
    )
    sort_order = [desc("margin_cents"), "customer_id"]
    return rank_all(
        customers,
        sort_order,
        "profit_rank",
        {"cumulative_margin_cents": "margin_cents"},
    ).rows


def _aggregate_spend_with_top_category(lines: DataFrame) -> DataFrame:
    category_spend = (
        normalize_ids(lines)
        .groupBy("customer_id", "category")
        .agg(
            F.sum(to_cents("line_revenue")).alias("cents"),
            F.max("order_date").alias("latest"),
        )
    )
    sort_key = when(col("category").isNotNull(), struct(-col("cents"), "category"))
    return category_spend.groupBy("customer_id").agg(
        F.sum("cents").alias("revenue_cents"),
        F.max("latest").alias("last_order_date"),
        F.min(sort_key)["category"].alias("favorite_category"),
    )


def find_lapsed_top_customers(
    lines: DataFrame,
    profiles: DataFrame,
    top_share: float = 0.2,
    min_days_idle: int = 90,
) -> DataFrame:
    """Return the top spenders, including ties, who are inactive and have no locked profile."""
    customers = with_days_since_last_order(
        materialize(_aggregate_spend_with_top_category(lines), "spending")
    )
    sort_order = [desc("revenue_cents"), "customer_id"]
    ranking = rank_all(
        customers.select("revenue_cents", "customer_id"), sort_order, "place"
    )
    cutoff_row = ranking.rows.filter(
        col("place") == row_count_for_share(ranking.size, top_share)
    )
    locked_ids = (
        buyer_profiles(profiles, "is_locked").filter("is_locked").select("customer_id")
    )
    return (
        with_scalars(customers, cutoff_row.select(col("revenue_cents").alias("bar")))
        .filter(
            (col("revenue_cents") >= col("bar")) & (col("days_idle") >= min_days_idle)
        )
        .join(locked_ids.distinct(), "customer_id", "anti")
        .select(
            "customer_id",
            "revenue_cents",
            "last_order_date",
            "days_idle",
            "favorite_category",
        )
    )


def compute_ltv_projection_errors(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare the lifetime value projected at signup with revenue to date, by channel and tier."""
    signups = buyer_profiles(
        profiles,
        "projected_ltv",
        acquisition_channel="acq_channel",
        customer_tier="loyalty_tier",
    )
    segment_keys = ["acquisition_channel", "customer_tier"]
    realized_revenue = or_zero("revenue")
    complete_signups = signups.dropna(subset=[*segment_keys, "projected_ltv"])
    return (
        join_buyers(
            complete_signups, aggregate_customer_revenue(lines), profiles, "left"
        )
        .groupBy(*segment_keys)
        .agg(
            count("*").alias("profile_count"),
            count("revenue").alias("buying_profiles"),
            avg("projected_ltv").alias("avg_projected_ltv"),
            avg(realized_revenue).alias("avg_realized_revenue"),
            avg(F.abs(col("projected_ltv") - realized_revenue)).alias(
                "mean_absolute_error"
            ),
        )
    )
