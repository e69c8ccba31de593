"""Repeat purchase and revenue predictions for each buyer.

Each model is trained on a snapshot of the buyers taken one horizon before the cutoff, with labels
from their activity up to the cutoff. It then scores a snapshot taken at the cutoff. Later order
lines are used only to provide actual outcomes for evaluation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from profitloom.functions.dates import day_of
from profitloom.functions.numbers import finite_or_null, or_zero, safe_divide, total
from profitloom.master.ledger import buyer_lines
from profitloom.master.profiles import buyer_profiles
from profitloom.models.regression import fit_glm, log_scaled
from profitloom.operators.joins import with_scalars
from profitloom.storage.workspace import materialize

# Prior weight, in visits, for smoothing a buyer's revenue per visit toward the mean across buyers.
_PRIOR_VISITS = 4


def _snapshot_aggregate(as_of: date, horizon_days: int) -> Column:
    """Aggregate a buyer's features and labels as of a date. A visit is a day with an order."""
    days_ago = datediff(lit(as_of.isoformat()), "day")
    is_past = days_ago > 0
    in_horizon = days_ago.between(1 - horizon_days, 0)
    return struct(
        count_if(is_past).alias("visits"),
        count_if(days_ago.between(1, 90)).alias("visits_last_quarter"),
        count_if(days_ago.between(1, 180)).alias("visits_last_half_year"),
        F.min(when(is_past, days_ago)).alias("days_idle"),
        F.max(when(is_past, days_ago)).alias("days_known"),
        total(when(is_past, col("revenue"))).alias("revenue"),
        count_if(in_horizon).alias("future_visits"),
        total(when(in_horizon, col("revenue"))).alias("future_revenue"),
    )


def _snapshots(
    lines: DataFrame, profiles: DataFrame, cutoff: date, horizon_days: int
) -> list[DataFrame]:
    """Build buyer snapshots one horizon before the cutoff and at the cutoff, in a single pass."""
    visits = (
        buyer_lines(lines)
        .groupBy("customer_id", day_of("order_date").alias("day"))
        .agg(F.sum("line_revenue").alias("revenue"))
    )
    snapshots = visits.groupBy("customer_id").agg(
        _snapshot_aggregate(cutoff - timedelta(horizon_days), horizon_days).alias(
            "earlier"
        ),
        _snapshot_aggregate(cutoff, horizon_days).alias("current"),
    )
    profiles_by_buyer = buyer_profiles(profiles, "projected_ltv").groupBy("customer_id")
    buyer_ltv = profiles_by_buyer.agg(F.max("projected_ltv").alias("projected_ltv"))
    materialized = materialize(
        snapshots.join(buyer_ltv, "customer_id", "left"), "standings"
    )
    return [
        materialized.select("customer_id", "projected_ltv", f"{snapshot_col}.*").filter(
            col("visits") > 0
        )
        for snapshot_col in ("earlier", "current")
    ]


def _features() -> list[Column]:
    numeric_columns = (
        "visits",
        "visits_last_quarter",
        "visits_last_half_year",
        "days_idle",
        "days_known",
        "projected_ltv",
    )
    # Expected visits since the last order, at the buyer's historical visit rate.
    days_active = col("days_known") - col("days_idle") + 90
    missed_visits = col("days_idle") * col("visits") / days_active
    return [
        *map(log_scaled, (*numeric_columns, missed_visits)),
        col("projected_ltv").isNull(),
    ]


def predict_repeat_probabilities(
    lines: DataFrame, profiles: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict each existing buyer's reorder probability in the horizon by logistic regression."""
    training_df, scoring_df = _snapshots(lines, profiles, cutoff, horizon_days)
    has_repeat_purchase = col("future_visits") > 0
    probability = fit_glm(training_df, has_repeat_purchase, _features(), "binomial")
    return scoring_df.select(
        "customer_id",
        has_repeat_purchase.alias("bought_again"),
        probability.alias("repeat_probability"),
    )


def forecast_revenue(
    lines: DataFrame, profiles: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Forecast each existing buyer's revenue in the horizon: expected visits * revenue per visit.

    Only the visit count is fitted, using Poisson regression. It is bounded by the horizon length,
    so revenue outliers such as marketplace accounts don't dominate the fit.
    """
    training_df, scoring_df = _snapshots(lines, profiles, cutoff, horizon_days)
    expected_visits = fit_glm(training_df, col("future_visits"), _features(), "poisson")
    past_revenue = greatest(finite_or_null("revenue"), lit(0.0))
    prior_mean = scoring_df.agg(
        or_zero(avg(safe_divide(past_revenue, "visits"))).alias("typical_visit")
    )
    revenue_per_visit = (past_revenue + _PRIOR_VISITS * col("typical_visit")) / (
        col("visits") + _PRIOR_VISITS
    )
    return with_scalars(scoring_df, prior_mean).select(
        "customer_id",
        col("future_revenue").alias("actual_revenue"),
        (least(expected_visits, lit(horizon_days)) * revenue_per_visit).alias(
            "predicted_revenue"
        ),
    )
