"""Evaluation of marketing metrics against month-over-month targets."""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    timestamp_add,
    when,
)

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.functions.dates import is_calendar_month, month_index, month_key
from profitloom.functions.numbers import (
    HALF_CENT,
    or_zero,
    safe_divide,
    round_half_even,
    total,
)
from profitloom.marketing.acquisition import (
    blended_efficiency,
    channel_signups,
    monthly_budgets,
)
from profitloom.marketing.activity import first_and_repeat_order_dates
from profitloom.master.ledger import buyer_lines
from profitloom.operators.joins import with_scalars


class Target(NamedTuple):
    """The required relative month-over-month change for a metric."""

    compare: Callable[[Column, float], Column]
    change: float


PORTFOLIO_TARGETS = {
    "blended_cac": Target(operator.le, -0.12),
    "blended_ltv_to_cac": Target(operator.ge, 0.20),
    "new_customers": Target(operator.ge, -0.05),
    "profitable_share": Target(operator.ge, 0.15),
    "margin_per_customer": Target(operator.ge, 0.08),
}
CHANNEL_TARGETS = {
    "cac": Target(operator.le, -0.25),
    "repeat_30d": Target(operator.ge, 0.10),
    "return_risk": Target(operator.le, -0.10),
    "net_margin": Target(operator.gt, 0.0),
}


def evaluate_targets(
    metrics: DataFrame,
    month_col: str,
    keys: Sequence[str],
    targets: Mapping[str, Target],
) -> DataFrame:
    """Unpivot the metric columns to one row per ``criterion`` and check each against its target.

    ``passed`` is null if the change is undefined. ``missed_twice`` flags two consecutive failures.
    """
    metric_cols = (col(name).cast("double") for name in targets)
    valid_months = metrics.filter(is_calendar_month(month_col)).select(
        month_col, *keys, *metric_cols
    )
    unpivoted = valid_months.unpivot(
        [month_col, *keys], list(targets), "criterion", "current_value"
    )
    criterion_window = Window.partitionBy(*keys, "criterion").orderBy(
        month_index(month_col)
    )
    prior_month_window = criterion_window.rangeBetween(-1, -1)
    current = col("current_value")
    prior = col("prior_value")
    change = round_half_even(safe_divide(current - prior, F.abs(prior)), 6)
    checks = (
        when(col("criterion") == name, target.compare(change, target.change))
        for name, target in targets.items()
    )
    failure_count = count_if(~col("passed")).over(criterion_window.rangeBetween(-1, 0))
    return (
        unpivoted.withColumn("prior_value", F.max(current).over(prior_month_window))
        .withColumn("passed", coalesce(*checks))
        .withColumn("missed_twice", failure_count == 2)
    )


def portfolio_metrics(
    monthly: DataFrame, lines: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute the monthly `PORTFOLIO_TARGETS` metrics from CAC and LTV by month and channel."""
    ltv_weight = when(col("avg_projected_ltv").isNotNull(), col("new_customers"))
    ltv = safe_divide(
        F.sum(ltv_weight * col("avg_projected_ltv")), F.sum(ltv_weight)
    ).alias("ltv")
    margin_per_buyer = safe_divide(total("line_margin"), count_distinct("customer_id"))
    lines_by_month = buyer_lines(lines).groupBy(col("order_month").alias("month_key"))
    cac = when(col("spend") >= HALF_CENT, col("blended_cac"))
    return (
        blended_efficiency(monthly, assumptions)
        .join(monthly.groupBy("month_key").agg(ltv), "month_key")
        .join(
            lines_by_month.agg(margin_per_buyer.alias("margin_per_customer")),
            "month_key",
            "left",
        )
        .withColumns(
            {"blended_cac": cac, "blended_ltv_to_cac": safe_divide("ltv", cac)}
        )
        .withColumnRenamed("efficient_share_pct", "profitable_share")
    )


def _new_buyer_metrics(lines: DataFrame, days: int) -> DataFrame:
    """Return each buyer's first order month, that month's ``margin`` and a ``repeated`` flag.

    The flag is null for buyers observed for fewer than ``days`` days.
    """
    purchases = buyer_lines(lines)
    by_buyer_month = purchases.groupBy(
        "customer_id", col("order_month").alias("month_key")
    )
    order_dates = with_scalars(
        first_and_repeat_order_dates(purchases),
        lines.agg(F.max("order_date").alias("latest")),
    )
    repeat_cutoff = timestamp_add("DAY", lit(days), "start")
    repeated = when(
        repeat_cutoff <= col("latest"),
        (col("comeback") <= repeat_cutoff).eqNullSafe(True),
    )
    return order_dates.select(
        "customer_id",
        month_key("start").alias("month_key"),
        repeated.cast("int").alias("repeated"),
    ).join(
        by_buyer_month.agg(total("line_margin").alias("margin")),
        ["customer_id", "month_key"],
    )


def channel_metrics(
    spend: DataFrame, lines: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute `CHANNEL_TARGETS` metrics for each month and lowercased channel with spend or buyers."""
    signups = channel_signups(profiles, "return_rate_pct", ignore_case=True)
    customer_risk = signups.groupBy("customer_id", "channel").agg(
        F.sum("return_rate_pct").alias("risk"), count("return_rate_pct").alias("rated")
    )
    cohorts = customer_risk.join(
        _new_buyer_metrics(lines, days=30), "customer_id"
    ).groupBy("month_key", "channel")
    cohorts = cohorts.agg(
        count("*").alias("new_customers"),
        avg("repeated").alias("repeat_30d"),
        safe_divide(F.sum("risk"), F.sum("rated")).alias("return_risk"),
        F.sum("margin").alias("margin"),
    )
    ad_spend = or_zero(round_half_even("spend", 2))
    joined = monthly_budgets(spend, ignore_case=True).join(
        cohorts, ["month_key", "channel"], "full"
    )
    return joined.select(
        col("month_key").alias("cohort_month"),
        lower("channel").alias("channel"),
        when(ad_spend > 0, safe_divide(ad_spend, "new_customers")).alias("cac"),
        "repeat_30d",
        "return_risk",
        (or_zero("margin") - ad_spend).alias("net_margin"),
    )
