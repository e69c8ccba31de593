"""Jobs for marketing spend and acquisition channel analysis."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.customers.behavior import aggregate_customer_revenue, with_profiles
from profitloom.finance import pnl
from profitloom.marketing import acquisition, activity, budget, criteria, spend
from profitloom.master.ledger import valid_lines
from profitloom.master.table import attributed_customers, channel_lines
from profitloom.operators.joins import with_scalars
from profitloom.sources import Sources
from profitloom.storage.sinks import publish, read_export, write_export
from profitloom.storage.workspace import materialize, new_folder


def _monthly_activity(sources: Sources) -> DataFrame:
    lines = channel_lines(sources.ledger, sources.profiles, "projected_ltv")
    return activity.monthly_activity(lines)


def _budget_history(sources: Sources) -> DataFrame:
    """Compute monthly channel efficiency ignoring case, as ``EMAIL`` and ``Email`` share a budget."""
    lines = valid_lines(sources.ledger)
    return acquisition.monthly_efficiency(
        sources.spend, lines, sources.profiles, ignore_case=True
    )


def clean_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend records to one row per month and channel."""
    return spend.spend_by_month_and_channel(Sources(spark, data_dir).spend)


def marketing_pivot(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Pivot monthly spend into a total and one column for each of ``assumptions.channels``."""
    return spend.spend_by_month(Sources(spark, data_dir).spend, assumptions.channels)


def spend_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of total marketing spend."""
    return spend.channel_shares(Sources(spark, data_dir).spend)


def customers_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active customers and their revenue by month and acquisition channel."""
    return _monthly_activity(Sources(spark, data_dir)).orderBy(
        *activity.MONTH_AND_CHANNEL
    )


def channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly channel metrics to one row per channel."""
    return activity.all_time_activity(_monthly_activity(Sources(spark, data_dir)))


def channel_mix_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into customer count, channel mix and spend effects."""
    return activity.decompose_revenue_change(
        _monthly_activity(Sources(spark, data_dir))
    )


def promo_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order value, margin and return rate for orders with and without promo codes."""
    return activity.promotion_metrics(valid_lines(Sources(spark, data_dir).ledger))


def weekly_channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly order value, repeat customers, returns and margin per customer by channel."""
    sources = Sources(spark, data_dir)
    return activity.weekly_scorecard(channel_lines(sources.ledger, sources.profiles))


def repeat_rate_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day repeat purchase rate of new customers by cohort and channel."""
    sources = Sources(spark, data_dir)
    customers = attributed_customers(sources.profiles)
    return activity.early_repeat_rates(valid_lines(sources.ledger), customers, days=30)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches, then estimate distinct customers and orders per period from them."""
    sources = Sources(spark, data_dir)
    lines = channel_lines(sources.ledger, sources.profiles)
    sketches = activity.monthly_sketches(lines)
    output_dir = output_dir or new_folder(spark, "sketches")
    path = write_export(sketches, output_dir, "channel_sketches", "parquet")
    return activity.estimate_distinct_by_period(
        read_export(spark, path, sketches.schema)
    )


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three channels and top three regions by customer profile count."""
    return acquisition.largest_segments(Sources(spark, data_dir).profiles)


def channel_cac_ltv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each channel's customer acquisition cost (CAC) and projected lifetime value (LTV)."""
    sources = Sources(spark, data_dir)
    efficiency = acquisition.channel_efficiency(sources.spend, sources.profiles)
    return publish(
        efficiency, "channel_cac_ltv", output_dir, acquisition.efficiency_sort_order()
    )


def best_worst_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels with the highest and lowest LTV/CAC ratio."""
    sources = Sources(spark, data_dir)
    efficiency = acquisition.channel_efficiency(sources.spend, sources.profiles)
    extremes = budget.best_and_worst_channels(efficiency).unpivot(
        [], ["best", "worst"], "extreme", "found"
    )
    return extremes.dropna().select("extreme", "found.*")


def channel_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent channel labels that prevent joining spend to customers."""
    sources = Sources(spark, data_dir)
    return acquisition.audit_channel_labels(sources.spend, sources.profiles)


def cac_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CAC payback period for each monthly cohort and channel."""
    sources = Sources(spark, data_dir)
    return acquisition.payback_periods(
        sources.spend, valid_lines(sources.ledger), sources.profiles
    )


def monthly_cac_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's monthly CAC from its spend and newly acquired buyers."""
    sources = Sources(spark, data_dir)
    lines = valid_lines(sources.ledger)
    return acquisition.monthly_efficiency(sources.spend, lines, sources.profiles)


def blended_cac_trend(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute monthly blended CAC and the share of customers acquired through efficient channels."""
    return acquisition.blended_efficiency(
        monthly_cac_by_channel(spark, data_dir), assumptions
    )


def marginal_cac_fit(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compare marginal CAC with average CAC for each channel."""
    return acquisition.marginal_costs(
        monthly_cac_by_channel(spark, data_dir), assumptions
    )


def budget_reallocation(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Estimate savings from moving a quarter of the least efficient channel's spend to the best."""
    sources = Sources(spark, data_dir)
    efficiency = acquisition.channel_efficiency(sources.spend, sources.profiles)
    savings = budget.reallocation_savings(efficiency, assumptions)
    revenue = pnl.sum_net_revenue(pnl.aggregate_monthly_filings(sources.pnl))
    uplift = pnl.to_margin_points("marketing_savings").alias("margin_uplift_pts")
    return with_scalars(savings, revenue).select(*savings.columns, uplift)


def reallocation_lift(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Estimate customer and revenue lift from reallocating a fifth of the worst channel's spend."""
    sources = Sources(spark, data_dir)
    efficiency = acquisition.channel_efficiency(sources.spend, sources.profiles)
    buyers = with_profiles(
        aggregate_customer_revenue(valid_lines(sources.ledger)), sources.profiles
    )
    return budget.estimate_trial_lift(efficiency, buyers, assumptions)


def budget_mix_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stepwise plan that reallocates a fixed budget toward the highest marginal value."""
    return budget.recommend_budget_shifts(
        budget.fit_response_curves(_budget_history(Sources(spark, data_dir)))
    )


def budget_test_readout(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Evaluate each channel's budget changes as experiments and recommend follow-up actions."""
    monthly = _budget_history(Sources(spark, data_dir))
    return budget.evaluate_experiments(monthly, assumptions=assumptions)


def portfolio_pass_criteria(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Evaluate portfolio cost, value, volume and margin against month-over-month targets."""
    sources = Sources(spark, data_dir)
    lines = valid_lines(sources.ledger)
    monthly = acquisition.monthly_efficiency(sources.spend, lines, sources.profiles)
    metrics = criteria.portfolio_metrics(
        materialize(monthly, "channel-months"), lines, assumptions
    )
    return criteria.evaluate_targets(
        metrics, "month_key", [], criteria.PORTFOLIO_TARGETS
    )


def channel_quality_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each channel's cohorts against CAC, repeat rate, return risk and margin targets."""
    sources = Sources(spark, data_dir)
    metrics = criteria.channel_metrics(
        sources.spend, valid_lines(sources.ledger), sources.profiles
    )
    return criteria.evaluate_targets(
        metrics, "cohort_month", ["channel"], criteria.CHANNEL_TARGETS
    )
