"""Compare customer acquisition cost (CAC) with projected lifetime value (LTV)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    first,
    initcap,
    lit,
    min_by,
    regr_slope,
    row_number,
    when,
)

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.functions.dates import month_index, month_prefix
from profitloom.functions.numbers import (
    HALF_CENT,
    or_zero,
    percent,
    safe_divide,
    round_half_even,
    total,
)
from profitloom.functions.text import normalize_label, strip_to_null
from profitloom.marketing.spend import spend_by_channel, sum_ad_spend
from profitloom.master.ledger import buyer_lines
from profitloom.master.profiles import buyer_profiles, join_buyers
from profitloom.operators.joins import full_outer_join
from profitloom.sources.keyed_json import flatten_profiles

_COHORT_KEYS = ["month_key", "channel"]


def _acquisition_aggregates() -> list[Column]:
    return [
        count_distinct("customer_id").alias("new_customers"),
        avg("projected_ltv").alias("avg_projected_ltv"),
    ]


def _with_unit_economics(channels: DataFrame, spend_col: str) -> DataFrame:
    cac = safe_divide(or_zero(spend_col), "new_customers")
    return channels.withColumns(
        {
            spend_col: or_zero(spend_col),
            "new_customers": or_zero("new_customers"),
            "cac": cac,
            "ltv_to_cac": when(cac > 0, safe_divide("avg_projected_ltv", cac)),
        }
    )


def channel_efficiency(spend: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute all-time CAC and LTV per channel with spend, including signups with no orders."""
    signups = buyer_profiles(profiles, "projected_ltv", channel="acq_channel")
    acquisitions = signups.groupBy("channel").agg(*_acquisition_aggregates())
    channels = spend_by_channel(spend).join(acquisitions, "channel", "left")
    return _with_unit_economics(channels, "total_ad_spend")


def efficiency_sort_order() -> list[Column]:
    """Return the output sort order for `channel_efficiency`."""
    return [desc_nulls_last("ltv_to_cac"), asc("channel")]


def _normalize_channel(ignore_case: bool) -> Column:
    stripped = strip_to_null("channel")
    return initcap(stripped) if ignore_case else stripped


def monthly_budgets(spend: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Aggregate ``spend`` by ``month_key`` and trimmed ``channel``."""
    month = month_prefix(strip_to_null("spend_month")).alias("month_key")
    budgets = spend.groupBy(month, _normalize_channel(ignore_case).alias("channel"))
    return budgets.agg(sum_ad_spend().alias("spend")).dropna(subset=_COHORT_KEYS)


def channel_signups(
    profiles: DataFrame, *attributes: str, ignore_case: bool = False
) -> DataFrame:
    """Return the profiles that have a ``channel``, keyed by buyer, with the given attributes."""
    flattened = buyer_profiles(profiles, *attributes, channel="acq_channel")
    return flattened.withColumn("channel", _normalize_channel(ignore_case)).dropna(
        subset="channel"
    )


def monthly_efficiency(
    spend: DataFrame, lines: DataFrame, profiles: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Compute CAC and LTV per month and channel, assigning buyers to their first order month."""
    first_order_months = (
        buyer_lines(lines)
        .groupBy("customer_id")
        .agg(F.min("order_month").alias("month_key"))
    )
    signups = channel_signups(profiles, "projected_ltv", ignore_case=ignore_case)
    acquisitions = (
        join_buyers(signups, first_order_months, profiles, "inner")
        .groupBy(*_COHORT_KEYS)
        .agg(*_acquisition_aggregates())
    )
    joined = monthly_budgets(spend, ignore_case).join(
        acquisitions, _COHORT_KEYS, "full"
    )
    return _with_unit_economics(joined, "spend")


def payback_periods(
    spend: DataFrame, lines: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute when each (month, channel) cohort's cumulative margin covers its acquisition spend.

    Unlike LTV to CAC, this is based on actual orders. ``payback_months`` is 0 if the cohort broke
    even in its first month, and null if it hasn't yet. Channels are matched case-insensitively.
    """
    monthly_margins = (
        buyer_lines(lines)
        .groupBy("customer_id", "order_month")
        .agg(total("line_margin").alias("margin"))
        .withColumn(
            "month_key", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_age = month_index("order_month") - month_index("month_key")
    customer_channels = (
        channel_signups(profiles, ignore_case=True).drop("profile_key").distinct()
    )
    cohorts = (
        monthly_margins.join(customer_channels, "customer_id")
        .groupBy(*_COHORT_KEYS, cohort_age.alias("age"))
        .agg(count("*").alias("buyers"), F.sum("margin").alias("margin"))
        .withColumn(
            "earned",
            F.sum("margin").over(Window.partitionBy(*_COHORT_KEYS).orderBy("age")),
        )
    )
    positive_spend = monthly_budgets(spend, ignore_case=True).filter(
        col("spend") >= HALF_CENT
    )
    return (
        positive_spend.join(cohorts, _COHORT_KEYS, "left")
        .groupBy(*_COHORT_KEYS)
        .agg(
            F.max("spend").alias("spend"),
            or_zero(min_by("buyers", "age")).alias("new_customers"),
            total("margin").alias("margin_to_date"),
            safe_divide(total("margin"), F.max("spend")).alias("margin_to_spend"),
            F.min(when(col("earned") >= col("spend"), col("age"))).alias(
                "payback_months"
            ),
        )
    )


def blended_efficiency(
    monthly: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute monthly blended CAC and the count and share of buyers from efficient channels."""
    is_efficient = col("ltv_to_cac") > assumptions.efficient_ltv_to_cac
    customers = total("new_customers")
    efficient_customers = total(when(is_efficient, col("new_customers")))
    return monthly.groupBy("month_key").agg(
        total("spend").alias("spend"),
        customers.alias("new_customers"),
        safe_divide(total("spend"), customers).alias("blended_cac"),
        efficient_customers.alias("efficient_customers"),
        percent(efficient_customers, customers).alias("efficient_share_pct"),
    )


def marginal_costs(
    monthly: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Estimate each channel's marginal CAC by linear regression over its months with spend."""

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    spend = col("spend")
    customers = col("new_customers")
    fitted_slope = when(
        has_variance(customers), regr_slope(customers, spend)
    ).otherwise(0.0)
    slope = when(has_variance(round_half_even(spend, 2)), fitted_slope)
    marginal_cac = when(slope > 0, safe_divide(lit(1.0), slope))
    average_cac = safe_divide(F.sum(spend), F.sum(customers))
    can_scale = marginal_cac <= assumptions.scalable_cac_multiple * average_cac
    return (
        monthly.filter(spend >= HALF_CENT)
        .groupBy("channel")
        .agg(
            count("*").alias("month_count"),
            slope.alias("slope"),
            (avg(customers) - slope * avg(spend)).alias("intercept"),
            marginal_cac.alias("marginal_cac"),
            average_cac.alias("average_cac"),
            coalesce(can_scale, lit(False)).alias("can_scale"),
        )
    )


def largest_segments(profiles: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top channels and the top regions by profile count."""
    flattened = flatten_profiles(profiles, channel="acq_channel", region="macro_region")
    segment_counts = (
        flattened.unpivot([], ["channel", "region"], "dimension", "segment")
        .dropna()
        .groupBy("dimension", "segment")
        .agg(count("*").alias("profile_count"))
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        desc("profile_count"), "segment"
    )
    rank = row_number().over(rank_window).alias("segment_rank")
    ranked = segment_counts.select("dimension", rank, "segment", "profile_count")
    return ranked.filter(col("segment_rank") <= top_n)


def audit_channel_labels(spend: DataFrame, profiles: DataFrame) -> DataFrame:
    """List each channel spelling with its usage per source and its most common variant.

    CAC uses this label as the join key between spend and profiles, so a spelling that appears on
    only one side distorts it.
    """
    spend_totals = spend.groupBy("channel").agg(
        count("*").alias("spend_rows"), sum_ad_spend().alias("total_ad_spend")
    )
    signups = flatten_profiles(profiles, channel="acq_channel").groupBy("channel")
    signup_counts = signups.agg(count("*").alias("profile_count"))
    labels = full_outer_join(
        "channel", spend=spend_totals.dropna(), profiles=signup_counts.dropna()
    ).fillna(0)
    usage_count = col("spend_rows") + col("profile_count")
    variant_window = Window.partitionBy(normalize_label("channel")).orderBy(
        usage_count.desc(), "channel"
    )
    return labels.withColumn("usual_spelling", first("channel").over(variant_window))
