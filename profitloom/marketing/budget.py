"""Channel budget reallocation: impact estimates, optimization and experiment evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    log,
    min_by,
    nullif,
    regr_count,
    regr_slope,
    regr_sxx,
    regr_syy,
    row_number,
    sequence,
    struct,
    when,
)

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.functions.dates import is_calendar_month, month_from_index, month_index
from profitloom.functions.numbers import (
    HALF_CENT,
    EPSILON,
    divide_with_epsilon,
    or_zero,
    safe_divide,
    total,
)
from profitloom.operators.joins import with_scalars
from profitloom.storage.workspace import materialize

NO_CHANNEL = "N/A"

_SUM_COLUMNS = ("spend", "new_customers", "value_won")

# Elasticity prior: 1% more spend acquires 0.5% more customers, with a standard deviation of 0.25.
# Estimates are clamped so that marginal returns are always positive and diminishing.
_PRIOR_ELASTICITY, _PRIOR_SPREAD = 0.5, 0.25
_LOWEST_ELASTICITY = 0.05
_HIGHEST_ELASTICITY = 0.95


def best_and_worst_channels(efficiency: DataFrame) -> DataFrame:
    """Return one row with the ``worst`` and ``best`` channels by LTV/CAC, null if none has a ratio."""
    channel = struct("channel", "total_ad_spend", "cac", "ltv_to_cac")
    return efficiency.filter(col("ltv_to_cac").isNotNull()).agg(
        min_by(channel, struct("ltv_to_cac", "channel")).alias("worst"),
        min_by(channel, struct(-col("ltv_to_cac"), "channel")).alias("best"),
    )


def reallocation_savings(
    efficiency: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return one row with the savings from shifting some acquisition from worst to best channel."""
    moved_spend = assumptions.reallocated_spend_share * or_zero("worst.total_ad_spend")
    cac_reduction = greatest(col("worst.cac") - col("best.cac"), lit(0.0))
    return best_and_worst_channels(efficiency).select(
        coalesce("worst.channel", lit(NO_CHANNEL)).alias("worst_channel"),
        coalesce("best.channel", lit(NO_CHANNEL)).alias("best_channel"),
        moved_spend.alias("moved_spend"),
        (moved_spend * divide_with_epsilon(cac_reduction, "worst.cac")).alias(
            "marketing_savings"
        ),
    )


def estimate_trial_lift(
    efficiency: DataFrame, buyers: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Estimate customer and revenue lift from moving part of the worst channel's spend to the best.

    ``customer_lift`` assumes the best channel's CAC is constant at any volume. The low and high
    estimates scale it down to a realistic range. Returns no rows if no channel has an LTV/CAC ratio.
    """
    moved_spend = assumptions.trial_spend_share * col("worst.total_ad_spend")
    base_volume = safe_divide(moved_spend, "worst.cac")
    trial_volume = safe_divide(moved_spend, "best.cac")
    lift = trial_volume - base_volume
    low_lift = assumptions.low_lift_share * lift
    high_lift = assumptions.high_lift_share * lift
    avg_revenue = buyers.groupBy("acquisition_channel").agg(
        avg("revenue").alias("worth")
    )
    return (
        best_and_worst_channels(efficiency)
        .filter(col("best").isNotNull())
        .join(avg_revenue, col("best.channel") == col("acquisition_channel"), "left")
        .select(
            col("worst.channel").alias("worst_channel"),
            col("best.channel").alias("best_channel"),
            moved_spend.alias("moved_spend"),
            base_volume.alias("customers_if_kept"),
            trial_volume.alias("customers_if_moved"),
            lift.alias("customer_lift"),
            low_lift.alias("low_customers"),
            high_lift.alias("high_customers"),
            (low_lift * col("worth")).alias("low_revenue"),
            (high_lift * col("worth")).alias("high_revenue"),
        )
    )


def fit_response_curves(monthly: DataFrame) -> DataFrame:
    """Compute each channel's paid-month averages and the spend ``elasticity`` of its new customers.

    Elasticity is the slope of a log-log regression on monthly data, shrunk toward a prior according
    to its variance. Channels with no acquisitions are retained so their budget can be reallocated.
    """
    log_spend = log("spend")
    log_customers = log(nullif("new_customers", lit(0)))
    slope = regr_slope(log_customers, log_spend)
    sxx = regr_sxx(log_customers, log_spend)
    residual_ss = regr_syy(log_customers, log_spend) - slope * slope * sxx
    degrees_of_freedom = regr_count(log_customers, log_spend) - 2
    slope_variance = when(
        degrees_of_freedom > 0, safe_divide(residual_ss, degrees_of_freedom * sxx)
    )
    slope_weight = _PRIOR_SPREAD**2 / (_PRIOR_SPREAD**2 + slope_variance)
    elasticity = _PRIOR_ELASTICITY + or_zero(slope_weight * (slope - _PRIOR_ELASTICITY))
    clamped = least(
        greatest(elasticity, lit(_LOWEST_ELASTICITY)), lit(_HIGHEST_ELASTICITY)
    )

    ltv_weight = when(col("avg_projected_ltv").isNotNull(), col("new_customers"))
    weighted_ltv = safe_divide(
        F.sum(col("avg_projected_ltv") * ltv_weight), F.sum(ltv_weight)
    )
    return (
        monthly.filter(col("spend") >= HALF_CENT)
        .groupBy("channel")
        .agg(
            avg("spend").alias("monthly_spend"),
            avg("new_customers").alias("monthly_customers"),
            greatest(weighted_ltv, lit(0.0)).alias("customer_value"),
            clamped.alias("elasticity"),
        )
    )


def _budget_steps(curves: DataFrame, steps: int, max_change: float) -> DataFrame:
    """Build equal spend increments per channel, down (``direction`` -1) and up, with marginal returns."""
    with_max_step = with_scalars(
        curves, curves.agg((total("monthly_spend") / steps).alias("longest"))
    )
    max_delta = max_change * col("monthly_spend")
    num_increments = greatest(ceil(max_delta / col("longest") - EPSILON), lit(1))
    increments = with_max_step.withColumn(
        "rung", explode(sequence(lit(1), num_increments))
    )
    increments = increments.withColumn("direction", explode(lit([-1, 1])))

    def get_spend_scale(index: Column) -> Column:
        return greatest(
            1 + col("direction") * index * max_change / num_increments, lit(0.0)
        )

    scale_after = get_spend_scale(col("rung"))
    scale_before = get_spend_scale(col("rung") - 1)
    response_delta = F.abs(
        F.pow(scale_after, "elasticity") - F.pow(scale_before, "elasticity")
    )
    marginal_customers = (
        col("monthly_customers") * response_delta / (max_delta / num_increments)
    )
    return increments.select(
        "channel",
        "direction",
        "rung",
        (max_delta / num_increments).alias("size"),
        (col("monthly_spend") * scale_before).alias("spend_before"),
        marginal_customers.alias("customers"),
        (marginal_customers * col("customer_value")).alias("value"),
    )


def recommend_budget_shifts(
    curves: DataFrame, steps: int = 100, max_change: float = 0.5
) -> DataFrame:
    """Recommend monthly budget shifts that increase lifetime value, highest marginal gain first.

    Each channel's change is capped at ``max_change`` of its spend to avoid extrapolating its curve.
    That range is split into increments of at most 1/``steps`` of the total budget, with at least one
    per channel. Returns diminish, so greedy matching is optimal: sort decreases by ascending
    marginal value and increases by descending marginal value, then pair them while the gain is
    positive. A step ends at each increment boundary in either sequence.
    """
    if not 0 < max_change <= 1:
        raise ValueError("max_change must be above 0 and at most 1")
    increments = _budget_steps(
        materialize(curves, "response-curves"), steps, max_change
    )
    direction = col("direction")
    value_window = Window.partitionBy(direction).orderBy(
        -direction * col("value"), "channel", "rung"
    )
    with_offsets = increments.withColumn(
        "start", F.sum("size").over(value_window) - col("size")
    )

    # No partitioning is needed: each direction has at most ``steps`` increments plus one per channel.
    offset_window = Window.orderBy("start", "direction")

    def forward_fill(target_direction: int) -> Column:
        increment = when(direction == target_direction, struct(*with_offsets.columns))
        return last(increment, ignorenulls=True).over(offset_window)

    stop = coalesce(lead("start").over(offset_window), col("start") + col("size"))
    pairs = with_offsets.select(
        "start",
        stop.alias("stop"),
        forward_fill(-1).alias("donor"),
        forward_fill(1).alias("taker"),
    )
    source = col("donor")
    target = col("taker")
    stop = col("stop")
    moved_spend = stop - col("start")
    step_window = Window.orderBy("start")
    gain = moved_spend * (target["value"] - source["value"])
    return pairs.filter((moved_spend > EPSILON * stop) & (gain > 0)).select(
        row_number().over(step_window).alias("step_no"),
        source["channel"].alias("from_channel"),
        target["channel"].alias("to_channel"),
        moved_spend.alias("moved_spend"),
        (source["spend_before"] - (stop - source["start"])).alias("from_spend_after"),
        (target["spend_before"] + (stop - target["start"])).alias("to_spend_after"),
        safe_divide(lit(1.0), source["customers"]).alias("from_marginal_cac"),
        safe_divide(lit(1.0), target["customers"]).alias("to_marginal_cac"),
        (moved_spend * (target["customers"] - source["customers"])).alias(
            "customer_gain"
        ),
        gain.alias("value_gain"),
        F.sum(gain).over(step_window).alias("cumulative_value_gain"),
    )


@dataclass(frozen=True)
class PassCriteria:
    """Thresholds for treating a budget change as an experiment and for evaluating budget cuts."""

    baseline_months: int = 3
    min_spend_change: float = 0.15
    min_cac_drop: float = 0.12
    min_ltv_to_cac_gain: float = 0.20
    max_customer_loss: float = 0.05


def _fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Sum spend, customers and value by month and channel, zero-filling the first month of a gap."""
    valid_months = monthly.filter(is_calendar_month("month_key"))
    acquired_ltv = col("new_customers") * col("avg_projected_ltv")
    next_month = month_from_index(month_index("month_key") + 1).alias("month_key")
    padded = valid_months.withColumns(
        {"value_won": acquired_ltv, "seen": lit(True)}
    ).unionByName(valid_months.select(next_month, "channel"), allowMissingColumns=True)
    merged = padded.groupBy("month_key", "channel").agg(
        *(total(name).alias(name) for name in _SUM_COLUMNS),
        *(F.max(name).alias(name) for name in ("cac", "ltv_to_cac", "seen")),
    )
    is_reported = F.max("seen").over(Window.partitionBy("month_key"))
    return merged.withColumn("seen", is_reported).filter("seen")


def _with_baselines(monthly: DataFrame, lookback_months: int) -> DataFrame:
    """Return each channel's paid months and first unpaid month with their trailing baselines.

    The channel baseline is the average of its paid months. ``blended`` and ``blended_before``
    hold the current and baseline metrics across all channels.
    """
    metrics = materialize(_fill_missing_months(monthly), "channel-months")
    baseline_window = _channel_window().rangeBetween(-lookback_months, -1)
    is_paid = col("spend") >= HALF_CENT
    channel_baselines = metrics.withColumns(
        {
            "baseline_spend": avg(when(is_paid, col("spend"))).over(baseline_window),
            "baseline_customers": avg(when(is_paid, col("new_customers"))).over(
                baseline_window
            ),
            "is_judged": F.max(is_paid).over(_channel_window().rangeBetween(-1, 0)),
        }
    )
    # This unpartitioned window only processes one row per calendar month.
    blended_window = Window.orderBy(month_index("month_key")).rangeBetween(
        -lookback_months, -1
    )
    blended = metrics.groupBy("month_key").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    blended = blended.select(
        "month_key",
        struct(*_SUM_COLUMNS).alias("blended"),
        struct(*(avg(c).over(blended_window).alias(c) for c in _SUM_COLUMNS)).alias(
            "blended_before"
        ),
    )
    return channel_baselines.filter("is_judged AND baseline_spend IS NOT NULL").join(
        blended, "month_key"
    )


def _channel_window() -> WindowSpec:
    return Window.partitionBy("channel").orderBy(month_index("month_key"))


def _with_verdicts(evaluated: DataFrame, should_restore_budget: Column) -> DataFrame:
    passed = col("missed_criteria").isNull()
    missed_twice = (
        count("missed_criteria").over(_channel_window().rangeBetween(-1, 0)) == 2
    )
    action = (
        when(passed, "continue")
        .when(~missed_twice, "watch")
        .when(should_restore_budget, "restore_budget")
        .otherwise("pause_channel")
    )
    return evaluated.withColumns(
        {"passed": passed, "missed_twice": missed_twice, "action": action}
    )


def evaluate_experiments(
    monthly: DataFrame,
    criteria: PassCriteria = PassCriteria(),
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Evaluate each channel's paid months against a baseline of the preceding months.

    A ``ramp`` in spend passes if its marginal CAC stays within the allowed multiple of baseline CAC.
    A ``cut``, including one to zero, is evaluated at portfolio level: it passes if blended CAC and
    LTV/CAC improve enough while total customer volume stays within tolerance. A ``steady`` budget
    passes if the channel is efficient. After two consecutive failed months, the recommendation is to
    restore the budget if the channel is efficient or was cut to zero, and to pause it otherwise.
    """
    baseline_cac = safe_divide("baseline_spend", "baseline_customers")
    spend_delta = col("spend") - col("baseline_spend")
    customer_delta = col("new_customers") - col("baseline_customers")
    change = safe_divide(spend_delta, "baseline_spend")
    is_ramp = change >= criteria.min_spend_change
    is_cut = change <= -criteria.min_spend_change
    marginal_cac = when(
        is_ramp & (customer_delta > 0), safe_divide(spend_delta, customer_delta)
    )
    current = col("blended")
    prior = col("blended_before")
    blended_cac, prior_cac = (
        safe_divide(mix["spend"], mix["new_customers"]) for mix in (current, prior)
    )
    blended_ltv_cac, prior_ltv_cac = (
        safe_divide(mix["value_won"], mix["spend"]) for mix in (current, prior)
    )
    required_ltv_cac = (1 + criteria.min_ltv_to_cac_gain) * or_zero(prior_ltv_cac)
    required_customers = (1 - criteria.max_customer_loss) * prior["new_customers"]
    is_efficient = col("ltv_to_cac") > assumptions.efficient_ltv_to_cac
    checks = {
        "marginal_cac": (
            is_ramp,
            marginal_cac <= assumptions.scalable_cac_multiple * baseline_cac,
        ),
        "cac": (is_cut, blended_cac <= (1 - criteria.min_cac_drop) * prior_cac),
        "ltv_to_cac": (is_cut, blended_ltv_cac >= required_ltv_cac),
        "volume": (is_cut, current["new_customers"] >= required_customers),
        "efficiency": (~is_ramp & ~is_cut, is_efficient),
    }
    failures = (
        when(applies & ~met.eqNullSafe(True), name)
        for name, (applies, met) in checks.items()
    )
    evaluated = _with_baselines(monthly, criteria.baseline_months).select(
        "month_key",
        "channel",
        when(is_ramp, "ramp")
        .when(is_cut, "cut")
        .otherwise("steady")
        .alias("test_kind"),
        "spend",
        "baseline_spend",
        "new_customers",
        "baseline_customers",
        "cac",
        baseline_cac.alias("baseline_cac"),
        marginal_cac.alias("marginal_cac"),
        "ltv_to_cac",
        blended_cac.alias("blended_cac"),
        prior_cac.alias("baseline_blended_cac"),
        nullif(concat_ws("|", *failures), lit("")).alias("missed_criteria"),
    )
    return _with_verdicts(evaluated, is_efficient | (col("spend") < HALF_CENT))
