"""Monthly cohort retention and customer reactivation.

All metrics derive from `collect_active_months`: one row per customer with the set of months in
which they ordered. The set's size is bounded by the date range, however many lines an account has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_union,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    transform,
    when,
)

from profitloom.functions.dates import month_from_index, month_index
from profitloom.functions.numbers import safe_divide, round_half_even, total
from profitloom.operators.joins import with_scalars

COHORT_KEYS = ("cohort_month", "months_later")


def collect_active_months(lines: DataFrame) -> DataFrame:
    """Collect the distinct order ``months`` per ``customer_id``, as month indexes."""
    months = collect_set(month_index("order_month"))
    return lines.groupBy("customer_id").agg(months.alias("months"))


def count_active_by_cohort(activity: DataFrame) -> DataFrame:
    """Count active customers by cohort and months since the first order."""
    customer_months = activity.select(
        array_min("months").alias("start"), explode("months").alias("at")
    )
    counts = customer_months.groupBy("start", "at").agg(
        count("*").alias("customers_active")
    )
    return counts.select(
        month_from_index("start").alias("cohort_month"),
        (col("at") - col("start")).alias("months_later"),
        "customers_active",
    )


def with_retention(counts: DataFrame) -> DataFrame:
    """Add cohort size and retention rate to `count_active_by_cohort` output."""
    initial_count = when(col("months_later") == 0, col("customers_active"))
    cohort_size = F.max(initial_count).over(Window.partitionBy("cohort_month"))
    rate = round_half_even(safe_divide("customers_active", "cohort_size"), 4)
    return counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention_rate", rate
    )


def build_retention_table(lines: DataFrame) -> DataFrame:
    """Compute retention for each cohort and month with at least one active customer."""
    return with_retention(count_active_by_cohort(collect_active_months(lines)))


def compute_average_retention_curve(retention: DataFrame) -> DataFrame:
    """Average retention by cohort age, both unweighted and weighted by cohort size."""
    return retention.groupBy("months_later").agg(
        count("*").alias("cohort_count"),
        avg("retention_rate").alias("avg_retention_rate"),
        safe_divide(F.sum("customers_active"), F.sum("cohort_size")).alias(
            "weighted_retention_rate"
        ),
    )


def build_retention_matrix(counts: DataFrame, num_months: int = 24) -> DataFrame:
    """Pivot each cohort's retention by age: 0 for inactive months, null for future months."""
    age = col("months_later")
    cohort_start = month_index("cohort_month")
    active_counts = [
        total(when(age == n, col("customers_active"))) for n in range(num_months)
    ]
    cohorts = counts.groupBy("cohort_month").agg(array(*active_counts).alias("active"))
    latest_month = counts.agg(F.max(cohort_start + age).alias("latest"))
    cohort_size = col("active")[0]
    cohorts_with_age = with_scalars(cohorts, latest_month).withColumn(
        "age", col("latest") - cohort_start
    )
    return cohorts_with_age.select(
        "cohort_month",
        cohort_size.alias("cohort_size"),
        *(
            when(col("age") >= n, col("active")[n] / cohort_size).alias(f"month_{n}")
            for n in range(num_months)
        ),
    )


def compute_monthly_customer_flows(activity: DataFrame) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per month."""
    next_months = transform("months", lambda month: month + 1)
    month = col("month")
    activity_flags = activity.withColumn(
        "month", explode(array_union("months", next_months))
    ).select(
        month,
        array_contains("months", month).alias("now"),
        array_contains("months", month - 1).alias("before"),
        (array_min("months") == month).alias("first"),
    )
    is_active = col("now")
    was_active = col("before")
    is_new = col("first")
    flows = activity_flags.groupBy(month).agg(
        month_from_index(month).alias("order_month"),
        count_if(is_active).alias("active_customers"),
        count_if(is_new).alias("new_customers"),
        count_if(is_active & was_active).alias("retained_customers"),
        count_if(is_active & ~was_active & ~is_new).alias("reactivated_customers"),
        count_if(was_active & ~is_active).alias("lapsed_customers"),
    )
    return flows.filter(col("active_customers") > 0).drop("month")
