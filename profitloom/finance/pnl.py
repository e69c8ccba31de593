"""Monthly profit and loss from the finance team's filings.

Three measures of profit are in use, and they are not interchangeable:

* ``ebitda``: gross revenue less the six costs in `COST_TO_SUBTOTAL`.
* ``ebitda_proxy``: net revenue less COGS, labor, rent, marketing and storage.
* ``estimated_operating_profit``: net revenue less labor and rent.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    substring,
)

from profitloom.functions.numbers import (
    EPSILON,
    divide_with_epsilon,
    or_zero,
    percent,
    safe_divide,
    total,
)
from profitloom.operators.columns import nans_to_nulls, quoted
from profitloom.operators.joins import with_scalars
from profitloom.sources.schemas import PNL

AMOUNT_COLUMNS = tuple(field.name for field in PNL.fields if field.kind != "string")

# Maps each cost between gross revenue and EBITDA, in deduction order, to the resulting subtotal.
COST_TO_SUBTOTAL = {
    "total_cogs": "after_cogs",
    "total_discounts": "after_discounts",
    "total_shipping": "after_shipping",
    "total_payment_fees": "after_payment_fees",
    "monthly_labor_cost": "after_labor",
    "warehouse_rent": "ebitda",
}

# Ratios to gross revenue. These are fractions, despite their established _pct suffix.
_RATE_NUMERATORS = {
    "ebitda_margin_pct": "ebitda",
    "discount_rate_pct": "total_discounts",
    "cogs_rate_pct": "total_cogs",
    "labor_rate_pct": "monthly_labor_cost",
}


class DuplicateFilingPolicy(Enum):
    """The amounts to sum across a month's duplicate filings; the rest come from the first filing.

    A month is often filed once per warehouse team, with only the labor differing. ``SUM_ALL``
    then counts revenue and rent several times, and ``KEEP_FIRST`` undercounts labor.
    """

    SUM_ALL = AMOUNT_COLUMNS
    SUM_LABOR = ("monthly_labor_cost",)
    KEEP_FIRST = ()


def aggregate_monthly_filings(
    filings: DataFrame, policy: DuplicateFilingPolicy = DuplicateFilingPolicy.KEEP_FIRST
) -> DataFrame:
    """Aggregate `AMOUNT_COLUMNS` and count ``filings`` per month. Gaps are not filled."""

    def aggregate_amount(name: str) -> Column:
        return total(name) if name in policy.value else min_by(name, "line_no")

    return (
        nans_to_nulls(filings.filter(col("pnl_month").isNotNull()))
        .groupBy("pnl_month")
        .agg(
            *(aggregate_amount(name).alias(name) for name in AMOUNT_COLUMNS),
            count("*").alias("filings"),
        )
    )


def sum_net_revenue(monthly_pnl: DataFrame) -> DataFrame:
    """Return a single row with the ``total_net_revenue`` across all months."""
    return monthly_pnl.agg(total("actual_net_revenue").alias("total_net_revenue"))


def build_ebitda_waterfall(
    filings: DataFrame, policy: DuplicateFilingPolicy = DuplicateFilingPolicy.SUM_ALL
) -> DataFrame:
    """Return each month's amounts, the subtotal after each cost, and the main cost rates."""
    remaining, subtotals = col("gross_revenue"), {}
    for cost, name in COST_TO_SUBTOTAL.items():
        remaining = subtotals[name] = remaining - col(cost)
    rates = {
        name: safe_divide(numerator, "gross_revenue")
        for name, numerator in _RATE_NUMERATORS.items()
    }
    return (
        aggregate_monthly_filings(filings, policy)
        .drop("filings")
        .withColumns(subtotals)
        .withColumns(rates)
    )


def _pnl_year() -> Column:
    return substring("pnl_month", 1, 4).alias("pnl_year")


def summarize_losses_by_year(waterfall: DataFrame) -> DataFrame:
    """Count months with negative EBITDA and find the worst margin for each year."""
    return waterfall.groupBy(_pnl_year()).agg(
        count("*").alias("month_count"),
        count_if(col("ebitda") < -EPSILON).alias("negative_months"),
        F.min("ebitda_margin_pct").alias("worst_ebitda_margin"),
    )


def build_yearly_cost_waterfall(monthly_pnl: DataFrame) -> DataFrame:
    """Return one row per year and cost with its amount, share, rank and the remaining revenue."""
    yearly_totals = monthly_pnl.groupBy(_pnl_year()).agg(
        *(
            total(name).cast("double").alias(name)
            for name in ("gross_revenue", *COST_TO_SUBTOTAL)
        )
    )
    steps = yearly_totals.unpivot(
        ["pnl_year", "gross_revenue"], list(COST_TO_SUBTOTAL), "cost_name", "amount"
    )
    step_no = array_position(lit(list(COST_TO_SUBTOTAL)), col("cost_name")).cast("int")
    year_window = Window.partitionBy("pnl_year")
    return steps.withColumn("step_no", step_no).select(
        "pnl_year",
        "step_no",
        "cost_name",
        "amount",
        (
            col("gross_revenue") - F.sum("amount").over(year_window.orderBy("step_no"))
        ).alias("remaining"),
        safe_divide("amount", "gross_revenue").alias("share_of_gross"),
        row_number()
        .over(year_window.orderBy(desc("amount"), "step_no"))
        .alias("cost_rank"),
    )


def compute_operating_profit(monthly_pnl: DataFrame) -> DataFrame:
    """Compute monthly net revenue less labor and rent; null if any of the three is missing."""
    profit = (
        col("actual_net_revenue") - col("monthly_labor_cost") - col("warehouse_rent")
    )
    return monthly_pnl.select(
        "pnl_month",
        "gross_revenue",
        "actual_net_revenue",
        "monthly_labor_cost",
        "warehouse_rent",
        profit.alias("estimated_operating_profit"),
        col("filings").alias("source_rows_for_month"),
    )


def find_best_and_worst_months(profits: DataFrame) -> DataFrame:
    """Return the best and worst months by operating profit; ties go to the earlier month."""
    profit = col("estimated_operating_profit")
    month_struct = struct("pnl_month", profit)
    extremes = profits.filter(profit.isNotNull()).agg(
        min_by(month_struct, struct(-profit, "pnl_month")).alias("best"),
        min_by(month_struct, struct(profit, "pnl_month")).alias("worst"),
    )
    unpivoted = extremes.unpivot([], ["best", "worst"], "extreme", "month").dropna()
    return unpivoted.select("extreme", "month.*")


def with_ebitda_proxy(
    monthly_pnl: DataFrame, monthly_spend: DataFrame, storage: DataFrame
) -> DataFrame:
    """Add marketing spend, storage cost and the resulting EBITDA proxy to the monthly P&L.

    ``storage`` is a single row with the period's ``storage_cost_total``, which is allocated by
    gross revenue. Missing amounts default to 0. Spend in a month without a filing is excluded.
    """
    spend_columns = [name for name in monthly_spend.columns if name != "spend_month"]
    period_revenue = monthly_pnl.agg(total("gross_revenue").alias("period_revenue"))
    storage_cost = col("storage_cost_total") * divide_with_epsilon(
        "gross_revenue", "period_revenue"
    )
    joined = monthly_pnl.join(
        monthly_spend, col("pnl_month") == col("spend_month"), "left"
    )
    financials = with_scalars(joined, storage, period_revenue).select(
        "pnl_month",
        *(or_zero(name).alias(name) for name in AMOUNT_COLUMNS),
        or_zero(storage_cost).alias("estimated_warehouse_storage_cost"),
        *(or_zero(quoted(name)).alias(name) for name in spend_columns),
    )
    ebitda_proxy = (
        col("actual_net_revenue")
        - col("total_cogs")
        - col("monthly_labor_cost")
        - col("warehouse_rent")
        - col("marketing_spend")
        - col("estimated_warehouse_storage_cost")
    )
    margin = or_zero(percent(ebitda_proxy, "actual_net_revenue"))
    return financials.withColumns(
        {"ebitda_proxy": ebitda_proxy, "ebitda_proxy_margin_pct": margin}
    )


def aggregate_period_totals(financials: DataFrame) -> DataFrame:
    """Aggregate the monthly output of `with_ebitda_proxy` into a single row of period totals."""
    totals = financials.agg(
        count("*").alias("pnl_months"),
        total("actual_net_revenue").alias("total_net_revenue"),
        total("ebitda_proxy").alias("total_ebitda_proxy"),
    )
    return totals.withColumn(
        "ebitda_margin_pct", to_margin_points("total_ebitda_proxy")
    )


def to_margin_points(amount_column: str) -> Column:
    """Express an amount in percentage points of ``total_net_revenue``."""
    return divide_with_epsilon(100 * col(amount_column), "total_net_revenue")
