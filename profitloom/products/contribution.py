"""Product contribution net of storage and returns, and estimated savings from delisting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.functions.numbers import or_zero, total
from profitloom.operators.ranking import (
    Ranking,
    rank_all,
    row_count_for_share,
    top_rows,
)
from profitloom.products.rate_card import apply_fees

WORST_FIRST_SORT_COLUMNS = (
    "contribution_proxy",
    "product_id",
    "storage_burden",
    "applied_storage_fee_per_unit",
)
FEE_SCENARIOS = {"half": 0.5, "base": 1.0, "double": 2.0}
CUT_PERCENTAGES = (10, 20, 30)


def _contribution() -> Column:
    return col("gross_margin_value") - col("storage_burden") - col("return_loss_proxy")


def product_contributions(
    catalog: DataFrame, rate_card: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute gross margin minus storage fees and unrecovered returns from catalog totals."""
    revenue = or_zero("total_revenue")
    return_rate = or_zero("return_rate")
    fee = col("applied_storage_fee_per_unit")
    components = apply_fees(catalog, rate_card).select(
        "product_id",
        "category",
        "handling_type",
        fee,
        return_rate.alias("return_rate"),
        (revenue * or_zero("gross_margin")).alias("gross_margin_value"),
        (or_zero("total_units_sold") * fee).alias("storage_burden"),
        (revenue * return_rate * assumptions.unrecovered_return_share).alias(
            "return_loss_proxy"
        ),
    )
    return components.withColumn("contribution_proxy", _contribution())


def storage_total(contributions: DataFrame) -> DataFrame:
    """Return one row with the ``storage_cost_total`` across all products."""
    return contributions.agg(total("storage_burden").alias("storage_cost_total"))


def lowest_contributors(contributions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products with the lowest contribution, numbered by ``risk_rank``."""
    output_columns = [
        "product_id",
        "category",
        "contribution_proxy",
        "return_rate",
        "storage_burden",
    ]
    return top_rows(contributions, WORST_FIRST_SORT_COLUMNS, top_n, "risk_rank").select(
        "risk_rank", *output_columns
    )


def delisted_products(
    contributions: DataFrame, assumptions: Assumptions = DEFAULTS
) -> Ranking:
    """Return the exact bottom fraction of rows with ``delist_rank``, and the total row count."""
    ranking = rank_all(contributions, WORST_FIRST_SORT_COLUMNS, "delist_rank")
    cutoff_rank = row_count_for_share(ranking.size, assumptions.delisted_share)
    return Ranking(ranking.rows.filter(col("delist_rank") <= cutoff_rank), ranking.size)


def catalog_metrics(
    contributions: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute `delisting_savings` and `storage_total` as one row from one materialized ranking."""
    ranking = rank_all(
        contributions.select(*WORST_FIRST_SORT_COLUMNS, "return_loss_proxy"),
        WORST_FIRST_SORT_COLUMNS,
        "rank",
    )
    is_delisted = col("rank") <= row_count_for_share(
        ranking.size, assumptions.delisted_share
    )
    storage_savings = total(when(is_delisted, col("storage_burden")))
    return_loss = total(when(is_delisted, col("return_loss_proxy")))
    return_savings = assumptions.avoidable_return_loss_share * return_loss
    return ranking.rows.agg(
        count("*").alias("sku_rows"),
        count_if(is_delisted).alias("cut_rows"),
        storage_savings.alias("storage_savings"),
        return_savings.alias("return_savings"),
        (storage_savings + return_savings).alias("total_savings"),
        total("storage_burden").alias("storage_cost_total"),
    )


def delisting_savings(
    contributions: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return one row with the storage fees and return losses avoided by delisting."""
    return catalog_metrics(contributions, assumptions).drop("storage_cost_total")


def savings_scenarios(
    contributions: DataFrame,
    assumptions: Assumptions = DEFAULTS,
    fee_factors: Mapping[str, float] = FEE_SCENARIOS,
    cut_percentages: Sequence[int] = CUT_PERCENTAGES,
) -> DataFrame:
    """Compute savings and forgone margin for each storage fee level and delisting percentage.

    The fee affects the product ranking, so the catalog is ranked once per level, in consecutive
    blocks of a single sort. Each scenario is then a rank range, and one pass aggregates them all.
    """
    fee_levels = posexplode(lit([float(factor) for factor in fee_factors.values()]))
    repriced = (
        contributions.select("*", fee_levels.alias("level", "factor"))
        .withColumn("storage_burden", col("storage_burden") * col("factor"))
        .withColumn("contribution_proxy", _contribution())
        .select(
            "level",
            *WORST_FIRST_SORT_COLUMNS,
            "gross_margin_value",
            "return_loss_proxy"
        )
    )
    ranking = rank_all(repriced, ["level", *WORST_FIRST_SORT_COLUMNS], "place")
    rows_per_level = ranking.size // len(fee_factors)

    def build_scenario(level: int, name: str, cut_pct: int) -> Column:
        delisted_count = row_count_for_share(rows_per_level, cut_pct / 100)
        is_delisted = (col("place") - level * rows_per_level).between(1, delisted_count)
        storage_savings, return_loss, forgone_margin = (
            total(when(is_delisted, col(column)))
            for column in ("storage_burden", "return_loss_proxy", "gross_margin_value")
        )
        return struct(
            lit(name).alias("fee_scenario"),
            lit(cut_pct).alias("cut_pct"),
            lit(float(fee_factors[name])).alias("fee_factor"),
            lit(delisted_count).cast("bigint").alias("cut_rows"),
            (
                storage_savings + assumptions.avoidable_return_loss_share * return_loss
            ).alias("total_savings"),
            forgone_margin.alias("forgone_gross_margin"),
        )

    scenarios = (
        build_scenario(level, name, cut_pct)
        for level, name in enumerate(fee_factors)
        for cut_pct in cut_percentages
    )
    return ranking.rows.agg(array(*scenarios).alias("all")).select(inline("all"))
