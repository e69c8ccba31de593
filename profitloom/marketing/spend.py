"""Marketing spend aggregations. Duplicate rows and credits are always included."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, map_from_entries, struct, when

from profitloom.functions.dates import month_prefix
from profitloom.functions.numbers import nan_to_null, or_zero, percent, total
from profitloom.functions.text import strip
from profitloom.operators.columns import strip_headers
from profitloom.operators.joins import with_scalars

_PIVOT_LIMIT_SETTING = "spark.sql.pivotMaxValues"


def sum_ad_spend(condition: Column | None = None) -> Column:
    """Return an aggregate expression that sums ``ad_spend``, optionally filtered by a condition."""
    amount = nan_to_null("ad_spend")
    return total(amount if condition is None else when(condition, amount))


def spend_by_month_and_channel(spend: DataFrame) -> DataFrame:
    """Sum spend by month and channel. Grouping keys are trimmed but not otherwise normalized."""
    keys = ["spend_month", "channel"]
    return (
        strip_headers(spend)
        .dropna(subset=keys)
        .groupBy(*(strip(name).alias(name) for name in keys))
        .agg(sum_ad_spend().alias("spend"))
    )


def spend_by_channel(spend: DataFrame) -> DataFrame:
    """Compute ``total_ad_spend`` for each raw channel label across all months."""
    by_channel = spend.filter(col("channel").isNotNull()).groupBy("channel")
    return by_channel.agg(sum_ad_spend().alias("total_ad_spend"))


def channel_shares(spend: DataFrame) -> DataFrame:
    """Compute each channel's percentage of total spend, excluding rows with a null channel."""
    channels = spend_by_channel(spend)
    total_spend = channels.agg(total("total_ad_spend").alias("budget"))
    share = percent("total_ad_spend", "budget")
    return with_scalars(channels, total_spend).select(
        *channels.columns, share.alias("spend_pct")
    )


def _distinct_channels(spend: DataFrame) -> list[str]:
    channels = spend.select(strip("channel").alias("channel")).dropna().distinct()
    limit = int(spend.sparkSession.conf.get(_PIVOT_LIMIT_SETTING))
    rows = channels.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"There are over {limit} channels; list some, or raise {_PIVOT_LIMIT_SETTING}"
        )
    return sorted(row.channel for row in rows)


def spend_by_month(
    spend: DataFrame, channels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot monthly spend into a ``marketing_spend`` total and ``marketing_<channel>`` columns.

    If ``channels`` is None, every distinct channel gets a column, in sorted order. Column name
    collisions, such as between ``EMAIL`` and ``Email``, are resolved by appending underscores.
    """
    channels = _distinct_channels(spend) if channels is None else list(channels)
    normalized = spend.filter(col("spend_month").isNotNull()).withColumns(
        {"spend_month": month_prefix("spend_month"), "channel": strip("channel")}
    )
    if not channels:
        return normalized.groupBy("spend_month").agg(
            sum_ad_spend().alias("marketing_spend")
        )

    columns = {"spend_month": col("spend_month"), "marketing_spend": col("all")}
    for channel in channels:
        name = "marketing_" + re.sub(r"\W+", "_", channel.lower())
        while name in columns:
            name += "_"
        columns[name] = or_zero(col("by_channel")[channel])
    # Pivot via a map so each row is aggregated once, regardless of the number of output columns.
    map_entry = when(col("channel").isin(channels), struct("channel", "amount"))
    spend_map = map_from_entries(collect_list(map_entry)).alias("by_channel")
    channel_totals = normalized.groupBy("spend_month", "channel").agg(
        sum_ad_spend().alias("amount")
    )
    monthly_totals = channel_totals.groupBy("spend_month").agg(
        F.sum("amount").alias("all"), spend_map
    )
    return monthly_totals.select(
        *(column.alias(name) for name, column in columns.items())
    )
