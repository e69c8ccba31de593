"""Customer tables derived from the profiles source.

The master table joins on exact ids and excludes locked profiles. Buyer reports normalize ids and
include every profile. The warehouse retains all data under the profile store's field names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_size, col, when

from profitloom.functions.identifiers import customer_id_of_key, normalize_customer_id
from profitloom.functions.numbers import or_zero
from profitloom.operators.joins import lookup
from profitloom.sources.keyed_json import flatten_profiles

# Maps each customer column in the master table to its source profile attribute.
CUSTOMER_COLUMNS = {
    "acq_channel": "acq_channel",
    "device": "device",
    "macro_region": "macro_region",
    "micro_zone": "micro_zone",
    "primary_goal": "primary_goal",
    "loyalty_tier": "loyalty_tier",
    "reward_points": "reward_points",
    "projected_ltv": "projected_ltv",
    "customer_return_rate_pct": "return_rate_pct",
}
_RAW_COLUMNS = {
    "macro_region": "macro_region",
    "utm_medium": "acq_channel",
    "tier": "loyalty_tier",
    "return_rate_pct": "return_rate_pct",
}


def unlocked_customers(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return the exact ``customer_id`` and requested `CUSTOMER_COLUMNS` of each unlocked profile.

    Profiles that map to the same id are not deduplicated.
    """
    column_mapping = {name: CUSTOMER_COLUMNS[name] for name in columns}
    flattened = flatten_profiles(profiles, "is_locked", **column_mapping).filter(
        ~col("is_locked")
    )
    return flattened.select(
        customer_id_of_key("profile_key").alias("customer_id"), *columns
    )


def customer_dimension(profiles: DataFrame) -> DataFrame:
    """Return unlocked customers with all `CUSTOMER_COLUMNS`."""
    return unlocked_customers(profiles, *CUSTOMER_COLUMNS)


def buyer_ids(profiles: DataFrame, *keep: str) -> DataFrame:
    """Return each profile's normalized ``customer_id`` without parsing the JSON documents."""
    return profiles.select(
        normalize_customer_id("profile_key").alias("customer_id"), *keep
    )


def buyer_profiles(profiles: DataFrame, *attributes: str, **aliases: str) -> DataFrame:
    """Return the normalized id, key and requested attributes of each profile, locked or not."""
    flattened = flatten_profiles(profiles, *attributes, **aliases)
    return buyer_ids(flattened, "profile_key", *attributes, *aliases)


def join_buyers(
    profile_rows: DataFrame, buyers: DataFrame, profiles: DataFrame, how: str
) -> DataFrame:
    """Join `buyer_profiles` rows to a table with one row per buyer, handling skewed ids."""
    probe = buyer_ids(profiles)
    return lookup(
        profile_rows,
        buyers,
        "customer_id",
        spread_by=["profile_key"],
        how=how,
        probe=probe,
    )


def raw_customers(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the exact id, region, channel, tier and return rate of each profile, locked or not."""
    return flatten_profiles(profiles, **_RAW_COLUMNS).select(
        *keep, customer_id_of_key("profile_key").alias("customer_id"), *_RAW_COLUMNS
    )


def profile_goals(profiles: DataFrame, separator: str = "|") -> DataFrame:
    """Return each profile's goals as strings, with the date of its last value model update."""
    goal_count = or_zero(array_size("secondary_goals"))
    flattened = flatten_profiles(
        profiles, "primary_goal", "secondary_goals", "last_model_update"
    )
    return flattened.select(
        "profile_key",
        customer_id_of_key("profile_key").alias("customer_id"),
        "primary_goal",
        when(goal_count > 0, array_join("secondary_goals", separator)).alias(
            "secondary_goals"
        ),
        goal_count.alias("goal_count"),
        "last_model_update",
    )
