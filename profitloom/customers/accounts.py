"""Entity resolution for profiles that likely belong to the same person or fraud ring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit

from profitloom.functions.text import strip
from profitloom.operators.components import (
    connected_components,
    with_component_aggregates,
)
from profitloom.operators.joins import lookup
from profitloom.sources.keyed_json import flatten_profiles
from profitloom.storage.workspace import materialize

LINKING_ATTRIBUTES = ("last_login_ip", "click_id")


def group_linked_accounts(profiles: DataFrame) -> DataFrame:
    """Group profiles transitively linked by IP or click id, and count fraud flags per group.

    Profiles sharing a value get an edge to the one with the smallest key instead of pairwise edges,
    so a proxy IP with millions of profiles produces millions of edges, not trillions.
    """
    accounts = flatten_profiles(profiles, *LINKING_ATTRIBUTES, "is_fraud")
    accounts = materialize(
        accounts.withColumnRenamed("profile_key", "node"), "accounts"
    )
    link_keys = (
        accounts.unpivot("node", list(LINKING_ATTRIBUTES), "attribute", "value")
        .filter(strip("value") != "")
        .select("node", concat_ws("=", "attribute", "value").alias("trace"))
    )
    key_stats = link_keys.groupBy("trace").agg(
        F.min("node").alias("hub"), count("*").alias("holders")
    )
    shared_keys = key_stats.filter(col("holders") > 1).drop("holders")
    edges = lookup(link_keys, shared_keys, "trace", spread_by=["node"], how="inner")

    fraud_accounts = accounts.filter("is_fraud").select("node", "is_fraud")
    members = connected_components(edges, "node", "hub").join(
        fraud_accounts, "node", "left"
    )
    groups = with_component_aggregates(
        members, size=count("*"), frauds=count("is_fraud")
    )
    return accounts.join(groups.drop("is_fraud"), "node", "left").select(
        col("node").alias("profile_key"),
        coalesce("component", "node").alias("group_key"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce("frauds", col("is_fraud").cast("bigint")).alias("locked_in_group"),
    )
