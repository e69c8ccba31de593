"""Next-product recommendations based on category affinity and product popularity.

The model assumes a buyer picks a category according to their purchase history, then a product
according to its overall popularity. The order within a category is therefore the same for all
buyers, so the catalog is ranked once, in one ranking group (``shelf``) per category plus a
storewide group. A buyer's candidates are the highest-ranked unpurchased products in the storewide
group and in the categories they have bought from. This gives the exact top k without scoring every
buyer-product pair.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from profitloom.functions.dates import start_of_day
from profitloom.functions.numbers import safe_divide
from profitloom.functions.text import normalize_label
from profitloom.master.ledger import buyer_lines
from profitloom.operators.joins import lookup, with_scalars
from profitloom.operators.ranking import rank_all
from profitloom.operators.sizing import materialize_for_size_stats
from profitloom.storage.workspace import materialize

_STOREWIDE_GROUP = "store"
# Prior weight, in products, for smoothing a buyer's preferences toward storewide popularity.
_PRIOR_PRODUCTS = 5
# Groups are searched in pages to bound row size for buyers who purchased most of the catalog.
PAGE_SIZE = 1_024


def first_purchases(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return distinct buyer-product pairs; ``is_history`` flags a purchase before the cutoff."""
    pairs = (
        buyer_lines(lines.filter(col("product_id").isNotNull()))
        .groupBy("customer_id", "product_id")
        .agg((F.min("order_date") < start_of_day(cutoff)).alias("is_history"))
    )
    return materialize(pairs, "first-purchases")


def _rank_candidates(history: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each sold product by popularity, both in its category and storewide.

    ``slot`` is a global row number that is contiguous within each group.
    """
    buyer_counts = history.groupBy("product_id").agg(count("*").alias("buyers"))
    category_group = concat_ws(":", lit("category"), normalize_label("category"))
    candidates = buyer_counts.join(products, "product_id").select(
        "product_id",
        "buyers",
        explode(array(category_group, lit(_STOREWIDE_GROUP))).alias("shelf"),
    )
    return rank_all(candidates, ["shelf", desc("buyers"), "product_id"], "slot").rows


def _purchased_slots_by_page(
    history: DataFrame, rankings: DataFrame, page_size: int
) -> DataFrame:
    """Collect the slots of purchased products into ``taken``, per buyer, group and page."""
    slots = rankings.select("product_id", "shelf", "slot")
    return (
        lookup(history, slots, "product_id", spread_by=["customer_id"], how="inner")
        .groupBy("customer_id", "shelf", floor(col("slot") / page_size).alias("page"))
        .agg(collect_list("slot").alias("taken"))
    )


def _unpurchased_slots(
    purchased: DataFrame, rankings: DataFrame, top_k: int, page_size: int
) -> DataFrame:
    """Return the first unpurchased slots (``free``) and ``affinity`` per buyer, group and page."""
    group_stats = rankings.groupBy("shelf").agg(
        F.min("slot").alias("front"),
        F.max("slot").alias("back"),
        F.sum("buyers").alias("sales"),
    )
    group_stats = materialize_for_size_stats(group_stats, "shelf-extents")
    store_sales = group_stats.agg(F.max("sales").alias("store_sales"))
    purchase_counts = purchased.groupBy("customer_id", "shelf").agg(
        F.sum(size("taken")).alias("owned")
    )
    purchase_counts = lookup(
        purchase_counts,
        group_stats,
        "shelf",
        spread_by=["customer_id"],
        probe=purchased,
    )
    category_affinity = when(
        col("shelf") != _STOREWIDE_GROUP, safe_divide("owned", "sales")
    ).otherwise(0.0)

    # Searching up to this slot finds enough candidates, regardless of how purchased products rank.
    max_slot = least(col("front") + col("owned") + top_k - 1, "back")
    page_numbers = sequence(
        floor(col("front") / page_size), floor(max_slot / page_size)
    )
    pages = with_scalars(purchase_counts, store_sales).withColumn(
        "page", explode(page_numbers)
    )
    page_start = col("page") * page_size
    page_slots = sequence(
        greatest(page_start, "front"), least(page_start + page_size - 1, max_slot)
    )
    return pages.join(purchased, ["customer_id", "shelf", "page"], "left").select(
        "customer_id",
        (col("shelf") == _STOREWIDE_GROUP).alias("is_best_seller"),
        (category_affinity + safe_divide(lit(_PRIOR_PRODUCTS), "store_sales")).alias(
            "affinity"
        ),
        F.slice(
            coalesce(array_except(page_slots, "taken"), page_slots), 1, top_k
        ).alias("free"),
    )


def build_recommendation_lists(
    purchases: DataFrame, products: DataFrame, top_k: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each buyer's ``recommended`` unpurchased products and a ``best_sellers`` baseline."""
    history = purchases.filter("is_history")
    rankings = _rank_candidates(history, products)
    purchased = materialize(
        _purchased_slots_by_page(history, rankings, page_size), "owned-slots"
    )
    unpurchased = materialize(
        _unpurchased_slots(purchased, rankings, top_k, page_size), "free-slots"
    )
    slots = unpurchased.withColumn("slot", explode("free"))
    candidates = lookup(slots, rankings, "slot", spread_by=["customer_id"])

    negated_score = -col("affinity") * col("buyers")
    rank_window = Window.partitionBy("customer_id", "is_best_seller").orderBy(
        negated_score, "product_id"
    )
    entry = struct(negated_score, "product_id", "is_best_seller")
    top_candidates = (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .groupBy("customer_id")
        .agg(sort_array(collect_list(entry)).alias("shortlist"))
    )
    best_sellers = F.filter("shortlist", lambda item: item["is_best_seller"])
    recommendation_lists = top_candidates.select(
        "customer_id",
        F.slice(array_distinct("shortlist.product_id"), 1, top_k).alias("recommended"),
        best_sellers["product_id"].alias("best_sellers"),
    )
    return materialize(recommendation_lists, "product-lists")


def ranked_recommendations(recommendation_lists: DataFrame) -> DataFrame:
    """Explode the lists into one row per buyer and recommended product, ranked from 1."""
    exploded = recommendation_lists.select(
        "customer_id", posexplode("recommended").alias("place", "product_id")
    )
    rank = (col("place") + 1).alias("recommendation_rank")
    return exploded.select("customer_id", rank, "product_id")


def hit_rates(
    purchases: DataFrame, products: DataFrame, recommendation_lists: DataFrame
) -> DataFrame:
    """Return one row with the hit rates of the recommendations and the best-seller baseline.

    Only buyers who have a list and bought a new catalog product in the holdout period are counted.
    """
    list_columns = ("recommended", "best_sellers")
    holdout = purchases.filter(~col("is_history"))
    catalog_ids = products.select("product_id")
    catalog_purchases = lookup(
        holdout, catalog_ids, "product_id", spread_by=["customer_id"], how="semi"
    )
    joined = lookup(
        catalog_purchases,
        recommendation_lists,
        "customer_id",
        spread_by=["product_id"],
        how="inner",
        probe=holdout,
    )
    buyer_hits = joined.groupBy("customer_id").agg(
        *(
            bool_or(array_contains(name, col("product_id"))).alias(name)
            for name in list_columns
        )
    )
    return buyer_hits.agg(
        count("*").alias("testable_buyers"),
        *(
            safe_divide(count_if(name), count("*")).alias(f"{name}_hit_rate")
            for name in list_columns
        ),
    )
