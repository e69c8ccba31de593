"""Market basket analysis of products that are bought together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    least,
    length,
    lit,
    row_number,
)

from profitloom.functions.numbers import safe_divide, total
from profitloom.operators.components import (
    connected_components,
    with_component_aggregates,
)
from profitloom.operators.cooccurrence import BULK_BASKET_LINES, Baskets
from profitloom.operators.forests import spanning_links
from profitloom.operators.joins import lookup
from profitloom.storage.workspace import materialize


def _basket_lines(lines: DataFrame) -> DataFrame:
    """Add ``basket`` and ``item``. The basket key includes the customer as order ids are reused."""
    basket_key = concat_ws(
        ":", length("customer_id").cast("string"), "customer_id", "order_id"
    )
    keyed_lines = lines.dropna(subset=["order_id", "product_id"])
    return keyed_lines.withColumns({"basket": basket_key, "item": col("product_id")})


def order_baskets(lines: DataFrame, bulk_lines: int = BULK_BASKET_LINES) -> Baskets:
    """Build a basket of distinct products for each order."""
    return Baskets.of(_basket_lines(lines), bulk_lines)


def attached_margins(lines: DataFrame, delisted: DataFrame) -> DataFrame:
    """Compute the margin of each delisting candidate and of the retained products in its orders.

    ``attached_margin`` is the additional margin at risk if all of those orders were lost. An
    order with several delisted products counts toward each, so the column is not additive. Lines
    without an order id count toward ``own_margin`` only.
    """
    delisted_items = delisted.select(
        col("product_id").alias("item"), lit(True).alias("doomed")
    )
    delisted_items = materialize(delisted_items.distinct(), "delisted-products")
    item_margins = _basket_lines(lines).groupBy("basket", "item")
    item_margins = materialize(
        item_margins.agg(total("line_margin").alias("margin")), "basket-margins"
    )
    flagged = lookup(item_margins, delisted_items, "item", spread_by=["basket"])
    retained_margins = flagged.filter(col("doomed").isNull()).groupBy("basket")
    retained_margins = retained_margins.agg(F.sum("margin").alias("attached"))
    exposure = (
        lookup(
            flagged.filter("doomed"),
            retained_margins,
            "basket",
            spread_by=["item"],
            probe=item_margins,
        )
        .groupBy("item")
        .agg(
            count("*").alias("order_count"), F.sum("attached").alias("attached_margin")
        )
    )
    own_margins = lines.groupBy(col("product_id").alias("item"))
    own_margins = own_margins.agg(F.sum("line_margin").alias("own_margin"))
    joined = (
        delisted_items.join(exposure, "item", "left")
        .join(own_margins, "item", "left")
        .fillna(0)
    )
    product_id = col("item").alias("product_id")
    return joined.select(product_id, "order_count", "own_margin", "attached_margin")


def _frequent_products(
    baskets: Baskets, products: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the items that appear in at least ``min_baskets`` baskets, with ``is_dead_stock``.

    The flag is null for items that are missing from the catalog.
    """
    flags = products.select(col("product_id").alias("item"), "is_dead_stock")
    frequent = baskets.frequencies().filter(col("baskets") >= min_baskets)
    return materialize(frequent.join(flags, "item", "left"), "frequent-products")


def _alias_as_partners(items: DataFrame) -> DataFrame:
    return items.select(
        col("item").alias("partner"), col("baskets").alias("partner_baskets")
    )


def dead_stock_partners(
    baskets: Baskets, products: DataFrame, top_n: int = 3, min_shared: int = 2
) -> DataFrame:
    """Rank the healthy products that co-occur most often with each dead stock product.

    ``confidence`` is the fraction of the dead stock product's baskets that contain the partner.
    ``lift`` is that confidence divided by the fraction of all baskets that contain the partner.
    """
    frequent = _frequent_products(baskets, products, min_shared)
    dead_stock = frequent.filter("is_dead_stock")
    candidates = _alias_as_partners(frequent.filter(~col("is_dead_stock")))
    pairs = baskets.shared_counts(
        dead_stock,
        candidates.withColumn("preference", col("partner")),
        min_shared=min_shared,
        twins_listed=top_n,
    )
    rank_window = Window.partitionBy("item").orderBy(desc("shared"), "partner")
    ranked = pairs.withColumn("partner_rank", row_number().over(rank_window))
    top_partners = (
        ranked.filter(col("partner_rank") <= top_n)
        .join(dead_stock, "item")
        .join(candidates, "partner")
    )
    confidence = safe_divide("shared", "baskets")
    return top_partners.select(
        col("item").alias("product_id"),
        "partner_rank",
        col("partner").alias("partner_id"),
        col("shared").alias("shared_baskets"),
        confidence.alias("confidence"),
        safe_divide(confidence * baskets.count(), "partner_baskets").alias("lift"),
    )


def product_families(
    baskets: Baskets,
    products: DataFrame,
    min_shared: int = 3,
    confidence_denominator: int = 10,
) -> DataFrame:
    """Find connected components of co-purchased products and count the dead stock in each.

    Two products have an edge if they share at least ``min_shared`` baskets and at least
    ``1 / confidence_denominator`` of the less frequent product's baskets. Among partners with the
    same co-occurrence count, the least frequent is the most likely to meet that threshold, so it
    can represent the others without affecting connectivity.
    """
    frequent = _frequent_products(baskets, products, min_shared)
    partners = _alias_as_partners(frequent).withColumn(
        "preference", col("partner_baskets")
    )
    items = frequent.withColumn("needed", ceil(col("baskets") / confidence_denominator))
    pairs = baskets.shared_counts(
        items, partners, min_shared=min_shared, twins_listed=1
    )
    edges = (
        pairs.join(frequent, "item")
        .join(partners, "partner")
        .filter(
            confidence_denominator * col("shared")
            >= least("baskets", "partner_baskets")
        )
    )
    spanning_forest = spanning_links(edges, "item", "partner")
    members = connected_components(spanning_forest, "item", "partner").join(
        frequent.withColumnRenamed("item", "node"), "node"
    )
    families = with_component_aggregates(
        members, family_size=count("*"), dead_stock_members=count_if("is_dead_stock")
    )
    return families.select(
        col("node").alias("product_id"),
        col("component").alias("family_id"),
        "family_size",
        "dead_stock_members",
    )
