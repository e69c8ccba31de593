"""Exact item co-occurrence counts for baskets of any size.

Ordinary baskets are expanded into pairs directly, with bounded work per line. For bulk baskets,
such as a wholesale order for half the catalog, two lossless optimizations limit pair generation:

* Items in exactly the same bulk baskets form an equivalence class, identified by the ``twins``
  column. Overlaps are counted once per class.
* A pair that must share ``n`` baskets shares at least one outside an item's ``n - 1`` largest
  (the prefix filter of Chaudhuri et al., 2006). Those largest baskets are therefore skipped during
  candidate generation and only used for verification.

Many distinct, overlapping bulk baskets can still produce a quadratic number of pairs. These are
counted across tasks and never materialized: callers reduce them before writing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    stack,
    xxhash64,
)

from profitloom.functions.numbers import or_zero
from profitloom.operators.joins import lookup
from profitloom.operators.sizing import repartition_if_small
from profitloom.storage.workspace import materialize

BULK_BASKET_LINES = 200

_PARTNER_RENAMES = {"item": "partner", "twins": "partner_twins", "held": "partner_held"}
_PAIR_COLUMNS = ("item", "partner", "shared")


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets: ordinary ones as ``items`` arrays, bulk ones as (basket, item) rows."""

    ordinary: DataFrame
    bulk: DataFrame | None

    @classmethod
    def of(cls, lines: DataFrame, bulk_threshold: int = BULK_BASKET_LINES) -> "Baskets":
        """Build baskets from rows with non-null ``basket`` and ``item``, removing duplicates."""
        # Count basket sizes by hash to reduce shuffle size. A collision can only classify an
        # ordinary basket as bulk, which still gives exact results.
        lines = lines.select("basket", "item", xxhash64("basket").alias("code"))
        oversized = lines.groupBy("code").count().filter(col("count") > bulk_threshold)
        oversized = materialize(oversized.select("code"), "bulk-codes")
        bulk = None
        if not oversized.isEmpty():
            bulk = lookup(lines, oversized, "code", spread_by=["item"], how="semi")
            bulk = materialize(bulk.select("basket", "item").distinct(), "bulk-baskets")
            lines = lookup(lines, oversized, "code", spread_by=["item"], how="anti")
        ordinary = lines.groupBy("basket").agg(
            sort_array(collect_set("item")).alias("items")
        )
        return cls(materialize(ordinary.select("items"), "baskets"), bulk)

    def count(self) -> int:
        """Return the total number of baskets."""
        bulk_count = (
            0 if self.bulk is None else self.bulk.select("basket").distinct().count()
        )
        return self.ordinary.count() + bulk_count

    def frequencies(self) -> DataFrame:
        """Return the number of ``baskets`` containing each ``item``."""
        occurrences = self.ordinary.select(explode("items").alias("item"))
        if self.bulk is not None:
            occurrences = occurrences.unionByName(self.bulk.select("item"))
        return occurrences.groupBy("item").agg(F.count("*").alias("baskets"))

    def shared_counts(
        self,
        items: DataFrame,
        partners: DataFrame,
        *,
        min_shared: int,
        twins_listed: int
    ) -> DataFrame:
        """Return (``item``, ``partner``) pairs with their exact ``shared`` basket count.

        ``items`` has the column ``item``; ``partners`` has ``partner`` and a sort key
        ``preference``. All pairs sharing at least ``min_shared`` baskets are returned, with one
        exception: equivalent partners that co-occur with an item only in bulk baskets all have the
        same count, so only the top ``twins_listed`` per class, by ``preference``, are included.

        If both sides contain the same products, ``items`` may set a per-item minimum count in
        ``needed``. Pairs below the thresholds of both items may then be pruned.
        """

        def filter_requested(pairs: DataFrame) -> DataFrame:
            return pairs.join(items, "item", "semi").join(partners, "partner", "semi")

        if self.bulk is None:
            return filter_requested(self._ordinary_pairs(min_shared))
        overlaps = _BulkOverlaps(self.bulk)
        full_counts = overlaps.complete(
            filter_requested(self._ordinary_pairs(1)), min_shared
        )
        # Pairs that also occur in ordinary baskets have their total in full_counts, so take the max.
        return (
            full_counts.unionByName(
                overlaps.bulk_pairs(items, partners, min_shared, twins_listed)
            )
            .groupBy("item", "partner")
            .agg(F.max("shared").alias("shared"))
            .filter(col("shared") >= min_shared)
        )

    def _ordinary_pairs(self, min_shared: int) -> DataFrame:
        """Count each pair once in sorted order, then emit it in both directions."""
        exploded = self.ordinary.select(
            "items", posexplode("items").alias("position", "low")
        )
        subsequent_items = F.slice("items", col("position") + 2, size("items"))
        pair_counts = (
            exploded.select("low", explode(subsequent_items).alias("high"))
            .groupBy("low", "high")
            .agg(F.count("*").alias("shared"))
            .filter(col("shared") >= min_shared)
        )
        directed_pairs = stack(lit(2), "low", "high", "high", "low").alias(
            "item", "partner"
        )
        return pair_counts.select(directed_pairs, "shared")


class _BulkOverlaps:
    """Co-occurrence counts in bulk baskets, computed between item equivalence classes."""

    def __init__(self, bulk: DataFrame):
        # Compute a 128-bit fingerprint of each item's baskets without collecting them.
        hash_parts = (F.hex(bit_xor(xxhash64(lit(seed), "basket"))) for seed in (1, 2))
        item_classes = bulk.groupBy("item").agg(
            concat_ws("-", *hash_parts).alias("twins"), F.count("*").alias("held")
        )
        self._twins = materialize(item_classes, "twins")
        representatives = self._twins.groupBy("twins").agg(F.min("item").alias("item"))
        self._held = materialize(
            bulk.join(representatives, "item").drop("item"), "twin-baskets"
        )

    def _add_shared(self, pairs: DataFrame, baskets: DataFrame) -> DataFrame:
        """Increment ``shared`` by the number of the class's ``baskets`` containing the partner."""
        partner_baskets = self._held.withColumnsRenamed(_PARTNER_RENAMES).withColumn(
            "both", lit(True)
        )
        pair_baskets = pairs.join(baskets, "twins", "left")
        joined = pair_baskets.join(partner_baskets, ["basket", "partner_twins"], "left")
        pair_counts = joined.groupBy(*pairs.columns).agg(F.count("both").alias("more"))
        return pair_counts.withColumn("shared", col("shared") + col("more"))

    def complete(self, pairs: DataFrame, min_shared: int) -> DataFrame:
        """Add bulk counts to ordinary-basket pairs, pruning those that can't reach ``min_shared``."""
        enriched = pairs.join(self._twins, "item", "left").join(
            self._twins.withColumnsRenamed(_PARTNER_RENAMES), "partner", "left"
        )
        max_overlap = least(or_zero("held"), or_zero("partner_held"))
        candidates = materialize(
            enriched.filter(col("shared") + max_overlap >= min_shared), "pairs"
        )
        full_counts = self._add_shared(candidates.filter(max_overlap > 0), self._held)
        return (
            candidates.filter(max_overlap == 0)
            .select(*_PAIR_COLUMNS)
            .union(full_counts.select(*_PAIR_COLUMNS))
        )

    def _overlaps(
        self, item_classes: DataFrame, partner_classes: DataFrame
    ) -> DataFrame:
        """Return class pairs whose shared basket count meets the item class's ``needed`` threshold."""
        partner_baskets = self._held.withColumnsRenamed(_PARTNER_RENAMES).join(
            partner_classes, "partner_twins", "semi"
        )
        partner_baskets = materialize(partner_baskets, "partner-baskets")
        basket_sizes = partner_baskets.groupBy("basket").agg(
            F.count("*").alias("width")
        )
        size_window = Window.partitionBy("twins").orderBy(desc("width"), "basket")
        item_baskets = self._held.join(item_classes, "twins")
        item_baskets = lookup(
            item_baskets,
            basket_sizes,
            "basket",
            spread_by=["twins"],
            how="inner",
            probe=self._held,
        )
        is_wide = row_number().over(size_window) < col("needed")
        item_baskets = materialize(
            item_baskets.withColumn("is_wide", is_wide), "item-baskets"
        )

        prefix_baskets = repartition_if_small(
            item_baskets.filter("NOT is_wide"), "twins"
        )
        matches = lookup(
            prefix_baskets,
            partner_baskets,
            "basket",
            spread_by=["twins"],
            how="inner",
            probe=item_baskets,
        )
        candidates = matches.groupBy("twins", "partner_twins", "needed").agg(
            F.count("*").alias("shared")
        )
        suffix_baskets = item_baskets.filter("is_wide").select("twins", "basket")
        return self._add_shared(candidates, suffix_baskets).filter("shared >= needed")

    def bulk_pairs(
        self, items: DataFrame, partners: DataFrame, min_shared: int, twins_listed: int
    ) -> DataFrame:
        """Pair each item with the top-ranked partners per class, counting only bulk baskets."""
        is_symmetric = "needed" in items.columns
        threshold = (
            greatest(F.min("needed"), lit(min_shared))
            if is_symmetric
            else lit(min_shared)
        )
        members = self._twins.join(items, "item")
        preference_window = Window.partitionBy("partner_twins").orderBy(
            "preference", "partner"
        )
        top_partners = (
            partners.join(self._twins.withColumnsRenamed(_PARTNER_RENAMES), "partner")
            .withColumn("place", row_number().over(preference_window))
            .filter(col("place") <= twins_listed)
            .select("partner_twins", "partner")
        )
        overlaps = self._overlaps(
            members.groupBy("twins").agg(threshold.alias("needed")), top_partners
        )
        if is_symmetric:
            class_cols = ("twins", "partner_twins")
            overlaps = overlaps.select(
                stack(lit(2), *class_cols, *class_cols[::-1]).alias(*class_cols),
                "shared",
            )
        candidates = overlaps.join(top_partners, "partner_twins")
        pairs = members.select("item", "twins").join(candidates, "twins")
        return pairs.filter(col("item") != col("partner")).select(*_PAIR_COLUMNS)
