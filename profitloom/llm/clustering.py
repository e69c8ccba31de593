"""Tiling for pairwise comparisons within buckets, and clustering by connected components."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from profitloom.operators.components import connected_components
from profitloom.operators.forests import spanning_links
from profitloom.storage.workspace import materialize

_LINKS_PER_TASK = 1_000_000


def explode_tiles(bucket: Column, block: Column, num_paired_blocks: Column) -> Column:
    """Explode a bucket member into one row per tile in which it is compared with other members.

    The bucket is split into blocks, and ``block`` is paired with the first ``num_paired_blocks``.
    Each pair produces a ``tile`` key and the member's ``side`` of it, which is always false when a
    block is paired with itself. A tile thus holds at most two blocks, regardless of bucket size.
    """

    def build_tile(other_block: Column) -> Column:
        tile = xxhash64(bucket, least(block, other_block), greatest(block, other_block))
        return struct(tile.alias("tile"), (block > other_block).alias("side"))

    return inline(transform(sequence(lit(0), num_paired_blocks - 1), build_tile))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(one, other)`` with its ``component`` (smallest node id).

    Each task first reduces a bounded share of the edges to a spanning forest, which saves the
    distributed algorithm most of its iterations.
    """
    materialized = materialize(edges.select("one", "other"), "links")
    num_partitions = max(1, math.ceil(materialized.count() / _LINKS_PER_TASK))
    spanning_edges = spanning_links(
        materialized.coalesce(num_partitions), "one", "other"
    )
    return connected_components(spanning_edges, "one", "other")
