"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps preserve
connectivity without increasing the edge count. Paths shrink geometrically, so even very long ones
converge in a few iterations. Edges always point from a ``node`` to a smaller ``parent``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from profitloom.operators.joins import lookup
from profitloom.storage.workspace import iterate


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if one exists."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, "parent", spread_by=["node"])
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, probe: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and connect the node's other parents to it."""
    joined = lookup(
        edges, _min_parents(edges), "node", spread_by=["parent"], probe=probe
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _large_then_small_star(edges: DataFrame) -> DataFrame:
    return _small_star(_large_star(edges), probe=edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.unpivot([], ["node", "parent"], "end", "member")
    node_stats = endpoints.groupBy("member").agg(
        count("*").alias("degree"), bool_or(col("end") == "node").alias("has_parent")
    )
    return node_stats.filter(col("has_parent") & (col("degree") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the smallest node ID."""
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = iterate(edges.distinct(), _large_then_small_star, _is_star_forest, "links")
    roots = (
        edges.select("parent").distinct().select(col("parent").alias("node"), "parent")
    )
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def with_component_aggregates(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by ``component`` and join the results back to each member row."""
    summary = members.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(members, summary, "component", spread_by=["node"])
