"""Distributed connected components for graphs that may not fit on one machine.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It converges in few iterations even on long chains, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from candlemill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component, size)` for each node linked to another. A component's ID is its minimum node."""
    src, dst = map(col, edges.columns)
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    star_edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _has_converged(star_edges):
        star_edges = _small_star(_large_star(star_edges))
    sizes = materialize(star_edges.groupBy("low").agg((count("*") + 1).alias("size")))
    members = (
        star_edges.join(sizes, "low")
        .select("high", "low", "size")
        .union(sizes.select("low", "low", "size"))
    )
    return members.toDF("node", "component", "size")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a star center or a leaf pointing to exactly one center."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("side") == "high").alias("points"), count("*").alias("degree")
    )
    return nodes.filter("points AND degree > 1").isEmpty()


def _min_neighbors(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbor of each node that has a smaller one.

    The result is materialized because AQE only splits skewed partitions in a join between two plain tables.
    """
    return materialize(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    joined_df = edges.join(_min_neighbors(edges), col("low") == col("node"), "left")
    return materialize(
        joined_df.select("high", coalesce("least", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    joined_df = edges.join(_min_neighbors(edges), col("high") == col("node"))
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return materialize(
        joined_df.select(high.alias("high"), col("least").alias("low")).distinct()
    )
