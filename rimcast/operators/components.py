"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even on long chains and never collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from rimcast.operators.joins import lookup_join
from rimcast.sources.scratch import materialize


def find_component_roots(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node."""
    edges = pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter("root < node").distinct())
    while True:
        edges = materialize(_large_star(edges))
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(edges))


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_col)).agg(
        F.min(edges["root"]).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "node"), "node")
    child_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        child_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, has_root)")
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("n"), F.max("has_root").alias("has_root")
    )
    return degrees.filter("has_root AND n > 1").isEmpty()
