"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.operators.joins import lookup_join
from coverloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``high > low``) until every node points to its component's minimum node.

    Alternates large-star and small-star steps as in Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves the length
    of a chain.
    """
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        if _is_star_forest(edges):
            return edges


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of the ``endpoint_col`` node and its neighbors."""
    min_neighbors = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    joined_df = lookup_join(edges, min_neighbors, endpoint_col, ["high", "low"])
    return joined_df.withColumn("lowest", F.coalesce("lowest", endpoint_col))


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges, "low").selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbor(edges, "high")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter("points AND edges > 1").isEmpty()
