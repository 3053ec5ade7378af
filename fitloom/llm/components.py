"""Distributed connected components over a DataFrame of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from fitloom.llm.joins import skew_join_groups
from fitloom.session import materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest id in its component, given edges (``node``, ``root``) between integer ids.

    The result has the same columns, with one row per connected node except the smallest in each component. Edges are
    undirected and may be duplicated; self-loops and edges with a null endpoint are ignored.

    Edges are oriented toward the smaller id. Each iteration repoints a node's edge to its smallest neighbour at that
    neighbour's smallest and moves its other edges too, halving path lengths. Each is materialized in the shared folder.
    """
    edges, n_edges = materialize_with_count(
        _orient_edges(edges, col("node"), col("root"))
    )
    while True:
        unconverged, n_unconverged = materialize_with_count(
            _find_unconverged_nodes(edges)
        )
        if not n_unconverged:
            return edges
        for endpoint in ("node", "root"):
            node_stats = unconverged.select(
                col("node").alias(endpoint),
                col("smallest").alias(f"past_{endpoint}"),
                "degree",
            )
            edges = skew_join_groups(
                edges, node_stats, [endpoint], "degree", 2 * n_edges
            ).drop("degree")
        src = when(col("past_node") != col("root"), col("past_node")).otherwise(
            col("node")
        )
        edges, n_edges = materialize_with_count(
            _orient_edges(edges, src, coalesce("past_root", "root"))
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return oriented.where(col("node") != col("root")).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and degree above one. Empty once every component is a star."""
    endpoints = edges.unionByName(
        edges.select(col("root").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("smallest"), count("*").alias("degree")
    )
    return nodes.where(col("smallest").isNotNull() & (col("degree") > 1))
