"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even on long chains. A node's neighbors are aggregated to their
minimum and never collected, so high-degree nodes are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.joins import lookup_join
from tillmart.session import materialize_as_files


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    directed_edges = materialize_as_files(
        edges.select(
            F.greatest(*edges.columns).alias("node"),
            F.least(*edges.columns).alias("to"),
        )
        .filter(F.col("node") != F.col("to"))
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_as_files(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("to", "root")


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("to").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbor of its target node."""
    target_min_neighbors = _get_min_neighbors(edges).withColumnRenamed("node", "to")
    return lookup_join(edges, target_min_neighbors, ["to"]).select(
        "node", F.coalesce("lowest", "to").alias("to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    new_source = F.when(F.col("to") == F.col("lowest"), F.col("node")).otherwise(
        F.col("to")
    )
    return (
        lookup_join(edges, _get_min_neighbors(edges), ["node"])
        .select(new_source.alias("node"), F.col("lowest").alias("to"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other incoming or outgoing edges."""
    endpoints = edges.select(F.posexplode(F.array("node", "to")).alias("end", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return node_degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()
