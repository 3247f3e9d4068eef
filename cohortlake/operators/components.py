"""Connected components using the alternating star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cohortlake.operators.joins import lookup_join
from cohortlake.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node of its component.

    Roots and isolated nodes are omitted. The number of iterations is logarithmic in the length of the longest path,
    the edge count never increases, and no step collects all of a node's neighbours in one task.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as root")
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges.root).alias("least")
    )
    return (
        lookup_join(edges, min_neighbours, "root")
        .selectExpr("node", "coalesce(least, root) as root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = lookup_join(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    adjacency = edges.selectExpr(
        "stack(2, node, root, root, node) as (centre, neighbour)"
    )
    nodes = adjacency.groupBy("centre").agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return nodes.filter("least < centre and degree > 1").isEmpty()
