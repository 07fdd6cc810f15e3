"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even for long chains, and never increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from changescore.llm.corpus import materialize, with_group_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in `input_edges` (left, right).

    A root is the smallest node in its component. The edges of a high-degree node are never
    collected into a single task.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS root"
    )
    edges = materialize(oriented_edges.where("node > root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("root AS centre", "node AS neighbour")
    symmetric_edges = reversed_edges.union(edges.select("node", "root"))
    min_node = F.min(least("centre", "neighbour"))
    edges_with_min = with_group_aggregates(
        symmetric_edges, ["centre"], lowest=min_node
    ).where("neighbour > centre")
    return edges_with_min.selectExpr("neighbour AS node", "lowest AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(edges, ["node"], lowest=F.min("root"))
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.where("has_root AND n > 1").count() == 0
