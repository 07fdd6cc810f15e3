"""Resolve linked chains to their terminal nodes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from changescore.workspace import materialize

_MAX_DOUBLINGS = 62


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Find the terminal node for every node in `links_df` (node, successor, tail).

    Returns node, hops (the node count of its path, including both ends) and the `tail` of the
    terminal node, which has no successor. Uses pointer jumping: each iteration points every
    unresolved node at its successor's successor, so the iteration count is logarithmic in the
    length of the longest chain. An iteration materializes only the nodes that were unresolved.
    """
    iterations = [
        links_df.select(
            "node", "successor", "tail", lit(1).cast("bigint").alias("hops")
        )
    ]
    for _ in range(_MAX_DOUBLINGS):
        resolved_df = reduce(DataFrame.union, iterations).where("successor IS NULL")
        unresolved_df = iterations[-1].where("successor IS NOT NULL")
        if unresolved_df.isEmpty():
            return resolved_df.drop("successor")
        advanced_df = (
            unresolved_df.alias("near")
            .join(
                resolved_df.union(unresolved_df).alias("far"),
                expr("near.successor = far.node"),
            )
            .selectExpr(
                "near.node", "far.successor", "far.tail", "near.hops + far.hops AS hops"
            )
        )
        iterations.append(materialize(advanced_df, "chains"))
    raise ValueError("the links form a cycle")
