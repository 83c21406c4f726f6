"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of passes is logarithmic in chain length, the edge count never grows, and
a node's adjacency list is never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.joins import join_groups
from quayfacts.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null node columns and is treated as undirected.
    """
    node_columns = edges.columns
    edges = materialize(
        edges.select(
            F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
        )
        .where("high > low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    not_converged = F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("node").agg(not_converged).where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return join_groups(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return (
        join_groups(edges, _smallest_neighbours(edges), ["high"])
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
