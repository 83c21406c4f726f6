"""Chain traversal by pointer jumping, in a number of passes logarithmic in the chain length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayfacts.scratch import materialize


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each ``node`` on the chains that begin at ``start_nodes``, once per chain that contains it.

    ``edges`` must be acyclic and map each node to at most one ``next``. Nodes are scoped by ``keys``,
    which must be non-null. Repeated self-joins double the jump length until it exceeds every chain.
    Applying the jumps from longest to shortest then visits every intermediate node.
    """
    node_key = [*keys, "node"]
    jumps = [materialize(edges.select(*node_key, "next"))]
    while not jumps[-1].isEmpty():
        next_jump = jumps[-1].toDF(*keys, "next", "beyond")
        jumps.append(
            materialize(
                jumps[-1]
                .join(next_jump, [*keys, "next"])
                .selectExpr(*node_key, "beyond AS next")
            )
        )
    reachable = start_nodes.select(*node_key)
    for jump in reversed(jumps[:-1]):
        expand_sql = "explode(nvl2(next, array(node, next), array(node))) AS node"
        reachable = reachable.join(jump, node_key, "left").selectExpr(*keys, expand_sql)
    return reachable
