"""Expected hitting times for many small Markov chains, computed in parallel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def expected_steps(
    transitions: DataFrame,
    keys: Sequence[str],
    states: Sequence[str],
    target_state: str,
) -> DataFrame:
    """Compute the expected steps from each ``source`` state to the next visit to ``target_state``, per key.

    ``transitions`` holds the ``weight`` of each transition from ``source`` to ``destination``. The result
    has the source's total ``weight`` and its ``steps``, null unless the target is reached with probability 1.

    Non-target states are eliminated one at a time by redistributing their incoming weight over their
    outgoing transitions. This solves the chain exactly, without iteration, and uses no subtraction,
    so weights that should be zero are exactly zero.
    """
    inflow_columns = {state: f"into_{index}" for index, state in enumerate(states)}
    chain = transitions.groupBy(*keys, "source").agg(
        F.expr("sum(weight) AS weight"),
        F.expr("double(sum(weight)) AS cost"),
        F.expr("0D AS lost"),
        *(
            F.sum(
                F.when(F.col("destination") == state, F.col("weight")).otherwise(0.0)
            ).alias(name)
            for state, name in inflow_columns.items()
        ),
    )
    remaining_columns = [*inflow_columns.values(), "lost"]
    for state in states:
        if state != target_state:
            remaining_columns.remove(inflow_columns[state])
            chain = _eliminate_state(
                chain, keys, state, inflow_columns[state], remaining_columns
            )
    steps_sql = (
        f"if(lost = 0, try_divide(cost, {inflow_columns[target_state]}), NULL) AS steps"
    )
    return chain.selectExpr(*keys, "source", "weight", steps_sql)


def _eliminate_state(
    chain: DataFrame,
    keys: Sequence[str],
    state: str,
    inflow_column: str,
    outflow_columns: Sequence[str],
) -> DataFrame:
    """Redistribute each row's inflow to ``state`` over that state's outflows, or to ``lost`` if it has none."""
    state_row = F.when(F.col("source") == state, F.struct("cost", *outflow_columns))
    outflow_sql = " + ".join(f"via.{name}" for name in outflow_columns)
    chain = chain.withColumn("via", F.max(state_row).over(Window.partitionBy(*keys)))
    chain = chain.withColumn(
        "visits", F.expr(f"try_divide({inflow_column}, {outflow_sql})")
    )
    redistributed_exprs = [
        f"{name} + coalesce(visits * via.{name}, {inflow_column if name == 'lost' else 0}) AS {name}"
        for name in ("cost", *outflow_columns)
    ]
    return chain.selectExpr(*keys, "source", "weight", *redistributed_exprs)
