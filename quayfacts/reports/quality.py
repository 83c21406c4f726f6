"""Data quality checks on the raw exports."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.bridge import (
    IS_SHIPMENT_LEVEL,
    select_memberships,
    with_member_count,
)
from quayfacts.facts.events import with_scope
from quayfacts.facts.schedules import schedule_scope
from quayfacts.functions import names_where, status_in, sums_of
from quayfacts.operators.joins import join_groups
from quayfacts.operators.shuffles import repartition_by_row_count
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize
from quayfacts.vocabulary import SCOPES, SESSION_STATUSES, TERMINATED

# A cell uses a fraction of a row's memory, so a task can aggregate this many cells per row it could sort.
CELLS_PER_ROW = 8


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of every table.

    Values are pre-aggregated per batch so that frequent values do not cause skew. The partial counts are
    repartitioned by value, into enough partitions to bound the values each task holds in memory.
    """
    cells = union_all(
        *(part for name, df in tables.items() for part in _count_cell_values(name, df))
    )
    value_cols = [name for name in cells.columns if name.startswith("value_")]
    is_null = " AND ".join(f"{name} IS NULL" for name in value_cols)
    cell_count = sum(df.count() * len(df.columns) for df in tables.values())
    return (
        repartition_by_row_count(
            cells, cell_count / CELLS_PER_ROW, "table_name", "column_name", *value_cols
        )
        .groupBy("table_name", "column_name", *value_cols)
        .agg(*sums_of("row_count"))
        .groupBy("table_name", "column_name")
        .agg(
            *sums_of("row_count"),
            F.expr(f"sum(if({is_null}, row_count, 0)) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        )
    )


def _count_cell_values(table_name: str, table: DataFrame) -> list[DataFrame]:
    """Return typed value counts per batch, plus an uncounted placeholder per column in case the table is empty."""
    dtypes = dict(table.dtypes)
    col_by_dtype = {dtype: name for name, dtype in dtypes.items()}

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, col_dtype in dtypes.items():
                values, counts = batch[name].value_counts().flatten()
                arrays = {
                    f"value_{dtype}": (
                        values
                        if dtype == col_dtype
                        else pa.nulls(len(values), batch[example_col].type)
                    )
                    for dtype, example_col in col_by_dtype.items()
                }
                yield pa.record_batch(
                    {
                        "column_name": pa.repeat(name, len(values)),
                        "row_count": counts,
                        **arrays,
                    }
                )

    schema = ", ".join(
        [
            "column_name string",
            "row_count bigint",
            *(f"`value_{dt}` {dt}" for dt in col_by_dtype),
        ]
    )
    col_names = F.explode(F.lit(table.columns)).alias("column_name")
    parts = [
        table.mapInArrow(count_values, schema),
        table.sparkSession.range(1, numPartitions=1).select(col_names),
    ]
    return [part.withColumn("table_name", F.lit(table_name)) for part in parts]


def validate_sessions(sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Deduplicate sessions and add a ``broken_rules`` array of failed validation rules."""
    rules = {
        "no_target": "terminal_id IS NULL AND shipping_line_id IS NULL",
        "two_targets": "terminal_id IS NOT NULL AND shipping_line_id IS NOT NULL",
        "no_entity": "transaction_id IS NULL AND shipment_id IS NULL",
        "two_entities": "transaction_id IS NOT NULL AND shipment_id IS NOT NULL",
        "empty_shipment": "member_count = 0",
        "unknown_context": F.isnull("context") | ~F.col("context").isin(*SCOPES),
        "unknown_status": F.isnull("status") | ~status_in(*SESSION_STATUSES),
        "after_export": "created_at > _export_timestamp",
    }
    return _apply_validation_rules(sessions, bridge, rules).distinct()


def validate_schedules(schedules: DataFrame, bridge: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array of failed validation rules to the unioned schedules."""
    is_terminated = F.col("status") == TERMINATED
    rules = {
        "no_target": "target_id IS NULL",
        "unknown_target_type": F.isnull("target_type")
        | ~schedule_scope().isin(*SCOPES),
        "ends_before_start": "terminated_at < created_at",
        "no_status": "status IS NULL",
        "missing_end": is_terminated & F.isnull("terminated_at"),
        "unexpected_end": ~is_terminated & F.isnotnull("terminated_at"),
        "empty_shipment": "member_count = 0",
    }
    return _apply_validation_rules(schedules, bridge, rules)


def validate_events(events_with_payload: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array of failed validation rules to each event and drop its payload.

    An event is a duplicate if one with a lower ID matches it on all other columns. Payloads are compared
    by a SHA-256 hash of their full text, so they are read once and never shuffled.
    """
    events = materialize(
        events_with_payload.withColumn("data", F.unhex(F.sha2("data", 256)))
    )
    content_cols = [name for name in events.columns if name != "id"]
    content_counts = events.groupBy(*content_cols).agg(
        F.min("id").alias("first_id"), F.count("*").alias("records")
    )
    rules = {
        "unknown_source": "scope IS NULL",
        "no_transaction": "transaction_id IS NULL",
        "no_target": "target_id IS NULL",
        "recorded_again": "id > first_id",
    }
    joined = with_scope(
        join_groups(events, content_counts.where("records > 1"), content_cols, "left")
    )
    return joined.select(
        *events.columns, names_where(rules).alias("broken_rules")
    ).drop("data")


def _apply_validation_rules(
    df: DataFrame, bridge: DataFrame, rules: Mapping
) -> DataFrame:
    broken_rules = names_where(rules).alias("broken_rules")
    return with_member_count(df, bridge).select(*df.columns, broken_rules)


def audit_bridge(
    bridge: DataFrame, sessions: DataFrame, shipment_schedules: DataFrame
) -> DataFrame:
    """Count each shipment's bridge rows, members, session rows and schedules, and compute its join fan-out."""
    pair_counts = (
        select_memberships(bridge).groupBy("shipment_id", "transaction_id").count()
    )
    shared_flags = (
        select_memberships(bridge)
        .groupBy("transaction_id")
        .agg(F.expr("min(shipment_id) < max(shipment_id) AS is_shared"))
    )
    partial_counts = union_all(
        join_groups(pair_counts, shared_flags, ["transaction_id"]).selectExpr(
            "shipment_id",
            "count AS bridge_row_count",
            "1 AS member_count",
            "int(is_shared) AS shared_member_count",
        ),
        sessions.where(IS_SHIPMENT_LEVEL).selectExpr(
            "shipment_id", "1 AS session_row_count"
        ),
        shipment_schedules.selectExpr("shipment_id", "1 AS schedule_count"),
    )
    return (
        partial_counts.groupBy("shipment_id")
        .agg(*sums_of(*partial_counts.columns[1:]))
        .withColumn(
            "expanded_row_count",
            F.expr("session_row_count * greatest(bridge_row_count, 1)"),
        )
    )
