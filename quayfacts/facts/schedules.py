"""Unify the two refresh schedule tables and derive each schedule's span and next refresh state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.bridge import expand_shipments
from quayfacts.functions import seconds_between
from quayfacts.vocabulary import TERMINATED

FIRST_SESSION_WHEN_DUE = "first_session_after_next_refresh_created_at"


def union_schedules(
    transaction_schedules: DataFrame, shipment_schedules: DataFrame
) -> DataFrame:
    """Union both schedule tables, tagging rows with ``schedule_kind``. Missing columns are filled with null."""
    transaction_rows = transaction_schedules.selectExpr(
        "'transaction' AS schedule_kind", "*"
    )
    shipment_rows = shipment_schedules.selectExpr("'shipment' AS schedule_kind", "*")
    unioned = transaction_rows.unionByName(shipment_rows, allowMissingColumns=True)
    return unioned.withColumnRenamed("id", "schedule_id")


def expand_schedules(
    schedules: DataFrame, bridge: DataFrame, piles: bool = True
) -> DataFrame:
    """Expand unioned schedules to transaction level, fanning out each shipment schedule to its members."""
    return expand_shipments(schedules, bridge, piles=piles).select(
        "schedule_kind",
        "schedule_id",
        "created_at",
        "target_id",
        "target_type",
        "search_type",
        "status",
        "transaction_id",
        "terminated_at",
        "termination_code",
        "context",
        "derived_from_shipment",
        "_export_timestamp",
        "next_refresh_at",
        "last_refresh_at",
        is_refresh_pending().alias("is_refresh_pending"),
    )


def is_refresh_pending() -> Column:
    """Return whether a non-terminated schedule has a pending refresh, or null if that depends on a null status."""
    has_next_refresh = F.expr(
        "coalesce(next_refresh_at > last_refresh_at, next_refresh_at IS NOT NULL)"
    )
    return has_next_refresh & (F.col("status") != TERMINATED)


def refresh_delay() -> Column:
    """Return the seconds from a refresh's due time to its first session, or to the export if it has none.

    Null if ``is_refresh_pending`` is false, or if the refresh has no session and was not due at export time.
    """
    overdue_export_time = F.expr(
        "if(_export_timestamp >= next_refresh_at, _export_timestamp, NULL)"
    )
    delay_seconds = seconds_between(
        "next_refresh_at", F.coalesce(FIRST_SESSION_WHEN_DUE, overdue_export_time)
    )
    return F.when(F.expr("is_refresh_pending IS NOT FALSE"), delay_seconds)


def schedule_scope() -> Column:
    """Return a schedule's scope, which is its uppercased ``target_type``."""
    return F.upper("target_type")


def with_span(schedules: DataFrame) -> DataFrame:
    """Add ``scope``, ``span_start`` and ``span_end``. An open schedule's span ends at its export timestamp."""
    return schedules.withColumns(
        {
            "scope": schedule_scope(),
            "span_start": F.col("created_at"),
            "span_end": F.coalesce("terminated_at", "_export_timestamp"),
        }
    )


def with_valid_span(schedules: DataFrame) -> DataFrame:
    """Apply ``with_span`` and drop schedules whose span ends before it starts."""
    return with_span(schedules).where("span_start <= span_end")
