"""Reports on consecutive scrapes within a series of repeated lookups."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.facts.sessions import select_series_sessions, with_references
from quayfacts.functions import (
    all_set,
    is_failed,
    is_finished,
    is_successful,
    ratio,
    seconds_between,
    status_in,
)
from quayfacts.operators.asof import as_of_join, just_after
from quayfacts.operators.distribution import describe_values
from quayfacts.operators.hot_keys import Rows
from quayfacts.operators.markov import expected_steps
from quayfacts.operators.measures import count_before, first_after, last_before
from quayfacts.operators.timeline import Timeline
from quayfacts.vocabulary import COMPLETED, IN_PROGRESS, SERIES_KEYS, SESSION_STATUSES

_ORDER_COLUMNS = ("created_at", "id")
_TARGET_CONTEXT_KEYS = ("target_type", "target_id", "context")


def find_failure_streaks(sessions: DataFrame) -> DataFrame:
    """Find each streak of consecutive failures in a series, with the finished session that ended it.

    Sessions that neither failed nor finished are ignored. Failures belong to the same streak if and
    only if they share the same next finished session.
    """
    failed_or_finished = select_series_sessions(
        sessions.where(is_failed() | is_finished()), is_failed().alias("failed")
    )
    session_struct = F.struct(*_ORDER_COLUMNS)
    timeline = Timeline.of(failed_or_finished, SERIES_KEYS, _ORDER_COLUMNS)
    return (
        timeline.scan(recovery=first_after(session_struct).among(~F.col("failed")))
        .rows.where("failed")
        .groupBy(*SERIES_KEYS, "recovery")
        .agg(F.min(session_struct).alias("opening"), F.count("*").alias("failed_count"))
        .select(
            "entity_type",
            "entity_id",
            *_TARGET_CONTEXT_KEYS,
            F.expr("opening.id AS first_session_id"),
            F.expr("opening.created_at AS started_at"),
            "failed_count",
            F.expr("recovery.id AS recovery_session_id"),
            seconds_between("opening.created_at", "recovery.created_at").alias(
                "recovery_seconds"
            ),
        )
    )


def count_status_transitions(sessions: DataFrame) -> DataFrame:
    """Count the transitions between known statuses within a series, per target and context."""
    valid_sessions = select_series_sessions(
        sessions.where(status_in(*SESSION_STATUSES)), F.expr("status AS to_status")
    )
    timeline = Timeline.of(valid_sessions, SERIES_KEYS, _ORDER_COLUMNS).scan(
        from_status=last_before("to_status")
    )
    outgoing_count = F.sum("transition_count").over(
        Window.partitionBy(*_TARGET_CONTEXT_KEYS, "from_status")
    )
    return (
        timeline.rows.where("from_status IS NOT NULL")
        .groupBy(*_TARGET_CONTEXT_KEYS, "from_status", "to_status")
        .agg(F.count("*").alias("transition_count"))
        .withColumn("share", ratio("transition_count", outgoing_count))
    )


def compute_scrapes_to_success(status_transitions: DataFrame) -> DataFrame:
    """Compute the expected number of scrapes from each status to the next success.

    The output of ``count_status_transitions`` is treated as a Markov chain. The result is null where
    the chain may never reach a success.
    """
    chain = status_transitions.selectExpr(
        *_TARGET_CONTEXT_KEYS,
        "from_status AS source",
        "to_status AS destination",
        "transition_count AS weight",
    )
    return expected_steps(
        chain, _TARGET_CONTEXT_KEYS, SESSION_STATUSES, COMPLETED
    ).withColumnsRenamed(
        {
            "source": "from_status",
            "weight": "transition_count",
            "steps": "expected_scrapes",
        }
    )


def compute_cadence(sessions: DataFrame) -> DataFrame:
    """Compute the exact distribution of seconds between sessions in a series, per target and context."""
    timeline = Timeline.of(
        select_series_sessions(sessions), SERIES_KEYS, _ORDER_COLUMNS
    )
    gaps = (
        timeline.scan(previous_at=last_before("created_at"), earlier=count_before())
        .rows.where("earlier > 0")
        .withColumn("gap", seconds_between("previous_at", "created_at"))
    )
    first_gap_count = F.expr("count_if(earlier = 1)")
    return describe_values(
        gaps, _TARGET_CONTEXT_KEYS, "gap", (50, 90), series_count=first_gap_count
    ).select(
        *_TARGET_CONTEXT_KEYS,
        "series_count",
        "gap_count",
        "gap_mean",
        "gap_p50",
        "gap_p90",
        "gap_max",
    )


def find_redundant_scrapes(resolved: Rows, freshness_ttl: timedelta) -> DataFrame:
    """Find container scrapes that ran within ``freshness_ttl`` after a success for the same lookup."""
    keys = ("transaction_id", "target_id", "context")
    last_success = last_before(
        F.struct(*_ORDER_COLUMNS, "derived_from_shipment")
    ).among(is_successful())
    timeline = Timeline.of(resolved.where(all_set(*keys)), keys, _ORDER_COLUMNS).scan(
        success=last_success
    )
    return timeline.rows.where(
        F.expr("created_at - success.created_at") <= F.lit(freshness_ttl)
    ).select(
        "transaction_id",
        F.expr("id AS session_id"),
        F.expr("success.id AS earlier_session_id"),
        seconds_between("success.created_at", "created_at").alias("gap_seconds"),
        F.expr("derived_from_shipment <=> success.derived_from_shipment AS same_route"),
    )


def find_stuck_sessions(sessions: DataFrame, stuck_after: timedelta) -> DataFrame:
    """Find in-progress sessions older than ``stuck_after`` at export, each with its series' next finished run."""
    age = F.expr("_export_timestamp - created_at")
    stuck = (
        with_references(
            sessions.where(status_in(IN_PROGRESS) & (age > F.lit(stuck_after)))
        )
        .select(*SERIES_KEYS, *_ORDER_COLUMNS, "_export_timestamp")
        .distinct()
    )
    finished = select_series_sessions(sessions.where(is_finished()))
    successor = first_after(F.struct(*_ORDER_COLUMNS))
    return as_of_join(
        stuck, finished, SERIES_KEYS, just_after("created_at"), successor=successor
    ).select(
        F.expr("id AS session_id"),
        "created_at",
        seconds_between("created_at", "_export_timestamp").alias("age_seconds"),
        F.expr("successor.id AS successor_session_id"),
        F.expr("successor.created_at AS successor_created_at"),
    )
