"""Intermediate steps between the source exports and the fact tables, exposed for debugging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayfacts.facts import events, schedule_activity, schedules, sessions
from quayfacts.functions import is_finished
from quayfacts.reports.events import count_runs
from quayfacts.snapshot import Snapshot
from quayfacts.vocabulary import DEFAULT_AS_OF

_SCHEDULE_ROW_KEYS = ("schedule_kind", "schedule_id", "transaction_id")


def source_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the exported sessions with their declared schema."""
    return Snapshot(spark, source_dir).sessions


def source_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the exported events with their declared schema, excluding the payload."""
    return Snapshot(spark, source_dir).events


def finished_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the session rows that ran to completion, with or without data."""
    return Snapshot(spark, source_dir).sessions.where(is_finished())


def normalize_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each session row to one typed target and entity, with candidate event boundary timestamps."""
    return sessions.normalize(Snapshot(spark, source_dir).sessions)


def session_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transaction-level runs, marked as candidates for an event's origin and previous run."""
    runs = Snapshot(spark, source_dir).resolved_with_repeats.where(is_finished())
    return runs.select("*", *sessions.candidate_times())


def scoped_events(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return events with their scope and target join keys, flagging those from the last year."""
    return events.with_scope(Snapshot(spark, source_dir).events).select(
        "id",
        "created_at",
        "transaction_id",
        "scope",
        "target_id",
        events.is_recent(as_of).alias("is_recent"),
    )


def recent_events(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return scoped events from the last year, the period covered by the legacy matching rule."""
    return scoped_events(spark, source_dir, as_of).where("is_recent").drop("is_recent")


def event_run_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each event's candidate run count and latest run timestamp."""
    snapshot = Snapshot(spark, source_dir)
    return count_runs(snapshot.events, snapshot.history)


def event_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the origin and previous run for each event that has at least one of them."""
    has_boundary = "origin_session_id IS NOT NULL OR previous_session_id IS NOT NULL"
    timeliness = Snapshot(spark, source_dir).timeliness
    return timeliness.where(has_boundary).selectExpr(
        "id AS event_id", *events.BOUNDARY_COLUMNS
    )


def event_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest successful run at or before each event, omitting unmatched events."""
    matched = event_boundaries(spark, source_dir).where("origin_session_id IS NOT NULL")
    return matched.select("event_id", "origin_session_id", "origin_session_created_at")


def event_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each event's previous run, if any: the run strictly before its origin, or else its latest run."""
    matched = event_boundaries(spark, source_dir).where(
        "previous_session_id IS NOT NULL"
    )
    return matched.select(
        "event_id", "previous_session_id", "previous_session_created_at"
    )


def event_nth_runs(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the two latest runs for each event from the last year, one row per run."""
    snapshot = Snapshot(spark, source_dir)
    return (
        events.latest_two_runs(snapshot.events, snapshot.history, as_of)
        .selectExpr("id AS event_id", "posexplode(runs) AS (place, run)")
        .selectExpr(
            "event_id",
            "place + 1 AS run_rank",
            "run.id AS session_id",
            "run.created_at AS session_created_at",
            "run.succeeded",
        )
    )


def unified_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union both schedule tables into one transaction-level schema, with the refresh-pending flag.

    A shipment schedule has one row per bridge row, or one with a null transaction if none match.
    ``schedule_kind`` is part of the schedule key because IDs overlap between the two tables.
    """
    return Snapshot(spark, source_dir).unified_with_repeats


def schedule_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each schedule's refresh-pending flag and the columns it is derived from."""
    return Snapshot(spark, source_dir).schedules.select(
        "schedule_kind",
        "schedule_id",
        "status",
        "next_refresh_at",
        "last_refresh_at",
        schedules.is_refresh_pending().alias("is_refresh_pending"),
    )


def schedule_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join schedules to sessions on container and target, labeling sessions as early, in scope or late.

    Returns one row per pair, and one for a schedule without sessions. Both bounds of a schedule's span
    are inclusive. The schedule fact table counts these pairs without materializing them.
    """
    snapshot = Snapshot(spark, source_dir)
    return schedule_activity.join_schedules_to_sessions(
        snapshot.unified_with_repeats, snapshot.resolved_with_repeats
    )


def schedule_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return session counts and refresh rate per schedule and transaction, excluding state columns."""
    return Snapshot(spark, source_dir).schedule_facts.drop(
        *schedule_activity.STATE_COLUMNS, "delay"
    )


def refresh_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the delay until the first session for each pending or possibly pending refresh."""
    snapshot = Snapshot(spark, source_dir)
    return schedule_activity.refresh_delays(snapshot.unified, snapshot.resolved).select(
        *_SCHEDULE_ROW_KEYS,
        "next_refresh_at",
        schedules.FIRST_SESSION_WHEN_DUE,
        "delay"
    )
