"""Jobs that each build one fact table, write it as Parquet and return the written table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayfacts.facts import events, schedule_activity
from quayfacts.scratch import resolve_output_location
from quayfacts.sinks import write_table
from quayfacts.snapshot import Snapshot
from quayfacts.vocabulary import DEFAULT_AS_OF


def session_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate session counts, outcomes and timestamps per entity, target and context.

    Shipments are not expanded, and a session that was exported twice counts once. Unlike the other
    fact tables, this one is never overwritten: the job fails if its output directory exists.
    """
    stats = Snapshot(spark, source_dir).derive("session_stats")
    return write_table(
        stats, resolve_output_location(spark, output_dir), "errorifexists"
    )


def resolved_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve all sessions to transaction level, expanding shipment sessions to one row per member.

    A shipment scrape covers all of its containers, so events and schedules are joined to this table.
    Duplicate session and bridge rows fan out in the join.
    """
    resolved = Snapshot(spark, source_dir).derive("resolved_sessions")
    return write_table(resolved, resolve_output_location(spark, output_dir))


def event_timeliness(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    all_event_columns: bool = False,
) -> DataFrame:
    """Match each event to the successful scrape that detected it and to the preceding run.

    The event appeared at the target between the two, which bounds its detection latency.
    ``all_event_columns`` also keeps source columns outside the declared schema, except the payload.
    """
    facts = Snapshot(spark, source_dir).derive(
        "event_timeliness", all_event_columns=all_event_columns
    )
    return write_table(facts, resolve_output_location(spark, output_dir))


def event_timeliness_compat(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    all_event_columns: bool = False,
) -> DataFrame:
    """Build backward-compatible event timeliness, with the event's own id as previous_session_id."""
    facts = Snapshot(spark, source_dir).derive(
        "event_timeliness", all_event_columns=all_event_columns
    )
    return write_table(
        events.with_event_id_as_previous(facts),
        resolve_output_location(spark, output_dir),
    )


def events_facts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    all_event_columns: bool = False,
) -> DataFrame:
    """Match each event from the last year to its latest and second-latest run (the legacy method).

    The lookback ends at ``as_of``, so the result is independent of the job's run date. Older events are
    kept but left unmatched.
    """
    facts = Snapshot(spark, source_dir).derive("events_facts", as_of, all_event_columns)
    return write_table(facts, resolve_output_location(spark, output_dir))


def search_engine_facts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute session counts, refresh rate and refresh delay per schedule and transaction.

    Sessions are counted by timeliness and outcome, showing whether scheduled scrapes ran and were on time.
    """
    facts = Snapshot(spark, source_dir).derive("search_engine_facts")
    return write_table(facts, resolve_output_location(spark, output_dir))


def search_engine_facts_compat(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the backward-compatible schedule fact table, joining state on schedule id only.

    A shipment schedule with k members fans out to k * k rows. New consumers should not use this table.
    """
    snapshot = Snapshot(spark, source_dir)
    facts = schedule_activity.schedule_facts_by_id(
        snapshot.unified_with_repeats, snapshot.history
    )
    return write_table(facts, resolve_output_location(spark, output_dir))
