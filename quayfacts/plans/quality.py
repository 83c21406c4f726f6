"""Data quality jobs that validate the exports before downstream tables are built."""

from pyspark.sql import DataFrame, SparkSession

from quayfacts.files import Location
from quayfacts.reports import changes, quality
from quayfacts.scratch import resolve_output_location
from quayfacts.sinks import write_table
from quayfacts.snapshot import Snapshot
from quayfacts.sources import SNAPSHOT_TABLES
from quayfacts.sources.schemas import EVENTS_WITH_PAYLOAD_SCHEMA


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the snapshot tables' schemas, and count rows, nulls and distinct values per column.

    One row per table and column, with exact counts. Run it when exports arrive to fail fast on a missing
    column or type mismatch, before any fact table is written.
    """
    snapshot = Snapshot(spark, source_dir)
    return quality.profile_tables(
        {table: snapshot.read(table) for table in SNAPSHOT_TABLES}
    )


def session_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split sessions into the ``clean`` and ``quarantine`` directories, and return all rule violations.

    One row per session and violated rule: zero or two targets, zero or two entities, a shipment without
    members, an unknown context or status, or a timestamp after the export. Each session is written once,
    unchanged.
    """
    snapshot = Snapshot(spark, source_dir)
    validated = quality.validate_sessions(snapshot.sessions, snapshot.bridge)
    return _write_clean_and_quarantine(
        validated, resolve_output_location(spark, output_dir), "id AS session_id"
    )


def schedule_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split schedules into the ``clean`` and ``quarantine`` directories, and return all rule violations.

    One row per schedule and violated rule: no target, an unknown target type, a shipment without members,
    an end time before the start time, no status, or a status inconsistent with the end time. The written
    rows keep their source columns, and ``schedule_kind`` identifies the source table.
    """
    snapshot = Snapshot(spark, source_dir)
    validated = quality.validate_schedules(
        snapshot.schedules, snapshot.bridge
    ).withColumnRenamed("schedule_id", "id")
    return _write_clean_and_quarantine(
        validated,
        resolve_output_location(spark, output_dir),
        "schedule_kind",
        "id AS schedule_id",
    )


def event_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split events into the ``clean`` and ``quarantine`` directories, and return all rule violations.

    Flags events that cannot match any scrape, and duplicates that would be double-counted in timeliness.
    """
    events = Snapshot(spark, source_dir).read_as(
        "container_events", EVENTS_WITH_PAYLOAD_SCHEMA
    )
    return _write_clean_and_quarantine(
        quality.validate_events(events),
        resolve_output_location(spark, output_dir),
        "id AS event_id",
    )


def bridge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing or duplicate bridge rows, shared members and join fan-out per shipment.

    Run it before expanding shipments. ``expanded_row_count`` is the number of rows that the shipment will
    have in ``resolved_sessions``.
    """
    snapshot = Snapshot(spark, source_dir)
    schedules = snapshot.read("shipment_schedules")
    return quality.audit_bridge(snapshot.bridge, snapshot.sessions, schedules)


def session_changes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the session changes in each day's export and how far back the affected sessions date."""
    snapshot = Snapshot(spark, source_dir)
    return changes.summarize_daily_changes(snapshot.sessions, snapshot.session_updates)


def _write_clean_and_quarantine(
    validated: DataFrame, output: Location, *key_exprs: str
) -> DataFrame:
    validated.persist()
    try:
        write_table(
            validated.where("size(broken_rules) = 0").drop("broken_rules"),
            output / "clean",
        )
        quarantined = write_table(
            validated.where("size(broken_rules) > 0"), output / "quarantine"
        )
    finally:
        validated.unpersist()
    return quarantined.selectExpr(*key_exprs, "explode(broken_rules) AS broken_rule")
