"""Streaming jobs that track schedule state and refresh delays."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.facts.schedule_activity import (
    get_pending_refreshes,
    with_first_session_when_due,
)
from quayfacts.facts.schedules import (
    FIRST_SESSION_WHEN_DUE,
    is_refresh_pending,
    refresh_delay,
    union_schedules,
)
from quayfacts.facts.sessions import resolve_sessions
from quayfacts.operators.joins import null_safe_semi_join
from quayfacts.operators.versions import get_latest_versions
from quayfacts.scratch import materialize, resolve_output_location
from quayfacts.sinks import MonthlyTable
from quayfacts.snapshot import Snapshot
from quayfacts.streaming.runner import FILES_PER_BATCH, run_stream, read_matching_rows
from quayfacts.vocabulary import SCHEDULE_KEYS


def stream_schedule_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Upsert incoming schedule updates on top of the snapshot, keeping each schedule's latest version.

    Returns one row per schedule, with the refresh-pending flag. Duplicates and older versions are
    ignored. On a tie, an update takes precedence over the snapshot.
    """
    snapshot = Snapshot(spark, source_dir)
    update_stream = union_schedules(
        snapshot.stream("transaction_schedule_updates", files_per_batch),
        snapshot.stream("shipment_schedule_updates", files_per_batch),
    )
    output = resolve_output_location(spark, output_dir)
    table = MonthlyTable(
        output / "table", SCHEDULE_KEYS, "schedule_month", "created_at"
    )
    if not table.exists():
        table.merge(_select_schedule_state(snapshot.schedules))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = read_matching_rows(table, batch_df)
        table.merge(
            get_latest_versions(stored, batch_df, SCHEDULE_KEYS),
            stored,
            batch_id=batch_id,
            in_place=True,
        )

    run_stream(
        snapshot,
        _select_schedule_state(update_stream),
        output,
        process_batch,
        poll_every,
    )
    return table.read().drop("created_at")


def stream_refresh_delay(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Mark each due refresh as served by its first scrape, updating it if an earlier scrape arrives late.

    Returns one row per schedule and container whose refresh is or may be pending. An unserved refresh is
    ``overdue`` if it was due when its schedule was exported, and ``not_due`` otherwise.
    """
    snapshot = Snapshot(spark, source_dir)
    session_stream = snapshot.stream("scraping_sessions", files_per_batch)
    output = resolve_output_location(spark, output_dir)
    merge_keys = (*SCHEDULE_KEYS, "transaction_id")
    table = MonthlyTable(output / "table", merge_keys, "due_month", "next_refresh_at")
    if not table.exists():
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        pending_refreshes = get_pending_refreshes(snapshot.unified)
        table.merge(
            _with_refresh_state(
                pending_refreshes.withColumn(FIRST_SESSION_WHEN_DUE, null_timestamp)
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = table.read().withColumnRenamed(FIRST_SESSION_WHEN_DUE, "served_at")
        join_keys = ("transaction_id", "target_id")
        matched_sessions = materialize(
            null_safe_semi_join(
                resolve_sessions(batch_df, snapshot.members), stored, join_keys
            )
        )
        matched_refreshes = with_first_session_when_due(
            null_safe_semi_join(stored, matched_sessions, join_keys), matched_sessions
        )
        updates = matched_refreshes.where(
            f"NOT least({FIRST_SESSION_WHEN_DUE}, served_at) <=> served_at"
        )
        table.merge(
            _with_refresh_state(updates.drop("served_at")),
            batch_id=batch_id,
            in_place=True,
        )

    run_stream(snapshot, session_stream, output, process_batch, poll_every)
    return table.read().select(
        "schedule_kind",
        "schedule_id",
        "transaction_id",
        "next_refresh_at",
        FIRST_SESSION_WHEN_DUE,
        "delay",
        "refresh_state",
    )


def _select_schedule_state(schedules: DataFrame) -> DataFrame:
    return schedules.select(
        "schedule_kind",
        "schedule_id",
        F.coalesce("transaction_id", "shipment_id").alias("entity_id"),
        "target_type",
        "target_id",
        "status",
        "terminated_at",
        "next_refresh_at",
        "last_refresh_at",
        "_export_timestamp",
        is_refresh_pending().alias("is_refresh_pending"),
        "created_at",
    )


def _with_refresh_state(refreshes: DataFrame) -> DataFrame:
    state = (
        F.when(F.isnotnull(FIRST_SESSION_WHEN_DUE), "served")
        .when(F.isnotnull("delay"), "overdue")
        .otherwise("not_due")
    )
    return refreshes.withColumn("delay", refresh_delay()).withColumn(
        "refresh_state", state
    )
