"""Streaming job that maintains the event timeliness table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.facts import events
from quayfacts.facts.sessions import resolve_sessions
from quayfacts.functions import is_finished
from quayfacts.operators.key_ranges import build_range_predicate
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize, resolve_output_location
from quayfacts.sinks import BatchLog, MonthlyTable, months_in
from quayfacts.snapshot import Snapshot
from quayfacts.sources.schemas import EVENTS_SCHEMA, PAYLOAD_COLUMN
from quayfacts.streaming.runner import FILES_PER_BATCH, run_stream


def stream_event_timeliness(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: timedelta | None = None,
    all_event_columns: bool = False,
) -> DataFrame:
    """Match incoming events to their origin and previous run, and update them for late-arriving runs.

    A run of any age can be an event's origin, so all runs are retained in ``<output_dir>/runs``. Each
    micro-batch processes its new events and recomputes stored events at or after one of its new runs.
    ``all_event_columns`` also includes the extra columns of the first event file, except the payload.
    """
    snapshot = Snapshot(spark, source_dir)
    output = resolve_output_location(spark, output_dir)
    schema = EVENTS_SCHEMA
    if all_event_columns:
        schema = snapshot.full_schema(
            "container_events", PAYLOAD_COLUMN, recursiveFileLookup="true"
        )
    events_stream = snapshot.stream("container_events", files_per_batch, schema)
    sessions_stream = snapshot.stream("scraping_sessions", files_per_batch).where(
        is_finished()
    )
    runs = BatchLog(
        output / "runs",
        resolve_sessions(sessions_stream, snapshot.members).schema,
        sorted_by="transaction_id",
    )
    table = MonthlyTable(output / "table", ["id"], "event_month", "created_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = (
            batch_df.where("event IS NOT NULL").select("event.*").dropDuplicates(["id"])
        )
        new_runs_df = runs.append(
            resolve_sessions(batch_df.where("event IS NULL"), snapshot.members),
            batch_id,
        )
        if not table.exists():
            facts_df = events.timeliness(
                new_events_df.select(*EVENTS_SCHEMA.names), new_runs_df
            )
            table.merge(events.with_event_columns(new_events_df, facts_df))
            return
        stored_df = table.read_since(
            batch_df.selectExpr("coalesce(event.created_at, created_at)")
        )
        facts_df = stored_df.select(*EVENTS_SCHEMA.names, *events.BOUNDARY_COLUMNS)
        affected_df = events.find_affected_events(facts_df, new_runs_df).join(
            new_events_df, "id", "left_anti"
        )
        affected_df = events.with_event_columns(
            stored_df.select(*schema.names), affected_df
        )
        pending_df = materialize(union_all(new_events_df, affected_df))
        projected_df = pending_df.select(*EVENTS_SCHEMA.names, "stated")
        changed_df = events.recompute_changed_timeliness(
            projected_df, _load_candidate_runs(projected_df, runs, facts_df)
        ).drop("stated")
        table.merge(
            events.with_event_columns(pending_df.drop("stated"), changed_df),
            in_place=True,
        )

    input_stream = union_all(
        events_stream.select(F.struct("*").alias("event")), sessions_stream
    )
    run_stream(snapshot, input_stream, output, process_batch, poll_every)
    return table.read()


def _load_candidate_runs(
    pending_df: DataFrame, runs: BatchLog, facts_df: DataFrame
) -> DataFrame:
    """Load the stored runs needed by the pending events, at a cost that does not grow with the stream's age.

    Most lookups resolve within the events' months and the preceding one. Older months are searched only
    for the remaining containers. These are mostly new, in which case no old file overlaps their id range.
    """
    first_month = min(months_in(pending_df, "created_at"), default=date.max)
    old_months = {
        month for month in runs.months() if first_month - month > timedelta(days=31)
    }
    recent_runs_df = materialize(
        events.get_recent_matching_runs(
            pending_df, runs.read(runs.months() - old_months), facts_df
        )
    )
    if not old_months:
        return recent_runs_df
    unresolved_df = materialize(
        events.find_events_needing_older_runs(pending_df, recent_runs_df)
    )
    older_runs_df = runs.read(old_months).where(
        build_range_predicate(unresolved_df, "transaction_id")
    )
    return recent_runs_df.unionByName(
        materialize(events.get_matching_runs(unresolved_df, older_runs_df))
    )
