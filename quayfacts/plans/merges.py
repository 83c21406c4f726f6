"""Jobs that incrementally merge later exports into a stored table.

On its first run, each job does an initial load from the snapshot into ``<output_dir>/table``. Every
run, including the first, then recomputes only the rows affected by new updates and rewrites only their
month partitions. The current version of an id is its latest export; on a tie, an update takes
precedence over the snapshot. An interrupted job is safe to rerun, and a run with no new updates leaves
the table unchanged.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.facts import events, history, schedule_activity, schedules, sessions
from quayfacts.files import Location
from quayfacts.operators.hot_keys import Sampled
from quayfacts.operators.joins import null_safe_semi_join
from quayfacts.operators.key_filter import KeyFilter
from quayfacts.scratch import materialize, resolve_output_location, scratch_scope
from quayfacts.sinks import MonthlyTable, pin_settings, write_table
from quayfacts.snapshot import Snapshot
from quayfacts.sources.revisions import UpdateTracker
from quayfacts.vocabulary import LOOKUP_KEYS, SCHEDULE_KEYS, SERIES_KEYS

_SESSION_TABLES = ("scraping_sessions",)
_RESOLVED_SESSION_TABLES = (*_SESSION_TABLES, "shipment_transactions")
_SCHEDULE_TABLES = ("transaction_schedules", "shipment_schedules")


def session_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each session, marked as inserted, updated or unchanged.

    The table has one row per session, partitioned by creation month. An older version never overwrites a
    newer one, and nothing is deleted. ``merge_action`` is relative to the session's row in the snapshot.
    """
    with _merge_context(spark, source_dir, output_dir, _SESSION_TABLES) as (
        snapshot,
        output,
    ):
        tracker = _session_revisions(snapshot, output)
        table = MonthlyTable(output / "table", ["id"], "session_month", "created_at")
        if not table.exists():
            table.merge(
                snapshot.sessions.distinct().withColumn(
                    "merge_action", F.lit("unchanged")
                )
            )
        if tracker.has_news():
            current = history.with_merge_action(
                tracker.touched_current(), tracker.touched_snapshot()
            )
            table.merge(current, stale=tracker.touched_versions(), in_place=True)
            tracker.mark_merged()
        return table.read()


def schedule_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of schedule states, with a validity period for each version.

    A version starts at a schedule's first export and at each export that changes its status, end time or
    refresh times. This supports point-in-time queries of a schedule's known state.
    """
    with _merge_context(spark, source_dir, output_dir, _SCHEDULE_TABLES) as (
        snapshot,
        output,
    ):
        tracker = _schedule_revisions(snapshot, output)
        table = MonthlyTable(
            output / "table", SCHEDULE_KEYS, "schedule_month", "created_at"
        )
        if not table.exists():
            table.merge(history.build_initial_versions(snapshot.schedules))
        if tracker.has_news():
            table.merge(
                history.build_version_history(
                    tracker.touched_snapshot(), tracker.touched_updates()
                )
            )
            tracker.mark_merged()
        return table.read().drop("created_at")


def session_stats_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the session fact table with new and corrected sessions.

    A correction can invalidate a first or last timestamp, so affected series are fully re-aggregated.
    Rows are partitioned by the month of their last session, which co-locates the active series.
    """
    with _merge_context(spark, source_dir, output_dir, _SESSION_TABLES) as (
        snapshot,
        output,
    ):
        tracker = _session_revisions(snapshot, output)
        table = MonthlyTable(
            output / "table", SERIES_KEYS, "last_session_month", "last_session_on"
        )
        if not table.exists():
            table.merge(sessions.summarize_sessions(snapshot.sessions))
        if tracker.has_news():
            affected_keys = materialize(
                sessions.with_references(tracker.touched_versions())
                .select(*SERIES_KEYS)
                .distinct()
            )
            candidates = KeyFilter.of(affected_keys, SERIES_KEYS).inside(
                sessions.with_references(tracker.current())
            )
            recomputed = sessions.summarize_sessions(
                materialize(candidates.select(*snapshot.sessions.columns))
            )
            table.merge(
                null_safe_semi_join(
                    materialize(recomputed), affected_keys, SERIES_KEYS
                ),
                stale=affected_keys,
            )
            tracker.mark_merged()
        return table.read()


def resolved_sessions_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the transaction-level sessions, rewriting only the affected month partitions.

    If a session's timestamp or entity is corrected, its stale rows are removed from every partition.
    """
    with _merge_context(spark, source_dir, output_dir, _RESOLVED_SESSION_TABLES) as (
        snapshot,
        output,
    ):
        tracker = _session_revisions(snapshot, output)
        table = MonthlyTable(output / "table", ["id"], "session_month", "created_at")
        if not table.exists():
            table.merge(
                sessions.resolve_sessions(snapshot.sessions.distinct(), snapshot.bridge)
            )
        if tracker.has_news():
            current = sessions.resolve_sessions(
                tracker.touched_current(), snapshot.bridge
            )
            table.merge(current, stale=tracker.touched_versions(), in_place=True)
            tracker.mark_merged()
        return table.read_with_month()


def event_timeliness_restatement(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    all_event_columns: bool = False,
) -> DataFrame:
    """Restate stored timeliness for late-arriving and corrected sessions, and return the changed events.

    A restated row keeps its original snapshot values in ``first_stated``. The change list written to
    ``<output_dir>/changes`` is derived from that column, so it is identical after a restart.
    ``all_event_columns`` also stores event columns outside the declared schema, except the payload.
    """
    with _merge_context(
        spark, source_dir, output_dir, (*_RESOLVED_SESSION_TABLES, "container_events")
    ) as (snapshot, output):
        tracker = _session_revisions(snapshot, output)
        table = MonthlyTable(output / "table", ["id"], "event_month", "created_at")
        source_events = snapshot.event_columns(all_event_columns)
        if not table.exists():
            null_boundaries = F.when(F.lit(False), events.boundaries_struct())
            facts = events.with_event_columns(source_events, snapshot.timeliness)
            table.merge(facts.withColumn("first_stated", null_boundaries))
        if tracker.has_news():
            updated_sessions = sessions.resolve_sessions(
                tracker.touched_versions(), snapshot.members
            )
            stored = table.read().select(
                *snapshot.events.columns, *events.BOUNDARY_COLUMNS, "first_stated"
            )
            affected = materialize(
                events.find_affected_events(stored, updated_sessions)
            )
            matching_runs = tracker.current(
                lambda df: events.get_matching_runs(
                    affected,
                    sessions.resolve_sessions(df, snapshot.members, only=affected),
                )
            )
            changed = events.recompute_changed_timeliness(
                affected, materialize(matching_runs)
            )
            changed = changed.withColumn(
                "first_stated", F.coalesce("first_stated", "stated")
            ).drop("stated")
            table.merge(
                events.with_event_columns(source_events, changed), in_place=True
            )
            tracker.mark_merged()
        changes = (
            table.read()
            .where(events.boundaries_struct() != F.col("first_stated"))
            .selectExpr(
                "id AS event_id",
                "first_stated.origin_session_id AS old_origin_session_id",
                "first_stated.previous_session_id AS old_previous_session_id",
                *events.BOUNDARY_COLUMNS,
            )
        )
        return write_table(changes, output / "changes")


def search_engine_facts_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the schedule fact table from later session and schedule exports.

    Recomputes re-exported schedules and those that an updated session belongs or previously belonged to.
    Each schedule is evaluated as of its own latest export time.
    """
    with _merge_context(
        spark, source_dir, output_dir, (*_RESOLVED_SESSION_TABLES, *_SCHEDULE_TABLES)
    ) as (snapshot, output):
        session_tracker = _session_revisions(snapshot, output)
        schedule_tracker = _schedule_revisions(snapshot, output)
        keys = (*SCHEDULE_KEYS, "transaction_id")
        table = MonthlyTable(output / "table", keys, "schedule_month", "span_start")
        if not table.exists():
            table.merge(
                schedule_activity.schedule_facts(
                    snapshot.unified, snapshot.history, "span_start"
                )
            )
        if session_tracker.has_news() or schedule_tracker.has_news():
            affected = materialize(
                _get_affected_schedules(
                    schedule_tracker, session_tracker, snapshot.members
                )
            )
            matching_sessions = session_tracker.current(
                lambda df: sessions.resolve_sessions(
                    df, snapshot.members, only=affected
                )
            )
            sample = sessions.resolve_sample(
                snapshot.sessions.union(session_tracker.updates), snapshot.members
            )
            matching_sessions = Sampled(
                matching_sessions,
                null_safe_semi_join(sample, affected, ["transaction_id"]),
            )
            # A reassigned schedule has stale rows for transactions that it no longer covers.
            updated_keys = null_safe_semi_join(
                table.read(), schedule_tracker.new, SCHEDULE_KEYS
            ).select(*keys, "span_start")
            table.merge(
                schedule_activity.schedule_facts(
                    affected, matching_sessions, "span_start"
                ),
                stale=materialize(
                    updated_keys.unionByName(affected.select(*updated_keys.columns))
                ),
                in_place=True,
            )
            session_tracker.mark_merged()
            schedule_tracker.mark_merged()
        return table.read().drop("span_start")


def _get_affected_schedules(
    schedule_tracker: UpdateTracker, session_tracker: UpdateTracker, bridge: DataFrame
) -> DataFrame:
    """Return the current unified schedules that were updated or match any version of an updated session."""
    unified = schedules.with_span(
        schedules.expand_schedules(schedule_tracker.current(), bridge)
    )
    updated_sessions = schedule_activity.scheduled_history(
        sessions.resolve_sessions(session_tracker.touched_versions(), bridge)
    )
    return null_safe_semi_join(
        unified, schedule_tracker.new, SCHEDULE_KEYS
    ).unionByName(null_safe_semi_join(unified, updated_sessions, LOOKUP_KEYS))


@contextmanager
def _merge_context(
    spark: SparkSession, source_dir: str, output_dir: str | None, tables: Sequence[str]
) -> Iterator[tuple[Snapshot, Location]]:
    """Check that the snapshot matches the one used for the initial load, and clean up scratch data on exit."""
    snapshot = Snapshot(spark, source_dir)
    snapshot.check(*tables)
    output = resolve_output_location(spark, output_dir)
    pin_settings(output, {"snapshot_bytes": snapshot.sizes(*tables)})
    with scratch_scope():
        yield snapshot, output


def _session_revisions(snapshot: Snapshot, output: Location) -> UpdateTracker:
    merge_log = output / "merged_session_updates"
    return UpdateTracker(snapshot.sessions, snapshot.session_updates, ["id"], merge_log)


def _schedule_revisions(snapshot: Snapshot, output: Location) -> UpdateTracker:
    merge_log = output / "merged_schedule_updates"
    return UpdateTracker(
        snapshot.schedules, snapshot.schedule_updates, SCHEDULE_KEYS, merge_log
    )
