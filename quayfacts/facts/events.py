"""Match container events to the scrapes that bound when each event became visible.

An event's *runs* are the finished sessions with the same container, target and scope, created at or
before the event. Its *origin* is the run assumed to have detected it and its *previous* run is the one
before that, so the event appeared at the target between the two. Timestamp ties go to the highest id.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.functions import all_set, is_finished, is_successful, seconds_between
from quayfacts.operators.asof import interleave, is_history, just_after, select_points
from quayfacts.operators.hot_keys import Rows
from quayfacts.operators.joins import (
    join_groups,
    null_safe_semi_join,
    null_safe_anti_join,
)
from quayfacts.operators.measures import (
    Measure,
    last_before,
    max_before,
    collect_preceding,
)
from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize
from quayfacts.vocabulary import LOOKUP_KEYS, SOURCE_TO_SCOPE, SHIPPING_LINE_SOURCE

BOUNDARY_COLUMNS = (
    "origin_session_id",
    "origin_session_created_at",
    "previous_session_id",
    "previous_session_created_at",
)

# The lookup key, using the column names of resolved sessions.
_RUN_KEY = ("transaction_id", "target_id", "context")

# SQL expression for an event's previous run, over the output columns of ``_scan_runs``.
_PREVIOUS_RUN = "nvl2(origin, before_origin, latest)"


def with_scope(events: DataFrame) -> DataFrame:
    """Add the session join keys ``scope`` and ``target_id``. Unknown sources get a null scope."""
    scope_map = F.create_map(
        *(F.lit(value) for pair in SOURCE_TO_SCOPE.items() for value in pair)
    )
    target = F.when(F.col("source") == SHIPPING_LINE_SOURCE, F.col("shipping_line_id"))
    return events.withColumns(
        {
            "scope": F.try_element_at(scope_map, "source"),
            "target_id": target.otherwise(F.col("terminal_id")),
        }
    )


def is_recent(as_of: date, time_column: str = "created_at") -> Column:
    """Return whether ``time_column`` is no earlier than one year before the start of the ``as_of`` date."""
    return F.col(time_column) >= F.add_months(F.lit(as_of.isoformat()), -12).cast(
        "timestamp_ntz"
    )


def session_history(resolved: Rows, *columns: Column | str) -> Rows:
    """Key resolved sessions for joining to events. The context must match the scope exactly."""
    return resolved.transform(
        lambda df: df.withColumnRenamed("context", "scope").select(
            *LOOKUP_KEYS, "created_at", "id", *columns
        )
    )


def timeliness(events: DataFrame, resolved: Rows) -> DataFrame:
    """Return every event with its origin and previous run.

    The origin is the latest successful run. The previous run is the latest run strictly before the
    origin or, if there is no origin, the latest run.
    """
    return _with_boundaries(
        _scan_runs(events, resolved), events, "origin", _PREVIOUS_RUN
    )


def match_runs_by_both_rules(events: DataFrame, resolved: Rows) -> DataFrame:
    """Return the run ids from both ``timeliness`` and ``latest_run_facts`` in one sort. Expects recent events."""
    return _scan_runs(events, resolved, second_latest=_second_latest_run()).selectExpr(
        "id AS event_id",
        "origin.id AS timeliness_origin_id",
        f"({_PREVIOUS_RUN}).id AS timeliness_previous_id",
        "if(latest.succeeded, latest.id, NULL) AS facts_origin_id",
        "second_latest.id AS facts_previous_id",
    )


def build_event_fact_tables(
    events: DataFrame, resolved: Rows, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Build the ``timeliness`` and ``latest_run_facts`` tables from the materialized result of one sort."""
    matched = materialize(
        _scan_runs(events, resolved, second_latest=_second_latest_run())
    )
    recent = matched.withColumns(
        {
            run: F.when(is_recent(as_of), F.col(run))
            for run in ("latest", "second_latest")
        }
    )
    return (
        _with_boundaries(matched, events, "origin", _PREVIOUS_RUN),
        _with_boundaries(
            recent, events, "if(latest.succeeded, latest, NULL)", "second_latest"
        ),
    )


def get_referenced_runs(events: DataFrame, resolved: Rows) -> DataFrame:
    """Return ``id`` and ``created_at`` of each run that either rule uses for these events, keeping duplicates."""
    matched = _scan_runs(events, resolved, second_latest=_second_latest_run())
    runs = matched.selectExpr(
        f"inline(array_compact(array(origin, {_PREVIOUS_RUN}, latest, second_latest)))"
    )
    return runs.select("id", "created_at")


def boundaries_struct() -> Column:
    """Return a struct of the four boundary columns that ``timeliness`` adds to an event."""
    return F.struct(*BOUNDARY_COLUMNS)


def find_affected_events(facts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Find the timeliness rows that may change if the given sessions are inserted or deleted.

    The result has the event columns, plus the existing ``boundaries_struct`` in the ``stated`` column.
    """
    earliest = (
        _finished_run_history(resolved)
        .where(all_set(*LOOKUP_KEYS))
        .groupBy(*LOOKUP_KEYS)
    )
    earliest = earliest.agg(F.min("created_at").alias("_since"))
    affected = join_groups(with_scope(facts), earliest, LOOKUP_KEYS).where(
        "created_at >= _since"
    )
    return affected.select(*facts.columns, boundaries_struct().alias("stated")).drop(
        *BOUNDARY_COLUMNS
    )


def get_matching_runs(events: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the resolved runs that match an event on container, target and scope."""
    keyed_events = with_scope(events).withColumnRenamed("scope", "context")
    return null_safe_semi_join(resolved.where(is_finished()), keyed_events, _RUN_KEY)


def get_recent_matching_runs(
    events: DataFrame, resolved: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return ``get_matching_runs``, excluding runs superseded according to existing timeliness ``facts``.

    If runs are append-only, no event needs a run older than the previous run of an earlier event
    that has an origin. This avoids re-sorting a monitored container's full history.
    """
    first_events = (
        with_scope(events)
        .groupBy(*LOOKUP_KEYS)
        .agg(F.min("created_at").alias("_first_at"))
    )
    earlier_facts = join_groups(with_scope(facts), first_events, LOOKUP_KEYS).where(
        "created_at <= _first_at AND origin_session_id IS NOT NULL"
    )
    lower_bounds = (
        union_all(first_events, earlier_facts)
        .withColumnRenamed("scope", "context")
        .groupBy(*_RUN_KEY)
    )
    lower_bounds = lower_bounds.agg(
        F.max("previous_session_created_at").alias("_since")
    )
    runs_with_bounds = join_groups(
        resolved.where(is_finished()), lower_bounds, _RUN_KEY
    )
    return runs_with_bounds.where("_since IS NULL OR created_at >= _since").drop(
        "_since"
    )


def find_events_needing_older_runs(events: DataFrame, resolved: DataFrame) -> DataFrame:
    """Find events that may need older runs because ``resolved`` lacks an origin or previous run for their key."""
    keyed_events = with_scope(events).where(all_set(*LOOKUP_KEYS))
    first_events = keyed_events.groupBy(*LOOKUP_KEYS).agg(
        F.min("created_at").alias("_first_at")
    )
    covered_keys = (
        join_groups(_finished_run_history(resolved), first_events, LOOKUP_KEYS)
        .where("created_at <= _first_at")
        .groupBy(*LOOKUP_KEYS)
        .agg(
            F.expr(
                "max(if(succeeded, created_at, NULL)) > min(created_at) AS is_settled"
            )
        )
        .where("is_settled")
    )
    return null_safe_anti_join(keyed_events, covered_keys, LOOKUP_KEYS).select(
        *events.columns
    )


def recompute_changed_timeliness(events: DataFrame, resolved: DataFrame) -> DataFrame:
    """Recompute timeliness and return the rows whose boundaries differ from their ``stated`` struct."""
    return timeliness(events, resolved).where(
        ~boundaries_struct().eqNullSafe(F.col("stated"))
    )


def with_event_columns(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Join the columns of ``events`` in front of the fact columns, unless ``facts`` already has them all."""
    if set(events.columns) <= set(facts.columns):
        return facts
    return events.join(facts.drop(*set(events.columns) - {"id"}), "id")


def with_event_id_as_previous(facts: DataFrame) -> DataFrame:
    """Replace a non-null ``previous_session_id`` with the event's own id, as legacy consumers expect."""
    return facts.withColumn(
        "previous_session_id", F.expr("nvl2(previous_session_id, id, NULL)")
    )


def latest_two_runs(events: DataFrame, resolved: Rows, as_of: date) -> DataFrame:
    """Add a ``runs`` array of each event's two latest runs, latest first. It is empty unless the event is recent.

    Duplicate runs, caused by duplicate session or bridge rows, count as separate elements.
    """
    lookup_time = just_after(F.when(is_recent(as_of), F.col("created_at")))
    timeline = interleave(
        with_scope(events),
        _finished_run_history(resolved),
        LOOKUP_KEYS,
        [lookup_time],
        copies=2,
    )
    return select_points(
        timeline.scan(runs=collect_preceding(_run_struct(), 2).among(is_history())),
        "runs",
    )


def latest_run_facts(events: DataFrame, resolved: Rows, as_of: date) -> DataFrame:
    """Return every event with its origin and previous run under the legacy rule.

    The origin is the latest run, but only if it succeeded, so a later run without data masks an
    earlier success. The previous run is the second-latest run. Only recent events are matched.
    """
    matched = latest_two_runs(events, resolved, as_of)
    origin = "if(get(runs, 0).succeeded, get(runs, 0), NULL)"
    return _with_boundaries(matched, events, origin, "get(runs, 1)")


def detection_window() -> Column:
    """Return the seconds between an event's previous run and its origin, when it could go undetected."""
    return seconds_between("previous_session_created_at", "origin_session_created_at")


def _finished_run_history(resolved: Rows) -> Rows:
    return session_history(
        resolved.where(is_finished()), is_successful().alias("succeeded")
    )


def _run_struct() -> Column:
    """Return a run as a struct that sorts by timestamp, then by id."""
    return F.struct("created_at", "id", "succeeded")


def _second_latest_run() -> Measure:
    """Return a measure for the second-latest run: the running max of ``least(run, latest preceding run)``."""
    return max_before(
        F.when(is_history() & F.isnotnull("latest"), F.least(_run_struct(), "latest"))
    )


def _scan_runs(
    events: DataFrame, resolved: Rows, **extra_measures: Measure
) -> DataFrame:
    """Return each event with its ``latest``, ``origin`` and ``before_origin`` runs, plus any extra measures."""
    # Successful runs sort first on timestamp ties. The first of them is therefore preceded only by
    # strictly earlier runs, and the second scan forward-fills its ``latest`` value to the events.
    timeline = interleave(
        with_scope(events),
        _finished_run_history(resolved),
        LOOKUP_KEYS,
        [just_after("created_at")],
        tie_rank="if(succeeded, 0, 1)",
        copies=2,
    )
    timeline = timeline.scan(
        latest=max_before(_run_struct()).among(is_history()),
        origin=last_before(_run_struct()).among(F.col("succeeded")),
    )
    timeline = timeline.scan(
        before_origin=last_before(
            "if(succeeded AND latest.created_at < created_at, latest, NULL)"
        ),
        **extra_measures,
    )
    return select_points(timeline, "latest", "origin", "before_origin", *extra_measures)


def _with_boundaries(
    matched: DataFrame, events: DataFrame, origin: str, previous: str
) -> DataFrame:
    boundaries = [
        F.expr(f"({run_expr}).{field} AS {prefix}_session_{field}")
        for prefix, run_expr in (("origin", origin), ("previous", previous))
        for field in ("id", "created_at")
    ]
    return matched.select(*events.columns, *boundaries)
