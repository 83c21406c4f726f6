"""Match sessions to schedules and build the schedule fact table.

A session matches a schedule on container, target id and case-insensitive scope. It is *early* if it
precedes the schedule's span, otherwise *late* if it follows the span, and otherwise *in scope*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.schedules import FIRST_SESSION_WHEN_DUE, refresh_delay, with_span
from quayfacts.functions import (
    is_failed,
    is_no_data,
    is_successful,
    ratio,
    seconds_between,
    status_in,
)
from quayfacts.operators.asof import as_of_join, interval_join, just_after, just_before
from quayfacts.operators.hot_keys import Rows
from quayfacts.operators.joins import join_groups, null_safe_anti_join
from quayfacts.operators.measures import (
    count_before,
    count_per_key,
    first_after,
    last_before,
)
from quayfacts.operators.shuffles import repartition_for_fanout
from quayfacts.scratch import materialize
from quayfacts.vocabulary import IN_PROGRESS, LOOKUP_KEYS, SCHEDULE_KEYS

FIRST_IN_SCOPE = "_first_in_scope_session_created_at"
LAST_IN_SCOPE = "_last_in_scope_session_created_at"

_SCHEDULE_FACT_KEY = (
    "transaction_id",
    "schedule_id",
    "target_type",
    "target_id",
    "context",
)
STATE_COLUMNS = (
    "is_refresh_pending",
    "last_refresh_at",
    "next_refresh_at",
    "status",
    "_export_timestamp",
)
_OUTCOME_COUNTS = (
    "successful_session_count",
    "no_data_session_count",
    "failed_session_count",
    "in_progress_session_count",
)


def scheduled_history(resolved: Rows, *columns: Column | str) -> Rows:
    """Key resolved sessions for joining to schedules, using the uppercased context as the scope."""
    return resolved.transform(
        lambda df: df.withColumn("scope", F.upper("context")).select(
            *LOOKUP_KEYS, "created_at", "id", *columns
        )
    )


def join_schedules_to_sessions(
    unified_schedules: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return one row per matching pair of schedule and session rows, labeled with its ``punctuality``.

    A schedule row without sessions appears once. These rows are unioned with an inner join because
    Spark cannot split a hot key on the right side of a left join, where the sessions would be.
    """
    schedules = with_span(unified_schedules)
    sessions = scheduled_history(resolved, "status").dropna(subset=list(LOOKUP_KEYS))
    sessions = sessions.toDF(
        *LOOKUP_KEYS, "session_created_at", "session_id", "session_status"
    )
    matched = schedules.join(sessions, list(LOOKUP_KEYS))
    scraped_at = F.col("session_created_at")
    punctuality = (
        F.when(scraped_at < F.col("span_start"), "early")
        .when(scraped_at > F.col("span_end"), "late")
        .otherwise("in_scope")
    )
    return (
        matched.withColumn("punctuality", punctuality)
        .unionByName(
            null_safe_anti_join(schedules, sessions, LOOKUP_KEYS),
            allowMissingColumns=True,
        )
        .select(
            "schedule_kind",
            "schedule_id",
            "transaction_id",
            "target_type",
            "target_id",
            "context",
            "session_id",
            "session_created_at",
            "session_status",
            "punctuality",
            F.when(scraped_at >= F.col("next_refresh_at"), scraped_at).alias(
                "session_after_next_refresh_created_at"
            ),
        )
    )


def with_first_session_when_due(refreshes: DataFrame, resolved: Rows) -> DataFrame:
    """Add the timestamp of the first session, of any status, at or after ``next_refresh_at``."""
    lookup_time = just_before("next_refresh_at")
    measures = {FIRST_SESSION_WHEN_DUE: first_after("created_at")}
    return as_of_join(
        refreshes, scheduled_history(resolved), LOOKUP_KEYS, lookup_time, **measures
    )


def filter_refresh_candidate_sessions(
    refreshes: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Keep sessions at or after their key's earliest due time. Most are older and cannot fulfill a refresh."""
    earliest_due = refreshes.groupBy(*LOOKUP_KEYS).agg(
        F.min("next_refresh_at").alias("due_at")
    )
    joined = join_groups(
        scheduled_history(resolved, "context"), earliest_due, LOOKUP_KEYS
    )
    return joined.where("created_at >= due_at").drop("due_at", "scope")


def get_pending_refreshes(unified_schedules: DataFrame) -> DataFrame:
    """Return one row per schedule and transaction where ``is_refresh_pending`` is true or null."""
    return (
        with_span(unified_schedules.where("is_refresh_pending IS NOT FALSE"))
        .select(
            *SCHEDULE_KEYS,
            *LOOKUP_KEYS,
            "is_refresh_pending",
            "next_refresh_at",
            "_export_timestamp",
        )
        .distinct()
    )


def refresh_delays(unified_schedules: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return ``get_pending_refreshes`` rows with their first session and ``delay``, without session counts."""
    refreshes = materialize(get_pending_refreshes(unified_schedules))
    matched = with_first_session_when_due(
        refreshes, materialize(filter_refresh_candidate_sessions(refreshes, resolved))
    )
    return matched.withColumn("delay", refresh_delay())


def schedule_facts(
    unified_schedules: DataFrame, resolved: Rows, *extra_columns: Column
) -> DataFrame:
    """Build the schedule fact table, with one row per schedule and transaction.

    Includes distinct session counts by punctuality and outcome, the refresh rate within the span and
    the delay of the next refresh. ``extra_columns`` may reference the schedule's ``span_start``.
    """
    return _count_sessions(unified_schedules, resolved).select(
        *_fact_columns(), "schedule_kind", *extra_columns
    )


def schedule_facts_by_id(unified_schedules: DataFrame, resolved: Rows) -> DataFrame:
    """Build the schedule fact table for legacy consumers, ignoring ``schedule_kind``.

    Transaction and shipment schedules with the same id, transaction, target and context are counted as one.
    Each fact row is then repeated for every unified schedule row with its id, and takes that row's state.
    """
    # In time order, a schedule's in-scope sessions form a contiguous range after its early sessions. A
    # group has at most two schedules, so their ranges are either disjoint or merge into a single range.
    range_start = "if(in_scope_session_count > 0, early_session_count, NULL)"
    merged_range_size = (
        f"max({range_start} + in_scope_session_count) - min({range_start})"
    )
    max_columns = (
        "total_session_count",
        "late_session_count",
        "early_session_count",
        LAST_IN_SCOPE,
    )
    aggregated = (
        _count_sessions(unified_schedules, resolved)
        .groupBy(*_SCHEDULE_FACT_KEY)
        .agg(
            F.expr(
                f"least(sum(in_scope_session_count), {merged_range_size}) AS in_scope_session_count"
            ),
            *(F.max(name).alias(name) for name in (*max_columns, *_OUTCOME_COUNTS)),
            *(
                F.min(name).alias(name)
                for name in (FIRST_IN_SCOPE, FIRST_SESSION_WHEN_DUE)
            ),
        )
    )
    # An id has at most two states. Explode the duplicates afterwards to avoid a many-to-many join.
    states = unified_schedules.groupBy("schedule_id", *STATE_COLUMNS).agg(
        F.count("*").alias("repeats")
    )
    facts = join_groups(aggregated, states, ["schedule_id"]).select(
        *_fact_columns(), "repeats"
    )
    return (
        repartition_for_fanout(facts, "schedule_id", "transaction_id")
        .withColumn("repeats", F.expr("explode(sequence(1, repeats))"))
        .drop("repeats")
    )


def _count_sessions(unified_schedules: DataFrame, resolved: Rows) -> DataFrame:
    """Derive session metrics from running aggregates at each schedule's start, end and due time."""
    schedules = with_span(unified_schedules).select(
        *SCHEDULE_KEYS,
        *LOOKUP_KEYS,
        "target_type",
        "context",
        "span_start",
        "span_end",
        *STATE_COLUMNS,
    )
    lookup_times = {
        "opening": just_before("span_start"),
        "closing": just_after("span_end"),
        "due": just_before("next_refresh_at"),
    }
    outcomes = (is_successful(), is_no_data(), is_failed(), status_in(IN_PROGRESS))
    joined = interval_join(
        schedules,
        scheduled_history(resolved, "status"),
        LOOKUP_KEYS,
        lookup_times,
        seen=count_before(),
        previous_at=last_before("created_at"),
        next_at=first_after("created_at"),
        total=count_per_key(),
        **{
            name: count_per_key(outcome)
            for name, outcome in zip(_OUTCOME_COUNTS, outcomes)
        },
    )
    return joined.selectExpr(
        "*",
        "opening.total AS total_session_count",
        "opening.seen AS early_session_count",
        "greatest(closing.seen - opening.seen, 0) AS in_scope_session_count",
        "opening.total - greatest(closing.seen, opening.seen) AS late_session_count",
        f"if(closing.seen > opening.seen, opening.next_at, NULL) AS {FIRST_IN_SCOPE}",
        f"if(closing.seen > opening.seen, closing.previous_at, NULL) AS {LAST_IN_SCOPE}",
        f"nvl2(next_refresh_at, due.next_at, NULL) AS {FIRST_SESSION_WHEN_DUE}",
        *(f"opening.{name}" for name in _OUTCOME_COUNTS),
    )


def _fact_columns() -> list[Column | str]:
    interval = seconds_between(FIRST_IN_SCOPE, LAST_IN_SCOPE)
    return [
        *_SCHEDULE_FACT_KEY,
        "total_session_count",
        "in_scope_session_count",
        "late_session_count",
        "early_session_count",
        LAST_IN_SCOPE,
        FIRST_IN_SCOPE,
        FIRST_SESSION_WHEN_DUE,
        interval.alias("_interval"),
        ratio("in_scope_session_count", interval).alias("refresh_rate"),
        *_OUTCOME_COUNTS,
        *STATE_COLUMNS,
        refresh_delay().alias("delay"),
    ]
