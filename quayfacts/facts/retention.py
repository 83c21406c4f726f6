"""Retention rules for old sessions that the past year's facts still depend on."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.facts.events import is_recent, get_referenced_runs
from quayfacts.facts.schedule_activity import scheduled_history
from quayfacts.facts.schedules import with_span
from quayfacts.functions import all_set
from quayfacts.operators.hot_keys import Rows, Sampled
from quayfacts.operators.joins import null_safe_semi_join
from quayfacts.operators.unions import union_all
from quayfacts.vocabulary import LOOKUP_KEYS


def find_sessions_to_retain(
    resolved: Rows, events: DataFrame, schedules: DataFrame, as_of: date
) -> DataFrame:
    """Find sessions over a year old at ``as_of`` that must be retained, with the reason in ``placement``.

    An event within that year needs its boundary runs under either rule. A schedule not terminated before
    that year counts every session with its lookup key, so it needs them all. If both reasons apply,
    ``kept_for_event`` takes precedence.
    """
    recent_schedules = with_span(
        schedules.where(F.isnull("terminated_at") | is_recent(as_of, "terminated_at"))
    )
    schedule_sessions = null_safe_semi_join(
        scheduled_history(Sampled.of(resolved).rows).where(all_set(*LOOKUP_KEYS)),
        recent_schedules,
        LOOKUP_KEYS,
    )
    event_sessions = get_referenced_runs(events.where(is_recent(as_of)), resolved)
    return (
        union_all(
            event_sessions.withColumn("for_event", F.lit(True)), schedule_sessions
        )
        .where(~is_recent(as_of))
        .groupBy("id", "created_at")
        .agg(
            F.expr(
                "if(bool_or(for_event), 'kept_for_event', 'kept_for_schedule') AS placement"
            )
        )
    )
