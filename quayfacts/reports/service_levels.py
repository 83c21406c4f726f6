"""Daily service-level reports on data freshness and refresh backlog."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.facts.schedule_activity import scheduled_history
from quayfacts.facts.schedules import is_refresh_pending, with_span
from quayfacts.functions import (
    all_set,
    day_of,
    is_successful,
    ratio,
    seconds_between,
    sums_of,
)
from quayfacts.operators.hot_keys import Rows, Sampled
from quayfacts.operators.measures import first_after, max_before
from quayfacts.operators.timeline import Timeline
from quayfacts.operators.unions import union_all
from quayfacts.operators.versions import get_latest_versions
from quayfacts.scratch import materialize
from quayfacts.vocabulary import LOOKUP_KEYS, SCHEDULE_KEYS


def compute_freshness_coverage(
    unified: DataFrame, resolved: Rows, freshness_ttl: timedelta
) -> DataFrame:
    """Compute scheduled container time and the share covered by a fresh success, per scope, target and day.

    Each schedule and success defines a coverage interval for a lookup. Between consecutive interval starts,
    coverage extends to the running maximum end time, so overlaps count once. A container is counted only
    in its first segment of each day, so no task has to hold the distinct days of every container.
    """
    tracked = with_span(unified).where("span_start < span_end")
    tracked = tracked.selectExpr(
        *LOOKUP_KEYS, "created_at", "span_end AS tracked_until"
    )
    end_columns = ("tracked_until", "fresh_until")
    fresh_until = (F.col("created_at") + F.lit(freshness_ttl)).alias("fresh_until")
    successes = scheduled_history(
        resolved.where(is_successful()), fresh_until
    ).transform(lambda df: df.drop("id"))
    intervals = Sampled.of(successes).plus(tracked).where(all_set(*LOOKUP_KEYS))
    timeline = Timeline.of(intervals, LOOKUP_KEYS, ("created_at", *end_columns))
    timeline = timeline.scan(
        next_at=first_after("created_at"),
        **{f"was_{name}": max_before(name) for name in end_columns},
    )
    max_ends = [F.greatest(name, f"was_{name}", "created_at") for name in end_columns]
    segment_ends = {
        "tracked": F.least(max_ends[0], "next_at"),
        "fresh": F.least(*max_ends, "next_at"),
    }
    timeline = timeline.scan(
        **{
            f"last_{name}": max_before(end).among(F.col("created_at") < end)
            for name, end in segment_ends.items()
        }
    )
    daily_segments = (
        timeline.rows.withColumns(
            {f"{name}_until": end for name, end in segment_ends.items()}
        )
        .where("created_at < tracked_until")
        .withColumn(
            "elapsed",
            F.expr(
                "explode(sequence(0, datediff(date(tracked_until), date(created_at))))"
            ),
        )
        .withColumn("day", F.date_add(day_of("created_at"), "elapsed"))
        .withColumn("midnight", F.col("day").cast("timestamp_ntz"))
        .withColumns(
            {name: _duration_within_day(f"{name}_until") for name in segment_ends}
        )
    )
    tracked_count, fresh_count = (
        F.count_if(
            (F.col(name) > F.lit(timedelta(0)))
            & F.expr(f"(last_{name} > midnight) IS NOT TRUE")
        )
        for name in segment_ends
    )
    return (
        daily_segments.groupBy("scope", "target_id", "day")
        .agg(
            tracked_count.alias("transaction_count"),
            (tracked_count - fresh_count).alias("stale_transaction_count"),
            *(_sum_hours(name).alias(f"{name}_hours") for name in segment_ends),
        )
        .where("transaction_count > 0")
        .withColumn("fresh_share", ratio("fresh_hours", "tracked_hours"))
    )


def compute_daily_backlog(schedules: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the pending and overdue refreshes as of each export day, per schedule kind.

    A state is valid until the schedule's next export. Identical states are aggregated before being exploded
    into days, which collapses all schedules with no pending refresh into a few rows.
    """
    exports = [
        df.withColumn("export_day", day_of("_export_timestamp"))
        for df in (schedules, updates)
    ]
    days = _get_export_days(union_all(*exports))
    schedule_window = Window.partitionBy(*SCHEDULE_KEYS).orderBy("number")
    due_at = F.when(is_refresh_pending(), F.col("next_refresh_at"))
    states = (
        get_latest_versions(*exports, (*SCHEDULE_KEYS, "export_day"))
        .join(days, "export_day")
        .select(
            "schedule_kind",
            F.col("number").alias("first_number"),
            (
                F.lead("number", default=days.count() + 1).over(schedule_window) - 1
            ).alias("last_number"),
            is_refresh_pending().alias("is_pending"),
            due_at.alias("due_at"),
            F.lag(due_at).over(schedule_window).alias("formerly_due_at"),
        )
    )
    daily = states.groupBy(*states.columns).count()
    daily = daily.withColumn(
        "number", F.explode(F.sequence("first_number", "last_number"))
    ).join(days, "number")
    is_overdue = F.expr("(due_at <= as_of) IS TRUE")
    was_overdue = F.expr(
        "(if(number = first_number, formerly_due_at, due_at) <= previous_as_of) IS TRUE"
    )
    count_conditions = {
        "schedule_count": F.lit(True),
        "pending_count": F.col("is_pending"),
        "undecided_count": F.isnull("is_pending"),
        "overdue_count": is_overdue,
        "newly_overdue_count": is_overdue & ~was_overdue,
        "cleared_count": was_overdue & ~is_overdue,
    }
    overdue_seconds = F.when(is_overdue, seconds_between("due_at", "as_of"))
    return (
        daily.withColumns(
            {
                name: F.when(condition, F.col("count"))
                for name, condition in count_conditions.items()
            }
        )
        .groupBy("export_day", "schedule_kind", "as_of")
        .agg(
            *sums_of(*count_conditions),
            ratio(
                F.sum(overdue_seconds.cast("double") * F.col("count")),
                F.sum("overdue_count"),
            ).alias("mean_overdue_seconds"),
            F.max(overdue_seconds).alias("max_overdue_seconds"),
        )
    )


def _get_export_days(exports: DataFrame) -> DataFrame:
    """Return the numbered days with their latest export time. One row per day is small enough to broadcast."""
    day_window = Window.orderBy("export_day")
    days = exports.groupBy("export_day").agg(F.max("_export_timestamp").alias("as_of"))
    window_columns = {
        "number": F.row_number().over(day_window),
        "previous_as_of": F.lag("as_of").over(day_window),
    }
    return F.broadcast(materialize(days.withColumns(window_columns)))


def _duration_within_day(end_column: str) -> Column:
    """Return the duration from ``created_at`` to ``end_column``, clipped to the day starting at ``midnight``."""
    midnight = F.col("midnight")
    start = F.greatest("created_at", midnight)
    return (
        F.greatest(F.least(end_column, midnight + F.lit(timedelta(days=1))), start)
        - start
    )


def _sum_hours(duration: str) -> Column:
    """Sum an interval column and convert the total to hours.

    Whole minutes and remaining seconds are summed separately, which is exact and avoids interval overflow.
    """
    return F.expr(
        f"double(60 * sum(bigint({duration}) DIV 60) + sum(extract(SECOND FROM {duration}))) / 3600"
    )
