"""Refresh intervals that minimize event detection latency for a given scrape load.

If a container's events arrive at rate r and it is refreshed every T hours, their mean latency is T/2.
For a fixed number of refreshes, total latency is minimized when T is proportional to 1/sqrt(r). Rates
are estimated per *stage*, that is, by how long the container has been tracked.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayfacts.facts.events import with_scope
from quayfacts.facts.schedule_activity import scheduled_history
from quayfacts.facts.schedules import with_valid_span
from quayfacts.functions import all_set, ratio
from quayfacts.operators.asof import interval_join, just_before
from quayfacts.operators.hot_keys import Rows, Sampled
from quayfacts.operators.measures import count_before, first_after, last_before
from quayfacts.operators.spans import merge_spans
from quayfacts.scratch import materialize
from quayfacts.vocabulary import LOOKUP_KEYS, SCHEDULE_KEYS, SCOPES

STAGE_START_DAYS = (0, 1, 3, 7, 14, 30)

# Pseudo-count of events used to shrink a target's rate toward the pooled rate for its scope and stage.
PRIOR_EVENTS = 5

# The scale is found by bisection between e**-MAX_LOG_SCALE and e**MAX_LOG_SCALE.
MAX_LOG_SCALE = 64.0
BISECTION_ITERATIONS = 50

_HOUR = timedelta(hours=1)


def stage_activity(unified: DataFrame, resolved: Rows, events: DataFrame) -> DataFrame:
    """Aggregate tracked container-hours, refreshes and events by scope, target and stage.

    ``watched_hours`` ends at the last refresh of each tracking period. Later events were never
    observed, so the time that an abandoned schedule stays open must not affect the rate estimate.
    """
    # Session and event ids may collide, so is_event is also needed to identify a history row.
    history = Sampled.of(
        scheduled_history(resolved, F.lit(False).alias("is_event"))
    ).plus(
        with_scope(events).selectExpr(
            *LOOKUP_KEYS, "created_at", "id", "true AS is_event"
        )
    )
    is_refresh = ~F.col("is_event")
    stage_metrics = interval_join(
        _build_tracking_stages(unified),
        history,
        LOOKUP_KEYS,
        {"opening": just_before("opens_at"), "closing": just_before("closes_at")},
        tie_rank="int(is_event)",
        refreshes=count_before(is_refresh),
        events=count_before("is_event"),
        last_refresh_at=last_before("created_at").among(is_refresh),
        next_refresh_at=first_after("created_at").among(is_refresh),
    )
    observed_until = F.when(
        F.expr("closing.next_refresh_at <= span_end"), F.col("closes_at")
    ).otherwise(F.greatest("closing.last_refresh_at", "opens_at"))
    return stage_metrics.groupBy("scope", "target_id", "stage_start_day").agg(
        _total_hours(F.col("closes_at")).alias("tracked_hours"),
        _total_hours(observed_until).alias("watched_hours"),
        F.expr("sum(closing.refreshes - opening.refreshes) AS refresh_count"),
        F.expr("sum(closing.events - opening.events) AS event_count"),
    )


def recommend_intervals(
    activity: DataFrame,
    load_factor: float,
    min_interval: timedelta,
    max_interval: timedelta,
) -> DataFrame:
    """Return the observed rows of ``stage_activity`` with their event rate and current and recommended intervals.

    Rate limits apply per target, so each target's budget is its refresh count times ``load_factor``,
    reallocated only among its own stages. Intervals are clamped between ``min_interval`` and
    ``max_interval``, even if the budget then cannot be met.
    """
    stage_window = Window.partitionBy("scope", "stage_start_day")
    target_window = Window.partitionBy("scope", "target_id")
    hours = F.col("watched_hours")
    prior_rate = (F.sum("event_count").over(stage_window) + 0.5) / F.sum(hours).over(
        stage_window
    )
    smoothed_rate = (F.col("event_count") + PRIOR_EVENTS) / (
        hours + PRIOR_EVENTS / prior_rate
    )

    def compute_interval(scale: Column, rate: Column) -> Column:
        return F.greatest(
            F.least(scale / F.sqrt(rate), F.lit(max_interval / _HOUR)),
            F.lit(min_interval / _HOUR),
        )

    def exceeds_budget(scale: Column) -> Column:
        def add_refreshes(acc: Column, stage: Column) -> Column:
            return acc + stage["watched_hours"] / compute_interval(
                scale, stage["events_per_hour"]
            )

        return F.aggregate("stages", F.lit(0.0), add_refreshes) > F.col("budget")

    return (
        activity.where(hours > 0)
        .withColumn("events_per_hour", smoothed_rate)
        .withColumn("budget", F.sum("refresh_count").over(target_window) * load_factor)
        # The collected list stays small: a target has one row per entry in STAGE_START_DAYS.
        .withColumn(
            "stages",
            F.collect_list(F.struct(hours, "events_per_hour")).over(target_window),
        )
        .withColumn("scale", _bisect_scale(exceeds_budget))
        .withColumn("current_interval_hours", ratio(hours, "refresh_count"))
        .withColumn(
            "recommended_interval_hours",
            compute_interval(F.col("scale"), F.col("events_per_hour")),
        )
        .selectExpr(
            "* EXCEPT (budget, stages, scale)",
            "watched_hours / recommended_interval_hours AS recommended_refresh_count",
            "(current_interval_hours - recommended_interval_hours) / 2 AS hours_saved_per_event",
        )
    )


def _bisect_scale(is_too_small: Callable[[Column], Column]) -> Column:
    """Use bisection to find the positive scale at which ``is_too_small`` stops being true."""

    def refine(log_scale: Column, step: Column) -> Column:
        return log_scale + F.when(is_too_small(F.exp(log_scale)), step).otherwise(-step)

    steps = F.expr(
        f"transform(sequence(1, {BISECTION_ITERATIONS}), n -> {MAX_LOG_SCALE}D / pow(2, n))"
    )
    return F.exp(F.aggregate(steps, F.lit(0.0), refine))


def _build_tracking_stages(unified: DataFrame) -> DataFrame:
    """Split each tracking period into stages. Overlapping schedules are merged to avoid double counting."""
    spans = with_valid_span(unified).where(
        all_set(*LOOKUP_KEYS) & F.col("scope").isin(*SCOPES)
    )
    periods = merge_spans(
        spans.select(*LOOKUP_KEYS, *SCHEDULE_KEYS, "span_start", "span_end"),
        LOOKUP_KEYS,
        SCHEDULE_KEYS,
    )
    return materialize(
        periods.withColumn("starts", F.lit(list(STAGE_START_DAYS)))
        .selectExpr("*", "posexplode(starts) AS (stage, stage_start_day)")
        .selectExpr(
            *LOOKUP_KEYS,
            "stage_start_day",
            "span_end",
            "span_start + make_dt_interval(stage_start_day) AS opens_at",
            "least(span_start + make_dt_interval(get(starts, stage + 1)), span_end) AS closes_at",
        )
        .where("opens_at < closes_at")
    )


def _total_hours(end_time: Column) -> Column:
    """Sum the hours from each stage's ``opens_at`` to ``end_time``."""
    seconds = (end_time - F.col("opens_at")).cast("decimal(20, 6)")
    return F.sum(seconds).cast("double") / 3600
