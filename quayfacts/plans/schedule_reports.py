"""Refresh schedule report jobs. See ``quayfacts.reports`` for the transformations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quayfacts.reports import schedules, service_levels
from quayfacts.snapshot import Snapshot


def refresh_delay_by_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize refresh backlog, delay and rate by target.

    One row per scope and target, from the schedule fact table, so a shipment schedule counts once per
    member. Percentiles are exact.
    """
    return schedules.summarize_delay_by_target(
        Snapshot(spark, source_dir).schedule_facts
    )


def overdue_refresh_queue(
    spark: SparkSession, source_dir: str, k: int = 20
) -> DataFrame:
    """Build a work queue of each target's most overdue refreshes that have had no scrape.

    Returns the top ``k`` by wait time per scope and target, with the total backlog size.
    Refreshes without a container, scope or target are excluded because no scrape can fulfill them.
    """
    snapshot = Snapshot(spark, source_dir)
    return schedules.build_overdue_queue(snapshot.unified, snapshot.resolved, k)


def unscheduled_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sessions that ran outside every schedule, and classify the reason.

    One row per session that is out of scope for all of its containers. It either had no schedule, or ran
    before all of them, after all of them, or between two. These sessions represent unplanned scrape
    load.
    """
    snapshot = Snapshot(spark, source_dir)
    return schedules.find_unscheduled_sessions(snapshot.unified, snapshot.history)


def overlapping_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of schedules with overlapping spans for the same container and target.

    One row per container and pair, with the overlap interval. Spans that only share an endpoint do not
    overlap. One schedule in each pair is a candidate for termination.
    """
    return schedules.find_overlapping_schedules(Snapshot(spark, source_dir).unified)


def schedule_coverage_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute continuous tracking periods per container and scope, and the gaps between them.

    Overlapping or adjacent spans are merged into one period, regardless of target. During a gap, no
    schedule covered the container in that scope.
    """
    return schedules.compute_coverage_periods(Snapshot(spark, source_dir).unified)


def schedule_blind_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the longest gap without a successful scrape for each schedule and container.

    The start and end of the schedule's span also count as gap boundaries, so with no success the gap is
    the entire span. This is the worst-case detection latency.
    """
    snapshot = Snapshot(spark, source_dir)
    return schedules.find_longest_success_gaps(snapshot.unified, snapshot.history)


def open_schedules_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count open, started and ended schedules per target and day, for capacity planning.

    A schedule is open on every day that its span intersects. Shipments are not expanded, and spans that
    end before they start are excluded.
    """
    return schedules.count_open_per_day(Snapshot(spark, source_dir).schedules)


def schedule_termination_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize terminated schedules by termination reason.

    One row per schedule kind, search type and termination code, with lifetimes and the number of schedules
    that never succeeded or were still scraped after termination. Each schedule counts once, regardless of
    its member count.
    """
    snapshot = Snapshot(spark, source_dir)
    return schedules.summarize_terminations(snapshot.unified, snapshot.history)


def time_to_first_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the time to a schedule's first success, treating schedules without one as right-censored.

    One Kaplan-Meier curve per scope, with a row for each observed duration in whole hours. A simple
    mean would be biased low because it would exclude the schedules that are still waiting.
    """
    snapshot = Snapshot(spark, source_dir)
    return schedules.estimate_first_success_survival(snapshot.unified, snapshot.history)


def fresh_time_share_daily(
    spark: SparkSession, source_dir: str, fresh_for: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the service level per target and day: the share of tracked container time with fresh data.

    A container is tracked while any schedule covers it, and fresh for ``fresh_for`` after each successful
    scrape. It counts as stale on a given day if it was never fresh while tracked that day.
    """
    snapshot = Snapshot(spark, source_dir)
    return service_levels.compute_freshness_coverage(
        snapshot.unified, snapshot.history, fresh_for
    )


def refresh_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count pending and overdue refreshes as of each day's last export, with the change in backlog.

    One row per export day and schedule kind. The newly overdue and cleared counts show whether a backlog
    of constant size is being processed or has stalled.
    """
    snapshot = Snapshot(spark, source_dir)
    return service_levels.compute_daily_backlog(
        snapshot.schedules, snapshot.schedule_updates
    )
