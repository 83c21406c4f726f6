"""Event detection report jobs. See ``quayfacts.reports.events`` for the transformations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayfacts.reports import events
from quayfacts.snapshot import Snapshot
from quayfacts.vocabulary import DEFAULT_AS_OF


def event_recent_sessions(
    spark: SparkSession, source_dir: str, n: int = 5
) -> DataFrame:
    """Return the most recent sessions before each event, regardless of status.

    Up to ``n`` rows per event, latest first, from the distinct sessions matching its container, target
    and scope. Use this audit trail to debug an event whose origin session looks wrong.
    """
    snapshot = Snapshot(spark, source_dir)
    return events.get_recent_sessions(snapshot.events, snapshot.history, n)


def event_scrape_effort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the scrapes between each event and the container's previous event at the same target.

    One row per event that has a container, scope and target, with distinct session counts by outcome.
    This measures the cost of detecting an event. Events with the same timestamp get the same counts.
    """
    snapshot = Snapshot(spark, source_dir)
    return events.compute_scrape_effort(snapshot.events, snapshot.history)


def unmatched_event_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each event without an origin session by why no successful scrape matched it.

    Reasons, in order of precedence: unmapped_source, no_transaction, no_target, never_scraped,
    scraped_later and no_success. The first three are event data quality issues; the rest are gaps in
    scrape coverage.
    """
    snapshot = Snapshot(spark, source_dir)
    return events.classify_unmatched_events(snapshot.events, snapshot.resolved)


def detection_window_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find events whose detection may have been delayed by failed scrapes, with the potential delay.

    One row per event with a failed session strictly between its previous run and its origin session.
    ``lost_seconds`` is the time from the first such failure to the origin session.
    """
    snapshot = Snapshot(spark, source_dir)
    return events.find_window_failures(snapshot.timeliness, snapshot.history)


def detection_window_by_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize event detection windows and recording lag by target.

    One row per scope and target, with exact percentiles. The window runs from an event's previous run
    to its origin session, and the lag from the origin session to the event.
    """
    return events.summarize_windows_by_target(Snapshot(spark, source_dir).timeliness)


def timeliness_monthly_trend(
    spark: SparkSession, source_dir: str, timely_within: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compute the monthly share of events detected on time.

    One row per scope and month, compared with the previous month. An event is timely if its detection
    window is at most ``timely_within``; events without a window are counted but not classified.
    """
    return events.compute_monthly_trend(
        Snapshot(spark, source_dir).timeliness, timely_within
    )


def approx_detection_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate detection window percentiles per scope and month, for dashboards.

    Each estimate is an observed value with a rank error of at most about 0.01%. For exact percentiles
    per target, see ``detection_window_by_target``.
    """
    return events.estimate_window_quantiles(Snapshot(spark, source_dir).timeliness)


def timeliness_method_diff(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Diff the two event fact tables on recent events, for consumers migrating between them.

    One row per event in the year before ``as_of`` whose origin or previous session differs between
    ``event_timeliness`` and ``events_facts``.
    """
    snapshot = Snapshot(spark, source_dir)
    return events.compare_timeliness_methods(snapshot.events, snapshot.history, as_of)


def session_yield_by_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of successful scrapes that detected an event, by target.

    One row per target and context. A session is productive if it is the origin of an event, so a low
    share indicates a target that could be scraped less often.
    """
    snapshot = Snapshot(spark, source_dir)
    return events.compute_yield_by_target(snapshot.sessions, snapshot.timeliness)
