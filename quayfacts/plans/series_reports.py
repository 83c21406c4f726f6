"""Report jobs for repeated lookups. See ``quayfacts.reports`` for the transformations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quayfacts.reports import savings, series
from quayfacts.snapshot import Snapshot


def failure_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each streak of consecutive failed scrapes and the scrape that ended it.

    One row per failure streak for an entity, target and context. Streak length and duration show how
    effective retries are. An ongoing streak has no recovery session.
    """
    return series.find_failure_streaks(Snapshot(spark, source_dir).sessions)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count status transitions between consecutive scrapes of the same entity, by target.

    One row per target, context and pair of known statuses, with the pair's share of all transitions from
    the first status. This distinguishes transient failures from persistent ones.
    """
    return series.count_status_transitions(Snapshot(spark, source_dir).sessions)


def expected_scrapes_to_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the expected number of additional scrapes until a success, by target and starting status.

    Models ``status_transitions`` as a Markov chain and solves it exactly. The value is null where an
    eventual success is not guaranteed. Useful for choosing retry limits.
    """
    return series.compute_scrapes_to_success(status_transitions(spark, source_dir))


def scrape_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the actual interval between scrapes of the same transaction or shipment, by target.

    One row per target and context, with exact percentiles of the seconds between consecutive sessions,
    for comparison with the intended interval.
    """
    return series.compute_cadence(Snapshot(spark, source_dir).sessions)


def redundant_scrapes(
    spark: SparkSession, source_dir: str, fresh_for: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find scrapes of a container, directly or via its shipment, that ran while its data was still fresh.

    One row per container and session that ran within ``fresh_for`` after a success at the same target and
    context. ``same_route`` is false if the two sessions resolved to the container through different paths.
    """
    return series.find_redundant_scrapes(Snapshot(spark, source_dir).history, fresh_for)


def stuck_sessions(
    spark: SparkSession, source_dir: str, stuck_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find sessions stuck in progress, and report whether a later scrape superseded each one.

    A session is stuck if it was still in progress when exported, more than ``stuck_after`` after it
    started. Its successor is the next finished session of the same entity, target and context.
    """
    return series.find_stuck_sessions(Snapshot(spark, source_dir).sessions, stuck_after)


def shipment_scrape_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find individual member scrapes that could have been batched into a single shipment scrape.

    One row per shipment, target, context and clock hour with runs for at least two members. A shared
    container counts toward each of its shipments, so savings can overlap across shipments.
    """
    snapshot = Snapshot(spark, source_dir)
    return savings.find_batchable_scrapes(snapshot.sessions, snapshot.bridge)


def scrape_throttle_replay(
    spark: SparkSession, source_dir: str, pause_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Replay the history with a cooldown after each success, to compare scrapes saved with detection impact.

    One row per cooldown duration, target and context, with the sessions that would have been skipped and
    the events that would have been detected late or missed as a result.
    """
    snapshot = Snapshot(spark, source_dir)
    return savings.simulate_throttling(
        snapshot.sessions, snapshot.timeliness, pause_hours
    )
