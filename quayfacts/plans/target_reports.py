"""Reporting jobs for terminals and shipping lines. The logic is in ``quayfacts.reports.targets``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayfacts.reports import targets
from quayfacts.scratch import resolve_output_location
from quayfacts.sinks import write_table
from quayfacts.snapshot import Snapshot


def target_daily_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each target's daily scrape outcomes, with a rolling seven-day failure rate.

    Returns one row per target, context and day that has sessions. The rolling rate distinguishes a
    degrading scraper from a single bad day.
    """
    return targets.compute_daily_health(Snapshot(spark, source_dir).sessions)


def session_outcome_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up scrape outcomes and container counts by context and target, with subtotals and a grand total.

    ``level`` identifies a row as a target, a context or the grand total. Session counts are additive
    across levels; the exact distinct container counts may not be.
    """
    snapshot = Snapshot(spark, source_dir)
    return targets.rollup_outcomes(snapshot.sessions, snapshot.members)


def target_outages(
    spark: SparkSession,
    source_dir: str,
    min_failures: int = targets.OUTAGE_MIN_FAILURES,
    min_failure_share: float = targets.OUTAGE_MIN_FAILURE_SHARE,
) -> DataFrame:
    """Report target outages and the number of containers affected by each.

    An outage is a sequence of consecutive hours, each with at least ``min_failures`` failed sessions
    for the target and a failure rate of at least ``min_failure_share``.
    """
    snapshot = Snapshot(spark, source_dir)
    outage_hours = targets.find_outage_hours(
        snapshot.sessions, min_failures, min_failure_share
    )
    return targets.aggregate_outages_with_containers(
        outage_hours, snapshot.sessions, snapshot.members
    )


def outage_delayed_events(
    spark: SparkSession,
    source_dir: str,
    min_failures: int = targets.OUTAGE_MIN_FAILURES,
    min_failure_share: float = targets.OUTAGE_MIN_FAILURE_SHARE,
) -> DataFrame:
    """Summarize the events that each outage may have delayed.

    Returns one row per row of ``target_outages``, with the count and mean duration of the target's
    detection windows that overlap the outage.
    """
    snapshot = Snapshot(spark, source_dir)
    outages = targets.aggregate_outages(
        targets.find_outage_hours(snapshot.sessions, min_failures, min_failure_share)
    )
    return targets.summarize_outage_events(outages, snapshot.timeliness)


def target_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each target's daily peak load over a sliding one-hour window, for comparison with its rate limits.

    Load is the target's session count in the hour ending at each session, which may extend into the
    previous day. Tumbling windows would miss a peak that spans an hour boundary.
    """
    return targets.compute_peak_load(Snapshot(spark, source_dir).sessions)


def approx_transactions_per_target(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_month: date = date.min,
    last_month: date = date.max,
    from_stored: bool = False,
) -> DataFrame:
    """Estimate distinct containers scraped per target, for each month in a range and for the whole range.

    Sketches for all months are written to ``output_dir`` and used to compute the estimates. With
    ``from_stored``, the sketches from an earlier run are reused and no sessions are read.
    """
    output = resolve_output_location(spark, output_dir)
    if from_stored:
        sketches = spark.read.parquet(output.path)
    else:
        sketches = write_table(
            targets.build_container_sketches(Snapshot(spark, source_dir).resolved),
            output,
        )
    in_range = f"session_month BETWEEN DATE '{first_month.replace(day=1)}' AND DATE '{last_month}'"
    return targets.estimate_distinct_containers(sketches.where(in_range))


def session_audit_sample(
    spark: SparkSession, source_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of sessions, stratified by target and status, for manual review.

    Samples ``size`` sessions uniformly from each stratum. The same sessions and ``seed`` give the same
    sample, regardless of row order or duplicates in the export.
    """
    return targets.sample_sessions_for_audit(
        Snapshot(spark, source_dir).sessions, size, seed
    )
