"""Streaming jobs that monitor scraping sessions for outages, repeated failures and bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.facts.sessions import select_series_sessions, with_references
from quayfacts.functions import OUTCOME_COUNTS, is_failed, is_finished, sums_of
from quayfacts.operators.joins import join_groups
from quayfacts.operators.spans import merge_spans
from quayfacts.operators.unions import union_all
from quayfacts.reports import targets
from quayfacts.scratch import materialize, resolve_output_location
from quayfacts.sinks import MonthlyTable, pin_settings
from quayfacts.snapshot import Snapshot
from quayfacts.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_across_batches,
    run_stream,
    read_matching_rows,
)
from quayfacts.vocabulary import ENTITY_KEYS, SERIES_KEYS

_BURST_TO_SPAN_COLUMNS = {"burst_start": "span_start", "burst_end": "span_end"}


def stream_target_hourly_health(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_failures: int = targets.OUTAGE_MIN_FAILURES,
    min_failure_share: float = targets.OUTAGE_MIN_FAILURE_SHARE,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Incrementally count session outcomes per target and hour, and flag suspected outages.

    An hour is flagged if at least ``min_failures`` of the target's sessions failed and the failure rate
    is at least ``min_failure_share``. A late-arriving session can still set or clear its hour's flag.
    """
    snapshot = Snapshot(spark, source_dir)
    session_stream = snapshot.stream("scraping_sessions", files_per_batch)
    output = resolve_output_location(spark, output_dir)
    pin_settings(
        output, {"min_failures": min_failures, "min_failure_share": min_failure_share}
    )
    table = MonthlyTable(
        output / "table", targets.TARGET_HOUR_KEYS, "session_month", "hour_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        batch_counts = targets.count_hourly_outcomes(
            deduplicate_across_batches(batch_df, batch_id, output)
        )
        partial_counts = batch_counts.unionByName(
            read_matching_rows(table, batch_counts)
        )
        hourly_counts = partial_counts.groupBy(*table.keys).agg(
            *sums_of(*OUTCOME_COUNTS)
        )
        is_down = targets.is_outage_hour(min_failures, min_failure_share)
        table.merge(
            hourly_counts.withColumn("is_down", is_down),
            batch_id=batch_id,
            in_place=True,
        )

    run_stream(
        snapshot,
        targets.select_sessions_with_target(session_stream),
        output,
        process_batch,
        poll_every,
    )
    return table.read()


def stream_failure_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_failures: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Maintain an alert for each series with consecutive failed scrapes, and clear it on recovery.

    A series' last finished session only moves forward in time, so the only state needed is that session
    and the failures after it. This state is stored in ``<output_dir>/open_sessions``.
    """
    snapshot = Snapshot(spark, source_dir)
    session_stream = snapshot.stream("scraping_sessions", files_per_batch)
    output = resolve_output_location(spark, output_dir)
    pin_settings(output, {"min_failures": min_failures})
    state_table = MonthlyTable(
        output / "open_sessions", SERIES_KEYS, "session_month", "created_at"
    )
    alerts_table = MonthlyTable(
        output / "table", SERIES_KEYS, "last_failed_month", "last_failed_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = read_matching_rows(state_table, batch_df)
        open_sessions = materialize(
            _get_sessions_since_last_finished(batch_df.unionByName(stored))
        )
        active_alerts = _summarize_open_failure_streaks(open_sessions).where(
            F.col("failed_count") >= min_failures
        )
        alerts_table.merge(active_alerts, stale=open_sessions, batch_id=batch_id)
        state_table.merge(open_sessions, stale=stored, batch_id=batch_id, in_place=True)

    terminal_sessions = select_series_sessions(
        session_stream.where(is_failed() | is_finished()), is_failed().alias("failed")
    )
    run_stream(snapshot, terminal_sessions, output, process_batch, poll_every)
    return alerts_table.read()


def stream_scrape_bursts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Group each entity's incoming scrapes into bursts to detect retry storms.

    New sessions are merged with stored bursts within ``max_gap``, so a late session can merge two bursts.
    """
    snapshot = Snapshot(spark, source_dir)
    session_stream = snapshot.stream("scraping_sessions", files_per_batch)
    output = resolve_output_location(spark, output_dir)
    pin_settings(output, {"max_gap_seconds": max_gap.total_seconds()})
    table = MonthlyTable(
        output / "table", (*ENTITY_KEYS, "burst_start"), "burst_month", "burst_end"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        partial_bursts = deduplicate_across_batches(
            batch_df, batch_id, output
        ).selectExpr(
            *ENTITY_KEYS,
            "id",
            "created_at AS burst_start",
            "created_at AS burst_end",
            "1 AS session_count",
            "int(failed) AS failed_count",
        )
        affected_bursts = None
        if table.exists():
            stored = table.read_since(
                partial_bursts.select(F.col("burst_start") - F.lit(max_gap))
            )
            affected_bursts = materialize(
                _get_affected_bursts(stored, partial_bursts, max_gap)
            )
            partial_bursts = union_all(partial_bursts, affected_bursts)
        table.merge(
            _merge_bursts(partial_bursts, max_gap),
            stale=affected_bursts,
            batch_id=batch_id,
            in_place=True,
        )

    scrapes = with_references(session_stream).where("entity_id IS NOT NULL")
    scrapes = scrapes.select(
        *ENTITY_KEYS, "id", "created_at", is_failed().alias("failed")
    )
    run_stream(snapshot, scrapes, output, process_batch, poll_every)
    return table.read()


def _get_sessions_since_last_finished(terminal_sessions: DataFrame) -> DataFrame:
    """Return each series' last finished session and the distinct failed sessions after it."""
    sort_key = F.struct("created_at", "id")
    last_finished = (
        terminal_sessions.where("NOT failed")
        .groupBy(*SERIES_KEYS)
        .agg(F.max(sort_key).alias("latest"))
    )
    failures = join_groups(
        terminal_sessions.where("failed"), last_finished, SERIES_KEYS, "left"
    )
    open_failures = failures.where(
        F.isnull("latest") | (sort_key > F.col("latest"))
    ).drop("latest")
    return open_failures.distinct().unionByName(
        last_finished.selectExpr(*SERIES_KEYS, "latest.*", "false AS failed")
    )


def _summarize_open_failure_streaks(open_sessions: DataFrame) -> DataFrame:
    return (
        open_sessions.where("failed")
        .groupBy("entity_type", "entity_id", "target_type", "target_id", "context")
        .agg(
            F.count("*").alias("failed_count"),
            F.min("created_at").alias("first_failed_at"),
            F.max("created_at").alias("last_failed_at"),
        )
    )


def _get_affected_bursts(
    stored: DataFrame, partial_bursts: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the stored bursts within ``max_gap`` of the time range of each entity's new sessions."""
    time_bounds = partial_bursts.groupBy(*ENTITY_KEYS).agg(
        (F.min("burst_start") - F.lit(max_gap)).alias("reach_start"),
        (F.max("burst_end") + F.lit(max_gap)).alias("reach_end"),
    )
    return (
        join_groups(stored, time_bounds, ENTITY_KEYS)
        .where("burst_end >= reach_start AND burst_start <= reach_end")
        .select(*stored.columns)
    )


def _merge_bursts(partial_bursts: DataFrame, max_gap: timedelta) -> DataFrame:
    count_columns = ("session_count", "failed_count")
    spans = partial_bursts.withColumnsRenamed(_BURST_TO_SPAN_COLUMNS)
    return merge_spans(
        spans, ENTITY_KEYS, ["id"], sums_of(*count_columns), max_gap
    ).selectExpr(
        "entity_type",
        "entity_id",
        "span_start AS burst_start",
        "span_end AS burst_end",
        *count_columns,
    )
