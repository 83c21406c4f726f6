"""Streaming jobs that incrementally update the session tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quayfacts.facts.sessions import (
    combine_summaries,
    resolve_sessions,
    summarize_sessions,
)
from quayfacts.scratch import resolve_output_location
from quayfacts.sinks import BatchLog, MonthlyTable
from quayfacts.snapshot import Snapshot
from quayfacts.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_across_batches,
    run_stream,
    read_matching_rows,
)
from quayfacts.vocabulary import SERIES_KEYS


def stream_resolved_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Append each incoming session at transaction grain, exactly once per member transaction.

    Duplicate session rows are dropped no matter how late they arrive. Bridge rows are also
    deduplicated.
    """
    snapshot = Snapshot(spark, source_dir)
    output = resolve_output_location(spark, output_dir)
    session_stream = snapshot.stream("scraping_sessions", files_per_batch)
    members = snapshot.bridge.distinct()
    # Every session produces at least one row, so the output table also serves as the deduplication state.
    table = BatchLog(output / "table", resolve_sessions(session_stream, members).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            resolve_sessions(table.unseen(batch_df, batch_id), members), batch_id
        )

    run_stream(snapshot, session_stream, output, process_batch, poll_every)
    return table.read()


def stream_session_stats(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update the session fact table by merging each batch into the affected series.

    Processed sessions are tracked in ``<output_dir>/seen_sessions`` so that duplicates are not counted
    twice.
    """
    snapshot = Snapshot(spark, source_dir)
    session_stream = snapshot.stream("scraping_sessions", files_per_batch)
    output = resolve_output_location(spark, output_dir)
    table = MonthlyTable(
        output / "table", SERIES_KEYS, "last_session_month", "last_session_on"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        batch_stats = summarize_sessions(
            deduplicate_across_batches(batch_df, batch_id, output), may_repeat=False
        )
        stored = read_matching_rows(table, batch_stats)
        table.merge(
            combine_summaries(batch_stats.unionByName(stored)),
            stored,
            batch_id=batch_id,
            in_place=True,
        )

    run_stream(
        snapshot,
        session_stream.drop("_export_timestamp"),
        output,
        process_batch,
        poll_every,
    )
    return table.read()
