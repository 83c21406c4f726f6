"""Helpers for running streaming queries that write to tables with ``foreachBatch``."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from quayfacts.files import Location
from quayfacts.scratch import materialize, scratch_scope
from quayfacts.sinks import BatchLog, MonthlyTable
from quayfacts.sources import Exports

log = logging.getLogger(__name__)

# Maximum files per micro-batch, so that interrupting a backlog loses at most one batch of work.
FILES_PER_BATCH = 10_000

# ID of the empty batch that initializes the output tables when a stream has not received any files yet.
SETUP_BATCH_ID = -1


def run_stream(
    exports: Exports,
    stream_df: DataFrame,
    output: Location,
    process_batch: Callable[[DataFrame, int], None],
    poll_every: timedelta | None,
) -> None:
    """Run ``process_batch`` on each micro-batch of ``stream_df``. A restart may replay the last batch.

    If a file in ``exports`` is missing declared columns, ``SchemaError`` is raised before it is processed.
    """

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.info("Applying batch %d to %s", batch_id, output.path)
        exports.check_arrivals()
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(validate_and_process_batch)
    if poll_every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_every.total_seconds()} seconds")
    try:
        writer.option(
            "checkpointLocation", (output / "checkpoint").path
        ).start().awaitTermination()
    except StreamingQueryException:
        # Spark propagates only the error message. Revalidate to raise the original error for an invalid file.
        exports.check_arrivals()
        raise
    if not (output / "table").exists():
        validate_and_process_batch(
            output.spark.createDataFrame([], stream_df.schema), SETUP_BATCH_ID
        )


def deduplicate_across_batches(
    sessions: DataFrame, batch_id: int, output: Location
) -> DataFrame:
    """Deduplicate sessions within the batch and against all earlier batches."""
    seen_sessions = BatchLog(output / "seen_sessions", sessions.schema)
    return seen_sessions.append(seen_sessions.unseen(sessions, batch_id), batch_id)


def read_matching_rows(table: MonthlyTable, batch_df: DataFrame) -> DataFrame:
    """Return the stored rows whose keys appear in ``batch_df``, projected to its columns."""
    if not table.exists():
        return batch_df.limit(0)
    return materialize(table.rows_with_keys(batch_df).select(*batch_df.columns))
