"""Month-by-month backfill of the event timeliness table."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.facts import events
from quayfacts.files import Location
from quayfacts.functions import month_of, time_literal
from quayfacts.scratch import resolve_output_location
from quayfacts.sinks import (
    FACT_SOURCES,
    FINISHED_NOTE,
    months_in,
    overwrite_months,
    stored_months,
)
from quayfacts.snapshot import Snapshot

log = logging.getLogger(__name__)

MONTH_COLUMN = "event_month"

_MEASURED_COLUMNS = (
    "origin_session_id bigint, origin_session_created_at timestamp_ntz, "
    f"previous_session_id bigint, previous_session_created_at timestamp_ntz, {MONTH_COLUMN} date"
)


def event_timeliness_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_month: date = date.min,
    last_month: date = date.max,
    rebuild: bool = False,
    months_per_step: int = 12,
    all_event_columns: bool = False,
) -> DataFrame:
    """Write event timeliness partitioned by month, and return a summary of all stored months.

    Completed months in the range are skipped unless ``rebuild`` is set, with a warning if the exports
    have changed since. Each step scans the sessions once, so ``months_per_step`` trades total work
    against the work lost on interruption. ``all_event_columns`` also keeps undeclared columns.
    """
    if months_per_step < 1:
        raise ValueError("months_per_step must be at least 1.")
    snapshot = Snapshot(spark, source_dir)
    output = resolve_output_location(spark, output_dir)
    fingerprints = snapshot.fingerprints(*FACT_SOURCES["event_timeliness"])
    build_metadata = {"exports": fingerprints, "all_event_columns": all_event_columns}
    event_months = months_in(snapshot.events, "created_at")
    markers = {
        month: None if rebuild else _get_completion_marker(output, month).read_note()
        for month in sorted(event_months | stored_months(output, MONTH_COLUMN))
        if first_month.replace(day=1) <= month <= last_month
    }
    if stale_months := [
        str(month)
        for month, marker in markers.items()
        if marker not in (None, build_metadata)
    ]:
        log.warning(
            "Skipping months of %s that were built from other exports or columns: %s",
            output.path,
            stale_months,
        )
    pending_months = [month for month, marker in markers.items() if marker is None]
    for start in range(0, len(pending_months), months_per_step):
        step_months = pending_months[start : start + months_per_step]
        log.info(
            "Writing %d months from %s to %s",
            len(step_months),
            step_months[0],
            step_months[-1],
        )
        facts = events.with_event_columns(
            snapshot.event_columns(all_event_columns),
            _compute_timeliness_for_months(snapshot, step_months),
        )
        overwrite_months(facts, output, MONTH_COLUMN, set(step_months) - event_months)
        for month in step_months:
            _get_completion_marker(output, month).write_note(build_metadata)
    return _summarize_backfill(output)


def _compute_timeliness_for_months(
    snapshot: Snapshot, months: Sequence[date]
) -> DataFrame:
    """Compute timeliness for ``months``, using earlier sessions too. Simple time bounds enable row group skipping."""
    from_first_month = F.col("created_at") >= time_literal(min(months))
    through_last_month = F.col("created_at") < F.add_months(F.lit(max(months)), 1).cast(
        "timestamp_ntz"
    )
    selected_events = snapshot.events.where(
        from_first_month & through_last_month & month_of("created_at").isin(*months)
    )
    facts = events.timeliness(
        selected_events, snapshot.history.where(through_last_month)
    )
    return facts.withColumn(MONTH_COLUMN, month_of("created_at"))


def _get_completion_marker(output: Location, month: date) -> Location:
    return output / f"{MONTH_COLUMN}={month}/{FINISHED_NOTE}"


def _summarize_backfill(output: Location) -> DataFrame:
    spark = output.spark
    if output.exists():
        stored_facts = spark.read.schema(_MEASURED_COLUMNS).parquet(output.path)
    else:
        stored_facts = spark.createDataFrame([], _MEASURED_COLUMNS)
    earliest_session_time = F.least(
        "origin_session_created_at", "previous_session_created_at"
    )
    return stored_facts.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("event_count"),
        F.count("origin_session_id").alias("with_origin_count"),
        F.count("previous_session_id").alias("with_previous_count"),
        F.count_if(month_of(earliest_session_time) < F.col(MONTH_COLUMN)).alias(
            "cross_month_count"
        ),
    )
