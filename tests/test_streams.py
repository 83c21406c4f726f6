"""Streaming results match batch results regardless of how rows are split into files or where a run is interrupted."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from quayfacts.catalog import JOBS
from quayfacts.sources import SchemaError
from quayfacts.streaming.events import stream_event_timeliness
from quayfacts.streaming.monitors import stream_failure_alerts, stream_scrape_bursts
from quayfacts.streaming.sessions import stream_session_stats
from tests.support.exports import (
    EdgeCaseGenerator,
    make_arrow_table,
    at_minute,
    append_export_files,
    event,
    session,
    write_exports,
)
from tests.support.results import (
    assert_matches_reference,
    collect_tuples,
    corrupt_parquet_data,
)

SESSION_TABLES = ("scraping_sessions",)
MINUTES_PER_MONTH = 31 * 24 * 60

# Each job's streaming input tables, and a path that it writes late in its second micro-batch.
STREAMS = {
    "stream_event_timeliness": ((*SESSION_TABLES, "container_events"), "table"),
    "stream_scrape_bursts": (SESSION_TABLES, "table"),
    "stream_failure_alerts": (SESSION_TABLES, "open_sessions/_journal/00000002.json"),
    "stream_refresh_delay": (SESSION_TABLES, "table"),
    "stream_session_stats": (SESSION_TABLES, "table"),
    "stream_target_hourly_health": (SESSION_TABLES, "table/_journal/00000002.json"),
    "stream_schedule_state": (
        ("transaction_schedule_updates", "shipment_schedule_updates"),
        "table",
    ),
    "stream_resolved_sessions": (SESSION_TABLES, "table"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_interruption_with_late_and_duplicate_rows_in_backdated_files(
    spark, stops, tmp_path, name
):
    streaming_tables, failure_path = STREAMS[name]
    tables = EdgeCaseGenerator(seed=3).tables()
    first_export, *later_exports = (
        {table: tables[table][part::3] for table in streaming_tables}
        for part in range(3)
    )
    source = write_exports(tmp_path / "in", **tables | first_export)
    output = tmp_path / "out"

    JOBS[name](spark, source, str(output))
    for export in later_exports:
        append_export_files(tmp_path / "in", timedelta(days=365), **export)
    with stops.before_writing(output / failure_path):
        JOBS[name](spark, source, str(output), files_per_batch=1)
    assert_matches_reference(
        JOBS[name](spark, source, str(output), files_per_batch=1), source, name
    )


def test_timeliness_matches_reference_with_occasional_late_rows(spark, tmp_path):
    tables = EdgeCaseGenerator(seed=5).tables()
    streaming_rows = {
        table: sorted(
            tables.pop(table), key=lambda row: (row["id"] % 40 == 0, row["created_at"])
        )
        for table in (*SESSION_TABLES, "container_events")
    }
    source = write_exports(tmp_path / "in", **tables)
    for part in range(5):
        for table, rows in streaming_rows.items():
            append_export_files(
                tmp_path / "in",
                **{table: rows[part * len(rows) // 5 : (part + 1) * len(rows) // 5]},
            )
        result_df = stream_event_timeliness(spark, source, str(tmp_path / "out"))
        assert_matches_reference(result_df, source, "stream_event_timeliness")


@pytest.mark.parametrize(
    "name",
    [
        "stream_event_timeliness",
        "stream_session_stats",
        "stream_target_hourly_health",
        "stream_failure_alerts",
    ],
)
def test_in_order_batch_reads_no_rows_from_old_month_partitions(spark, tmp_path, name):
    def make_export(export_id: int, minutes: int) -> dict:
        """Build sessions and one event each for monitored container 1 and a container new to this export."""
        container_ids = (1, 1000 + export_id)
        first_id = 10 * export_id
        sessions = [
            session(first_id + n, minutes + n, transaction_id=container_ids[n % 2])
            for n in range(3)
        ]
        events = [
            event(first_id + n, minutes + 5, transaction_id=container_ids[n])
            for n in range(2)
        ]
        return {"scraping_sessions": sessions, "container_events": events}

    source = write_exports(tmp_path / "in")
    output = tmp_path / "out"
    for month in range(5):
        append_export_files(
            tmp_path / "in", **make_export(month, month * MINUTES_PER_MONTH)
        )
    JOBS[name](spark, source, str(output))
    append_export_files(tmp_path / "in", **make_export(900, 4 * MINUTES_PER_MONTH + 60))
    with corrupt_parquet_data(*output.glob("*/*=2024-0[678]-01")):
        result_df = JOBS[name](spark, source, str(output))
    assert_matches_reference(result_df, source, name)


def test_late_session_merges_two_bursts(spark, tmp_path):
    def ingest_and_collect_bursts(*sessions):
        source = append_export_files(tmp_path / "in", scraping_sessions=list(sessions))
        result_df = stream_scrape_bursts(spark, source, str(tmp_path / "out"))
        return collect_tuples(result_df, "burst_start", "burst_end", "session_count")

    assert ingest_and_collect_bursts(session(1, 0), session(2, 60)) == [
        (at_minute(0), at_minute(0), 1),
        (at_minute(60), at_minute(60), 1),
    ]
    assert ingest_and_collect_bursts(session(3, 30), session(1, 0)) == [
        (at_minute(0), at_minute(60), 3)
    ]


def test_burst_spans_month_boundary(spark, tmp_path):
    for session_row in (session(1, -10), session(2, 10)):
        source = append_export_files(tmp_path / "in", scraping_sessions=[session_row])
        result_df = stream_scrape_bursts(spark, source, str(tmp_path / "out"))
    assert collect_tuples(result_df, "burst_start", "burst_end") == [
        (at_minute(-10), at_minute(10))
    ]


def test_matches_events_to_sessions_across_batches_and_months(spark, tmp_path):
    def ingest_and_collect_origins(**tables):
        result_df = stream_event_timeliness(
            spark, append_export_files(tmp_path / "in", **tables), str(tmp_path / "out")
        )
        return collect_tuples(result_df, "id", "origin_session_id")

    write_exports(tmp_path / "in")
    assert ingest_and_collect_origins(container_events=[event(1, 10)]) == [(1, None)]
    assert ingest_and_collect_origins(scraping_sessions=[session(7, -10)]) == [(1, 7)]
    assert ingest_and_collect_origins(container_events=[event(2, -5)]) == [
        (1, 7),
        (2, 7),
    ]


def test_late_successful_session_clears_failure_alert(spark, tmp_path):
    def ingest_and_collect_alerts(*sessions):
        source = append_export_files(tmp_path / "in", scraping_sessions=list(sessions))
        return collect_tuples(
            stream_failure_alerts(spark, source, str(tmp_path / "out")), "failed_count"
        )

    assert ingest_and_collect_alerts(
        *(session(session_id, 10 * session_id, "FAILED") for session_id in range(3))
    ) == [(3,)]
    assert ingest_and_collect_alerts(session(9, 5)) == []


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "in/scraping_sessions.parquet").mkdir(parents=True)
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    assert stream_session_stats(spark, source, output).isEmpty()
    append_export_files(tmp_path / "in", scraping_sessions=[session(1, 0)])
    assert collect_tuples(
        stream_session_stats(spark, source, output), "scraping_session_count"
    ) == [(1,)]


def test_polling_stream_ingests_new_files_and_fails_on_missing_column(spark, tmp_path):
    stream_spark = spark.newSession()
    output = tmp_path / "out"
    source = append_export_files(tmp_path / "in", scraping_sessions=[session(1, 0)])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while not (output / f"checkpoint/commits/{batch_id}").exists():
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        poll_interval = timedelta(seconds=0.5)
        stream_future = pool.submit(
            stream_session_stats,
            stream_spark,
            source,
            str(output),
            poll_every=poll_interval,
        )
        try:
            wait_for_batch(0)
            append_export_files(
                tmp_path / "in", scraping_sessions=[session(1, 0), session(2, 5)]
            )
            wait_for_batch(1)
            invalid_table = make_arrow_table(
                "scraping_sessions", [session(3, 9)]
            ).drop_columns("status")
            pq.write_table(invalid_table, tmp_path / "faulty.parquet")
            (tmp_path / "faulty.parquet").rename(
                tmp_path / "in/scraping_sessions.parquet/faulty.parquet"
            )
            with pytest.raises(
                SchemaError, match="column status .* is missing.*faulty.parquet"
            ):
                stream_future.result(timeout=300)
        finally:
            for query in stream_spark.streams.active:
                query.stop()
    assert collect_tuples(
        spark.read.parquet(str(output / "table")), "scraping_session_count"
    ) == [(2,)]
