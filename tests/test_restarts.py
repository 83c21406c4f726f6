"""Tests that jobs with persisted tables are resumable, idempotent and able to process exports incrementally."""

import logging
from collections import Counter
from datetime import date
from logging.handlers import BufferingHandler
from pathlib import Path

import pytest

from quayfacts.catalog import JOBS
from quayfacts.files import Location
from quayfacts.plans.backfill import event_timeliness_backfill
from quayfacts.plans.merges import resolved_sessions_merge
from quayfacts.plans.rebuild import fact_tables_rebuild, fact_tables_update
from quayfacts.sinks import FACT_SOURCES, Editions
from tests.support.exports import (
    EdgeCaseGenerator,
    append_export_files,
    event,
    session,
    write_exports,
)
from tests.support.results import (
    assert_matches_reference,
    list_data_files,
    collect_tuples,
    corrupt_parquet_data,
)

MERGE_JOBS = (
    "search_engine_facts_merge",
    "event_timeliness_restatement",
    "schedule_history",
    "session_stats_merge",
    "session_upsert",
    "resolved_sessions_merge",
)
MINUTES_PER_MONTH = 31 * 24 * 60


@pytest.mark.parametrize("name", MERGE_JOBS)
def test_interrupted_incremental_merge_matches_full_merge(spark, stops, tmp_path, name):
    tables = EdgeCaseGenerator(seed=2).tables()
    update_tables = [table for table in tables if table.endswith("_updates")]
    full_source = write_exports(tmp_path / "all", **tables)
    first_source, second_source = (
        write_exports(
            tmp_path / f"day{day}",
            **tables | {table: tables[table][day::2] for table in update_tables},
        )
        for day in (0, 1)
    )
    job, output = JOBS[name], tmp_path / "out"

    job(spark, first_source, str(output))
    with stops.before_writing(output / "table"):
        job(spark, second_source, str(output))
    assert_matches_reference(job(spark, second_source, str(output)), full_source, name)

    merged_files = list_data_files(output / "table")
    assert_matches_reference(job(spark, full_source, str(output)), full_source, name)
    assert list_data_files(output / "table") == merged_files
    if name == "event_timeliness_restatement":
        stored_df = spark.read.parquet(str(output / "table")).drop(
            "first_stated", "event_month"
        )
        assert_matches_reference(stored_df, full_source, "restated_timeliness")


def test_corrected_session_moves_partition_without_rewriting_other_months(
    spark, tmp_path
):
    snapshot = [session(1, 0), session(2, MINUTES_PER_MONTH)]
    output = tmp_path / "out"
    resolved_sessions_merge(
        spark, write_exports(tmp_path / "a", scraping_sessions=snapshot), str(output)
    )
    june_files = list_data_files(output / "table/session_month=2024-06-01")
    updated_source = write_exports(
        tmp_path / "b",
        scraping_sessions=snapshot,
        session_updates=[session(2, 2 * MINUTES_PER_MONTH)],
    )
    result_df = resolved_sessions_merge(spark, updated_source, str(output))
    assert collect_tuples(result_df, "id", "session_month") == [
        (1, date(2024, 6, 1)),
        (2, date(2024, 8, 1)),
    ]
    assert list_data_files(output / "table/session_month=2024-06-01") == june_files


@pytest.mark.parametrize("name", ["session_upsert", "resolved_sessions_merge"])
def test_session_merge_reads_only_affected_partitions(spark, tmp_path, name):
    snapshot = [session(1, 0), session(2, MINUTES_PER_MONTH), session(3, 0)]
    output = tmp_path / "out"
    JOBS[name](
        spark, write_exports(tmp_path / "a", scraping_sessions=snapshot), str(output)
    )
    updated_source = write_exports(
        tmp_path / "b",
        scraping_sessions=snapshot,
        session_updates=[session(2, 2 * MINUTES_PER_MONTH)],
    )
    with corrupt_parquet_data(output / "table/session_month=2024-06-01"):
        result_df = JOBS[name](spark, updated_source, str(output))
    assert_matches_reference(result_df, updated_source, name)


def test_update_atomically_publishes_all_tables_with_change_sets(
    spark, odd_exports, stops, tmp_path
):
    def get_published_edition(output: Path) -> Path:
        return Path(Editions(Location(spark, str(output))).published().path)

    def read_row_counts(path: Path) -> Counter:
        return Counter(collect_tuples(spark.read.parquet(str(path))))

    expected_report = collect_tuples(
        fact_tables_update(spark, odd_exports, str(tmp_path / "unbroken"))
    )
    output = tmp_path / "stopped"
    new_edition = (
        output / "editions" / get_published_edition(tmp_path / "unbroken").name
    )
    with stops.before_writing(new_edition / "events_facts"):
        fact_tables_update(spark, odd_exports, str(output))
    old_edition = get_published_edition(output)
    assert old_edition != new_edition and {
        table_dir.name for table_dir in old_edition.iterdir()
    } == set(FACT_SOURCES)

    assert (
        collect_tuples(fact_tables_update(spark, odd_exports, str(output)))
        == expected_report
    )
    files = list_data_files(output)
    assert (
        collect_tuples(fact_tables_update(spark, odd_exports, str(output)))
        == expected_report
    )
    assert (get_published_edition(output), list_data_files(output)) == (
        new_edition,
        files,
    )
    for name in FACT_SOURCES:
        before = read_row_counts(old_edition / name)
        after = read_row_counts(new_edition / name)
        changes_dir = new_edition / "changes" / name
        assert (
            read_row_counts(changes_dir / "added"),
            read_row_counts(changes_dir / "removed"),
        ) == (after - before, before - after)


def test_rebuild_skips_completed_tables_and_rewrites_partial_table(
    spark, odd_exports, stops, tmp_path
):
    with stops.before_writing(tmp_path / "event_timeliness/_finished.json"):
        fact_tables_rebuild(spark, odd_exports, str(tmp_path))
    files_before = list_data_files(tmp_path)
    report_df = fact_tables_rebuild(spark, odd_exports, str(tmp_path))
    assert_matches_reference(report_df, odd_exports, "fact_tables_rebuild")
    assert {file.parts[0] for file in files_before - list_data_files(tmp_path)} == {
        "event_timeliness"
    }
    for (name,) in collect_tuples(report_df, "fact_table"):
        assert_matches_reference(
            spark.read.parquet(str(tmp_path / name)), odd_exports, name
        )


def test_rebuild_with_new_as_of_date_rewrites_only_date_dependent_table(
    spark, odd_exports, tmp_path
):
    tables = ["session_stats", "events_facts"]
    fact_tables_rebuild(spark, odd_exports, str(tmp_path), tables=tables)
    files_before = list_data_files(tmp_path)
    fact_tables_rebuild(
        spark, odd_exports, str(tmp_path), as_of=date(2025, 6, 1), tables=tables
    )
    assert {file.parts[0] for file in files_before} == set(tables)
    assert {file.parts[0] for file in files_before - list_data_files(tmp_path)} == {
        "events_facts"
    }


def test_backfill_resumes_after_interruption_and_rebuilds_selected_months(
    spark, odd_exports, stops, tmp_path
):
    def run_and_get_rewritten_months(**options) -> set[str]:
        files_before = list_data_files(tmp_path)
        report_df = event_timeliness_backfill(
            spark, odd_exports, str(tmp_path), **options
        )
        assert_matches_reference(report_df, odd_exports, "event_timeliness_backfill")
        return {file.parts[0] for file in files_before - list_data_files(tmp_path)}

    with stops.before_writing(tmp_path / "event_month=2024-03-01/_finished.json"):
        event_timeliness_backfill(spark, odd_exports, str(tmp_path), months_per_step=2)
    assert run_and_get_rewritten_months() == {"event_month=2024-03-01"}
    assert run_and_get_rewritten_months() == set()
    october_range = {"first_month": date(2024, 10, 1), "last_month": date(2024, 10, 1)}
    assert run_and_get_rewritten_months(rebuild=True, **october_range) == {
        "event_month=2024-10-01"
    }
    stored_df = spark.read.parquet(str(tmp_path)).drop("event_month")
    assert_matches_reference(stored_df, odd_exports, "event_timeliness")


def test_rebuild_clears_month_with_no_remaining_events(spark, tmp_path):
    output = str(tmp_path / "out")
    two_month_source = write_exports(
        tmp_path / "a", container_events=[event(1, 0), event(2, MINUTES_PER_MONTH)]
    )
    event_timeliness_backfill(spark, two_month_source, output)
    june_only_source = write_exports(tmp_path / "b", container_events=[event(1, 0)])
    report_df = event_timeliness_backfill(spark, june_only_source, output, rebuild=True)
    assert collect_tuples(report_df, "event_month", "event_count") == [
        (date(2024, 6, 1), 1)
    ]


def test_backfill_warns_about_completed_months_built_from_different_exports(
    spark, tmp_path
):
    source = write_exports(tmp_path / "in", container_events=[event(1, 0)])
    output = str(tmp_path / "out")
    log_handler = BufferingHandler(capacity=10_000)
    logging.getLogger("quayfacts").addHandler(log_handler)

    def run_and_get_warnings() -> list[str]:
        event_timeliness_backfill(spark, source, output)
        return [
            record.getMessage()
            for record in log_handler.buffer
            if output in record.getMessage()
        ]

    assert run_and_get_warnings() == run_and_get_warnings() == []
    append_export_files(tmp_path / "in", container_events=[event(2, 5)])
    (warning,) = run_and_get_warnings()
    logging.getLogger("quayfacts").removeHandler(log_handler)
    assert "2024-06-01" in warning
