"""Test that stored fact tables can be audited and are reused while their source exports are unchanged."""

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayfacts.catalog import JOBS
from quayfacts.plans.rebuild import fact_tables_audit, fact_tables_rebuild
from quayfacts.settings import FACTS_DIR_CONF_KEY
from quayfacts.sinks import FACT_SOURCES
from tests.support.exports import (
    make_arrow_table,
    event,
    members,
    schedule,
    session,
    write_exports,
)
from tests.support.results import assert_matches_reference, collect_tuples


def session_with_facts_dir(spark, facts_dir: Path):
    spark_session = spark.newSession()
    spark_session.conf.set(FACTS_DIR_CONF_KEY, str(facts_dir))
    return spark_session


def test_reports_read_stored_fact_tables_instead_of_exports(
    spark, odd_exports, tmp_path
):
    fact_tables_rebuild(spark, odd_exports, str(tmp_path))
    spark_session = session_with_facts_dir(spark, tmp_path)
    for job_name, table_name in {
        "timeliness_monthly_trend": "event_timeliness",
        "schedule_stats": "search_engine_facts",
        "redundant_scrapes": "resolved_sessions",
    }.items():
        result = JOBS[job_name](spark_session, odd_exports)
        assert {Path(file).parent.name for file in result.inputFiles()} == {table_name}
        assert_matches_reference(result, odd_exports, job_name)


def test_stored_table_is_invalidated_when_export_is_replaced_with_same_size_file(
    spark, tmp_path
):
    source = write_exports(tmp_path / "in", scraping_sessions=[session(1, 0)])
    facts_dir = tmp_path / "facts"
    fact_tables_rebuild(spark, source, str(facts_dir), tables=["resolved_sessions"])
    file = tmp_path / "in/scraping_sessions.parquet/part-0.parquet"
    original_stat = file.stat()
    pq.write_table(make_arrow_table("scraping_sessions", [session(2, 0)]), file)
    os.utime(file, (original_stat.st_mtime + 60,) * 2)
    assert file.stat().st_size == original_stat.st_size

    timeline_df = JOBS["transaction_timeline"](
        session_with_facts_dir(spark, facts_dir), source
    )
    assert collect_tuples(timeline_df, "entry_id") == [(2,)]
    fact_tables_rebuild(spark, source, str(facts_dir), tables=["resolved_sessions"])
    assert collect_tuples(
        spark.read.parquet(str(facts_dir / "resolved_sessions")), "id"
    ) == [(2,)]


def test_fact_table_job_can_overwrite_its_stored_table(spark, odd_exports, tmp_path):
    table_names = ["event_timeliness", "search_engine_facts"]
    fact_tables_rebuild(spark, odd_exports, str(tmp_path), tables=table_names)
    for name in table_names:
        result = JOBS[name](
            session_with_facts_dir(spark, tmp_path), odd_exports, str(tmp_path / name)
        )
        assert_matches_reference(result, odd_exports, name)


def build_test_facts(spark, base_dir: Path, **options) -> tuple[str, Path]:
    """Write exports and fact tables for two scrapes of a three-transaction shipment, an event and a schedule."""
    source = write_exports(
        base_dir / "in",
        scraping_sessions=[
            session(id, id, transaction_id=None, shipment_id=1) for id in (1, 2)
        ],
        shipment_transactions=members(1, 1, 2, 3),
        container_events=[event(1, 5)],
        transaction_schedules=[schedule(1, 0)],
    )
    fact_tables_rebuild(spark, source, str(base_dir / "facts"), **options)
    return source, base_dir / "facts"


def get_audit_mismatches(spark, source: str, facts_dir: Path) -> list[tuple]:
    """Run the audit, assert that it modified no files, and return the failed checks."""
    original_contents = {
        file: file.read_bytes() for file in facts_dir.rglob("*") if file.is_file()
    }
    mismatches_df = fact_tables_audit(
        session_with_facts_dir(spark, facts_dir), source
    ).where("NOT agrees")
    assert {
        file: file.read_bytes() for file in facts_dir.rglob("*") if file.is_file()
    } == original_contents
    return collect_tuples(mismatches_df.drop("agrees"))


def test_audit_reports_missing_and_stale_tables_without_rebuilding(spark, tmp_path):
    table_names = [name for name in FACT_SOURCES if name != "session_stats"]
    source, facts_dir = build_test_facts(
        spark, tmp_path, as_of=date(2026, 1, 1), tables=table_names
    )
    assert get_audit_mismatches(spark, source, facts_dir) == [
        ("events_facts", "is_current", 1, 0),
        ("events_facts", "previous_runs", 1, 0),
        ("events_facts", "same_content", 1, 0),
        ("session_stats", "is_current", 1, 0),
        ("session_stats", "same_content", 1, 0),
        ("session_stats", "sessions", 2, 0),
        ("session_stats", "successful_sessions", 2, 0),
    ]
    with pytest.raises(ValueError, match="do not add up.*events_facts"):
        fact_tables_audit(spark, source, str(facts_dir), strict=True)


def test_audit_detects_null_origins_zeroed_counts_missing_rows_and_modified_values(
    spark, tmp_path
):
    source, facts_dir = build_test_facts(spark, tmp_path)
    # Synthetic corruptions, injected deliberately for this test.
    corruptions = {
        "event_timeliness": lambda row: row | {"origin_session_id": None},
        "search_engine_facts": lambda row: row
        | {name: 0 for name in row if name.endswith("_count")},
        "resolved_sessions": lambda row: row["transaction_id"] == 1 and row,
        "session_stats": lambda row: row | {"context": "SSL"},
    }
    for name, corrupt_row in corruptions.items():
        for file in (facts_dir / name).glob("part-*"):
            table = pq.read_table(file)
            rows = list(filter(None, map(corrupt_row, table.to_pylist())))
            pq.write_table(pa.Table.from_pylist(rows, table.schema), file)
            file.with_name(f".{file.name}.crc").unlink()
    assert get_audit_mismatches(spark, source, facts_dir) == [
        ("event_timeliness", "origins", 1, 0),
        ("event_timeliness", "same_content", 1, 0),
        ("resolved_sessions", "rows", 6, 2),
        ("resolved_sessions", "same_content", 1, 0),
        ("search_engine_facts", "matched_sessions", 2, 0),
        ("search_engine_facts", "same_content", 1, 0),
        ("search_engine_facts", "successful_sessions", 2, 0),
        ("session_stats", "same_content", 1, 0),
    ]
