"""Exports are read with declared schemas and rejected with a clear error on a schema mismatch."""

import os
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayfacts.catalog import JOBS
from quayfacts.plans.rebuild import fact_tables_rebuild
from quayfacts.settings import TABLE_CONF_PREFIX
from quayfacts.sources import Exports, SchemaError
from quayfacts.sources.footers import sample_file_per_layout
from tests.support.exports import (
    make_arrow_table,
    append_export_files,
    event,
    session,
    write_exports,
)
from tests.support.results import list_data_files, collect_tuples

SESSIONS = make_arrow_table("scraping_sessions", [session(1, 0)])


def test_schema_error_reports_missing_column(spark, tmp_path):
    pq.write_table(
        SESSIONS.drop_columns("status"), tmp_path / "scraping_sessions.parquet"
    )
    exports = Exports(spark, str(tmp_path))
    for read_table in (exports.read, partial(exports.stream, files_per_batch=1)):
        with pytest.raises(
            SchemaError, match=r"scraping_sessions: column status \(string\) is missing"
        ):
            read_table("scraping_sessions")


def test_schema_error_reports_id_type_mismatch_with_paired_column(spark, tmp_path):
    wrong_type_table = SESSIONS.drop_columns("terminal_id").append_column(
        "terminal_id", pa.array(["T1"])
    )
    pq.write_table(wrong_type_table, tmp_path / "scraping_sessions.parquet")
    message = "terminal_id is string, not bigint; .* terminal_id and shipping_line_id differ in type"
    with pytest.raises(SchemaError, match=message):
        Exports(spark, str(tmp_path)).read("scraping_sessions")


@pytest.mark.parametrize(
    "job, table",
    [
        ("session_upsert", "session_updates"),
        ("stream_session_stats", "scraping_sessions"),
    ],
)
def test_newer_export_with_missing_column_is_rejected_before_merge(
    spark, tmp_path, job, table
):
    source = write_exports(tmp_path / "in", **{table: [session(1, 0)]})
    output = tmp_path / "out"
    newer_file = tmp_path / f"in/{table}.parquet/part-1.parquet"
    pq.write_table(SESSIONS.drop_columns("status"), newer_file)
    os.utime(newer_file, (newer_file.stat().st_mtime + 60,) * 2)
    with pytest.raises(SchemaError, match=f"{table}: column status"):
        JOBS[job](spark, source, str(output))
    assert not (output / "table").exists()


@pytest.mark.parametrize(
    "job",
    [
        "resolved_sessions",
        "event_timeliness",
        "session_quarantine",
        "fact_tables_rebuild",
    ],
)
@pytest.mark.parametrize("fault", ["status .* is missing", "terminal_id is string"])
def test_schema_error_in_middle_file_preserves_existing_output(
    spark, tmp_path, job, fault
):
    source = write_exports(tmp_path / "in", scraping_sessions=[session(1, 0)])
    output = tmp_path / "out"
    JOBS[job](spark, source, str(output))
    original_files = list_data_files(output)
    wrong_type_table = SESSIONS.drop_columns("terminal_id").append_column(
        "terminal_id", pa.array(["T1"])
    )
    invalid_table = (
        SESSIONS.drop_columns("status") if "missing" in fault else wrong_type_table
    )
    pq.write_table(
        invalid_table, tmp_path / "in/scraping_sessions.parquet/part-1 [odd].parquet"
    )
    append_export_files(tmp_path / "in", scraping_sessions=[session(3, 0)])
    with pytest.raises(SchemaError, match=rf"column {fault}.*/part-1 \[odd].parquet"):
        JOBS[job](spark, source, str(output))
    assert list_data_files(output) == original_files


def test_samples_one_file_per_schema_and_every_unreachable_file(spark, tmp_path):
    for name, table in {
        "a": SESSIONS,
        "b c": SESSIONS,
        "d": SESSIONS.drop_columns("id"),
    }.items():
        pq.write_table(table, tmp_path / name)
    paths = [
        *(f"file:{tmp_path}/{name}" for name in ("a", "b c", "d")),
        "viewfs://store/e",
        "viewfs://store/f",
    ]
    files_df = spark.createDataFrame(pa.table({"path": paths}))
    assert sorted(sample_file_per_layout(files_df)) == [paths[0], *paths[2:]]


def test_missing_table_error_reports_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="container_events"):
        Exports(spark, str(tmp_path)).read("container_events")


def test_reads_table_from_plain_directory_and_excludes_payload(spark, tmp_path):
    (tmp_path / "container_events").mkdir()
    pq.write_table(
        make_arrow_table("container_events", [event(1, 0)]),
        tmp_path / "container_events/a.parquet",
    )
    events_df = Exports(spark, str(tmp_path)).read("container_events")
    assert events_df.count() == 1
    assert "data" not in events_df.columns


def test_stream_reads_files_partitioned_by_day(spark, tmp_path):
    for day in (1, 2):
        partition_dir = tmp_path / f"scraping_sessions/day={day}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("scraping_sessions", [session(day, 0)]),
            partition_dir / "a.parquet",
        )
    assert collect_tuples(
        JOBS["stream_session_stats"](spark, str(tmp_path)), "scraping_session_count"
    ) == [(2,)]


def test_reads_update_table_partitioned_by_declared_column(spark, tmp_path):
    pq.write_to_dataset(
        SESSIONS, tmp_path / "session_updates", partition_cols=["context"]
    )
    assert collect_tuples(
        Exports(spark, str(tmp_path)).read("session_updates"), "context"
    ) == [("GATE",)]


def test_spark_conf_overrides_table_path(spark, tmp_path):
    (tmp_path / "dump/scrapes").mkdir(parents=True)
    pq.write_table(SESSIONS, tmp_path / "dump/scrapes/a.parquet")
    configured_spark = spark.newSession()
    configured_spark.conf.set(f"{TABLE_CONF_PREFIX}scraping_sessions", "dump/scrapes")
    assert (
        Exports(configured_spark, str(tmp_path)).read("scraping_sessions").count() == 1
    )


def test_rebuild_writes_nothing_if_any_required_table_has_invalid_schema(
    spark, tmp_path
):
    source = write_exports(tmp_path / "in", scraping_sessions=[session(1, 0)])
    pq.write_table(SESSIONS, tmp_path / "in/shipment_schedules.parquet/part-0.parquet")
    with pytest.raises(SchemaError, match="shipment_schedules"):
        fact_tables_rebuild(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
