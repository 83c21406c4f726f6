"""Tests for sink contents, output locations and recovery from interrupted writes."""

from inspect import signature
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quayfacts.catalog import JOBS
from quayfacts.facts.events import latest_run_facts
from quayfacts.facts.sessions import resolve_sessions
from quayfacts.files import Location, TemporaryFolder
from quayfacts.plans import fact_tables, quality
from quayfacts.scratch import materialize, scratch_scope, get_checkpoint_dir
from quayfacts.sinks import MonthlyTable, pin_settings
from quayfacts.snapshot import Snapshot
from quayfacts.vocabulary import DEFAULT_AS_OF
from tests.support.exports import (
    make_arrow_table,
    at_minute,
    append_export_files,
    event,
    session,
    write_exports,
)
from tests.support.results import (
    assert_matches_reference,
    list_data_files,
    collect_tuples,
)

MINUTES_PER_MONTH = 31 * 24 * 60


def open_table(spark, table_dir: Path) -> MonthlyTable:
    return MonthlyTable(Location(spark, str(table_dir)), ["id"], "month", "created_at")


def rows(spark, months_by_id: dict):
    timestamps = [
        at_minute(MINUTES_PER_MONTH * month) for month in months_by_id.values()
    ]
    return spark.createDataFrame(
        pa.table({"id": pa.array(months_by_id, pa.int64()), "created_at": timestamps})
    )


def test_session_stats_refuse_to_overwrite_existing_output(spark, tmp_path):
    source = write_exports(tmp_path / "in", scraping_sessions=[session(1, 0)])
    output = tmp_path / "out"
    fact_tables.session_stats(spark, source, str(output))
    files_before = list_data_files(output)
    with pytest.raises(AnalysisException, match="already exists"):
        fact_tables.session_stats(spark, source, str(output))
    assert list_data_files(output) == files_before


def test_other_fact_tables_overwrite_existing_output(spark, tmp_path):
    output = str(tmp_path / "out")
    for id in (1, 2):
        source = write_exports(tmp_path / f"in{id}", scraping_sessions=[session(id, 0)])
        result_df = fact_tables.resolved_sessions(spark, source, output)
    stored_df = spark.read.parquet(output)
    assert collect_tuples(stored_df, "id") == [(2,)]
    assert stored_df.schema == result_df.schema


def test_every_session_is_either_clean_or_quarantined(spark, odd_exports, tmp_path):
    quality.session_quarantine(spark, odd_exports, str(tmp_path))
    clean_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    exported_df = spark.read.parquet(
        f"{odd_exports}/scraping_sessions.parquet"
    ).distinct()
    assert collect_tuples(
        clean_df.union(quarantined_df.drop("broken_rules"))
    ) == collect_tuples(exported_df)


@pytest.mark.parametrize("kind", ["transaction", "shipment"])
def test_every_schedule_is_written_unchanged_as_clean_or_quarantined(
    spark, odd_exports, tmp_path, kind
):
    quality.schedule_quarantine(spark, odd_exports, str(tmp_path))
    clean_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    written_df = clean_df.union(quarantined_df.drop("broken_rules")).where(
        f"schedule_kind = '{kind}'"
    )
    exported_df = spark.read.parquet(f"{odd_exports}/{kind}_schedules.parquet")
    assert collect_tuples(written_df, *exported_df.columns) == collect_tuples(
        exported_df
    )


def test_archive_preserves_all_rows_and_retained_sessions_reproduce_recent_facts(
    spark, data_dir, tmp_path
):
    source = data_dir / "sf0.001"
    JOBS["session_archive"](spark, str(source), str(tmp_path))
    archived_df, retained_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("archived", "retained")
    )
    snapshot = Snapshot(spark, str(source))
    assert not archived_df.isEmpty()
    assert collect_tuples(archived_df.union(retained_df)) == collect_tuples(
        snapshot.sessions
    )
    facts_df = latest_run_facts(
        snapshot.events, resolve_sessions(retained_df, snapshot.bridge), DEFAULT_AS_OF
    )
    assert_matches_reference(facts_df, str(source), "events_facts")


@pytest.mark.parametrize(
    "job, tables",
    [
        ("fact_tables_rebuild", "event*"),
        ("event_timeliness_backfill", "event_month=*"),
        ("event_timeliness_restatement", "table"),
        ("stream_event_timeliness", "table"),
        ("fact_tables_update", "editions/*/event*"),
    ],
)
def test_stored_event_tables_can_include_extra_event_columns(
    spark, tmp_path, job, tables
):
    source = write_exports(
        tmp_path / "in",
        scraping_sessions=[session(1, 0)],
        session_updates=[session(3, 7)],
    )
    append_export_files(tmp_path / "in", scraping_sessions=[session(2, 5)])
    tags = pa.array([[("gate", "north")]], pa.map_(pa.string(), pa.string()))
    extended_events = make_arrow_table(
        "container_events", [event(1, 10)]
    ).append_column("scope", pa.array(["yard"]))
    pq.write_table(
        extended_events.append_column("tags", tags),
        tmp_path / "in/container_events.parquet/part-0.parquet",
    )
    options = {"all_event_columns": True, "files_per_batch": 1}
    supported_options = {
        name: options[name] for name in options.keys() & signature(JOBS[job]).parameters
    }
    JOBS[job](spark, source, str(tmp_path / "out"), **supported_options)
    stored_rows = [
        row
        for table_dir in (tmp_path / "out").glob(tables)
        for row in spark.read.parquet(str(table_dir)).collect()
    ]
    assert stored_rows
    assert all(
        (row.scope, row.tags) == ("yard", {"gate": "north"}) and row.previous_session_id
        for row in stored_rows
    )
    assert not any("data" in row for row in stored_rows)


def test_merge_moves_rows_clears_emptied_partitions_and_preserves_other_files(
    spark, tmp_path
):
    table = open_table(spark, tmp_path)
    table.merge(rows(spark, {1: 0, None: 1, 3: 2}))
    june_files = list_data_files(tmp_path / "month=2024-06-01")
    table.merge(rows(spark, {None: 2, 4: 3}))
    expected = collect_tuples(rows(spark, {1: 0, None: 2, 3: 2, 4: 3}))
    assert collect_tuples(table.read()) == expected
    assert collect_tuples(spark.read.parquet(str(tmp_path)).drop("month")) == expected
    assert list_data_files(tmp_path / "month=2024-06-01") == june_files
    assert not list_data_files(tmp_path / "_staging")


def test_merge_interrupted_during_partition_swap_is_completed_on_open(
    spark, stops, tmp_path
):
    table = open_table(spark, tmp_path)
    table.merge(rows(spark, {1: 0, 2: 0}))
    with stops.before_writing(tmp_path):
        table.merge(rows(spark, {2: 1}))
    # Simulate the worst case: the old partition is deleted but its replacement is not yet in place.
    for file in list_data_files(tmp_path / "month=2024-06-01"):
        (tmp_path / "month=2024-06-01" / file).unlink()
    assert collect_tuples(open_table(spark, tmp_path).read()) == collect_tuples(
        rows(spark, {1: 0, 2: 1})
    )


def test_uncommitted_first_version_is_ignored(spark, stops, tmp_path):
    with stops.before_writing(tmp_path / "_journal/00000001.json"):
        open_table(spark, tmp_path).merge(rows(spark, {1: 0}))
    table = open_table(spark, tmp_path)
    assert not table.exists()
    table.merge(rows(spark, {2: 1}))
    assert collect_tuples(table.read(), "id") == [(2,)]


def test_output_dir_cannot_be_reused_with_different_settings(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    pin_settings(location, {"limit": 3})
    pin_settings(location, {"limit": 3})
    with pytest.raises(ValueError, match="new output folder"):
        pin_settings(location, {"limit": 4})


def test_intermediate_results_persist_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_stub(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_stub({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_stub({}))


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))
