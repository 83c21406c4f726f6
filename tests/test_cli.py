"""Tests for the command-line interface."""

from datetime import date, timedelta

import pytest

from quayfacts import cli
from quayfacts.catalog import JOBS
from tests.support.results import assert_matches_reference


def parse_command_line(line: str) -> dict:
    return vars(cli.build_parser().parse_args(line.split()))


def test_options_are_parsed_by_parameter_type():
    dir_args = "--source-dir in --output-dir out"
    assert parse_command_line(f"events_facts {dir_args} --as-of 2025-03-01")[
        "as_of"
    ] == date(2025, 3, 1)
    assert parse_command_line(
        f"fact_tables_rebuild {dir_args} --as-of 2025-03-01 --tables a b"
    )["tables"] == ["a", "b"]
    assert (
        parse_command_line(f"event_timeliness_backfill {dir_args} --rebuild")["rebuild"]
        is True
    )
    burst_options = parse_command_line(
        f"stream_scrape_bursts {dir_args} --max-gap 1.5h --files-per-batch 4"
    )
    assert (burst_options["max_gap"], burst_options["files_per_batch"]) == (
        timedelta(minutes=90),
        4,
    )
    assert burst_options["poll_every"] is None
    assert parse_command_line(f"bridge_audit {dir_args} --conf a=1 --conf b=x=y")[
        "conf"
    ] == [("a", "1"), ("b", "x=y")]


def test_job_that_writes_output_requires_output_dir():
    with pytest.raises(SystemExit):
        parse_command_line("session_stats --source-dir in")


def test_date_dependent_job_requires_as_of():
    with pytest.raises(SystemExit):
        parse_command_line("events_facts --source-dir in --output-dir out")


@pytest.mark.parametrize("name", ["bridge_audit", "resolved_sessions"])
def test_runs_job_and_saves_result(spark, odd_exports, tmp_path, name):
    output_dir = str(tmp_path / "out")
    cli.main([name, "--source-dir", odd_exports, "--output-dir", output_dir])
    assert_matches_reference(spark.read.parquet(output_dir), odd_exports, name)


def test_missing_table_exits_with_clear_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Table scraping_sessions is not in"):
        cli.main(["stuck_sessions", "--source-dir", str(tmp_path)])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source-dir" in capsys.readouterr().out
