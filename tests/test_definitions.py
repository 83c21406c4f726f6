"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from quayfacts.catalog import JOBS
from quayfacts.definitions import load_sql_files
from tests.support.exports import write_exports
from tests.support.results import assert_matches_reference, get_reference_rows

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in load_sql_files()]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_on_edge_cases_with_sliced_keys(
    sliced_spark, odd_exports, name
):
    assert get_reference_rows(
        odd_exports, name
    ), "the odd rows should give this job something to find"
    assert_matches_reference(JOBS[name](sliced_spark, odd_exports), odd_exports, name)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_on_sample_exports(spark, data_dir, name):
    source_dir = str(data_dir / "sf0.001")
    assert_matches_reference(JOBS[name](spark, source_dir), source_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_exports(spark, tmp_path, name):
    source_dir = write_exports(tmp_path)
    result_df = JOBS[name](spark, source_dir)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference(result_df, source_dir, name)
    else:
        assert result_df.isEmpty()
