"""Every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from tests.support import assert_matches_reference_sql
from tripweave.plans import catalog

# These jobs read CSV or JSON files instead of a directory of tables, and are tested separately.
FILE_BASED_JOBS = ("extract_timetables", "read_damaged_feed", "load_timetable_files")
JOB_NAMES = [name for name in catalog.discover_jobs() if name not in FILE_BASED_JOBS]


def parametrize_jobs(job_names):
    return pytest.mark.parametrize(
        "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in job_names]
    )


@parametrize_jobs(filter(catalog.has_statement, JOB_NAMES))
def test_job_matches_reference_sql(result, folder, name):
    assert result.num_rows > 0
    assert_matches_reference_sql(result, folder, name)


@parametrize_jobs(JOB_NAMES)
@pytest.mark.parametrize("setup_name", ["empty"])
def test_empty_input_returns_no_rows(result, name):
    assert result.num_rows == 0
