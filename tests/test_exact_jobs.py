"""Test jobs with exact results against reference SQL or a reference file reader."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from furrow.cli import all_jobs
from furrow.jobs import sql
from tests.plain_files import compute_expected_results
from tests.support import assert_same_rows, run_reference_sql

JOBS = all_jobs()
SQL_NAMES_BY_JOB = {
    name: name
    for name in JOBS
    if resources.files(sql).joinpath(f"{name}.sql").is_file()
}
SQL_NAMES_BY_JOB["stream_area_yield_join"] = "ingest_acreage_yield"
FILE_JOBS = [
    "detect_file_dialects",
    "scan_export_columns",
    "validate_export_files",
    "check_raw_folders",
    "scan_preferred_release",
    "scan_survey_files",
    "scan_pesticide_files",
    "scan_erosion_files",
    "stream_file_intake",
]
# With three nearly collinear points, p grows like the square root of the rounding error in r.
P_VALUE_TOLERANCE = {"correlation_by_area": 1e-7}


@pytest.fixture(scope="module", params=["awkward_data", "small_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Running jobs concurrently is faster on small tables."""
    selected_jobs = {
        item.callspec.params["job"]: None
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(lambda name: JOBS[name](spark, data_dir).toArrow(), job)
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_NAMES_BY_JOB)
def test_job_matches_reference_sql(results, data_dir, job):
    expected = run_reference_sql(data_dir, SQL_NAMES_BY_JOB[job])
    actual = results[job].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected, P_VALUE_TOLERANCE.get(job, 1e-9))


@pytest.mark.parametrize("job", FILE_JOBS)
def test_file_job_matches_reference_reader(results, data_dir, job):
    assert_same_rows(results[job].result(), compute_expected_results(data_dir)[job])
