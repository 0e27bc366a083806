"""Check that every job with a SQL specification matches the result of running that specification in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobweave.cli import jobs
from jobweave.sql_specs import list_specifications
from tests.support.compare import assert_same_rows, run_specification

JOBS = jobs()
JOBS_REQUIRING_EXTRA_ARGS = {
    "apply_title_rules",
    "audit_manifest_sheets",
    "import_listing_sheets",
    "load_platform_folders",
    "zone_source_mart",
}
JOBS_WITH_SPEC = sorted(set(JOBS) & set(list_specifications()))
JOBS_WITHOUT_SPEC = sorted(set(JOBS) - set(JOBS_WITH_SPEC) - JOBS_REQUIRING_EXTRA_ARGS)

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected tests' jobs. Jobs on small tables are mostly idle, so they run concurrently."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_matches_specification(results, request, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_specification(name, request.getfixturevalue(tables)),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SPEC)
def test_job_without_specification_completes_with_no_duplicate_rows(
    results, name, tables
):
    result = results[name, tables].result()
    assert (
        result.group_by(result.column_names).aggregate([]).num_rows == result.num_rows
    )
