"""Compare each job with its equivalent SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallystar.jobs import JOBS, get_equivalent_sql
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit all selected jobs to a thread pool up front, as a single job leaves cores idle."""

    def run_job(name: str, folder: str):
        return JOBS[name](spark.newSession(), folder).toArrow()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(request, results, name, data):
    result = results[name, data].result()
    assert_matches_sql(result, JOBS[name], request.getfixturevalue(data))
    assert result.num_rows or data == "empty", "an empty result proves nothing"


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_job_without_sql_returns_rows_unless_input_is_empty(results, name, data):
    assert bool(results[name, data].result().num_rows) == (data != "empty")
