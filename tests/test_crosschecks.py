"""Tests that each job with a cross-check SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from barcast.cli import JOB_MODULES, discover_jobs
from barcast.crosscheck import build_crosscheck_sql
from tests.comparing import assert_same_rows

JOBS_WITH_CROSSCHECK_SQL = {
    name: job for name, job in discover_jobs().items() if build_crosscheck_sql(job)
}


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    """Run the selected jobs concurrently, since each leaves most cores idle on small inputs."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]

    def run_job(name: str) -> pa.Table:
        return JOBS_WITH_CROSSCHECK_SQL[name](spark, odd_dir).toArrow()

    with ThreadPoolExecutor(4) as executor:
        yield {name: executor.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_CROSSCHECK_SQL)
def test_job_matches_its_sql(results, odd_duck, name):
    expected = pa.table(
        odd_duck.sql(build_crosscheck_sql(JOBS_WITH_CROSSCHECK_SQL[name]))
    )
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)


def test_every_sql_file_has_a_job():
    package_dirs = {Path(module.__file__).parent for module in JOB_MODULES}
    assert {
        path.stem for pkg_dir in package_dirs for path in pkg_dir.glob("sql/*.sql")
    } == set(JOBS_WITH_CROSSCHECK_SQL)
