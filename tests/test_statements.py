"""Parity tests for jobs that have a reference DuckDB SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dosekin.cli import JOBS
from dosekin.plans.statements import build_statement, list_statement_names
from tests.expected import assert_matches_sql

SQL_JOBS = [name for name in list_statement_names() if name in JOBS]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since jobs this small are latency-bound."""

    def assert_job_matches_sql(job_name: str, folder: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, folder), build_statement(job_name), folder
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                assert_job_matches_sql,
                case["name"],
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
