"""Check that every job returns the same result as its reference SQL statement."""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from adstrata import analytics, jobs, learning, plain_sql
from tests.support import assert_same_order, assert_same_rows, run_sql

STATEMENTS = plain_sql.load_statements()
JOBS: dict[str, Callable] = {
    name: job
    for package in (analytics, jobs, learning)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    for name, job in vars(import_module(module.name)).items()
    if name in STATEMENTS
}


def parse_sort_columns(statement: str) -> list[str]:
    match = re.search(
        r"^ORDER BY (.*)\s+\)\nSELECT \* FROM result", statement, re.MULTILINE
    )
    return [term.split()[0] for term in match[1].split(",")] if match else []


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request: pytest.FixtureRequest, data: Path, odd_source: str) -> str:
    return odd_source if request.param == "odd" else str(data / "sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, tables) -> Iterator[dict[str, Future]]:
    """Run the jobs for all selected tests concurrently, since a single job leaves most cores idle."""
    job_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        n: pool.submit(lambda job: job(spark, tables).toArrow(), JOBS[n])
        for n in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(tables, results, name):
    actual = results[name].result()
    expected = run_sql(STATEMENTS[name], tables)
    assert_same_rows(actual, expected)
    assert_same_order(actual, expected, parse_sort_columns(STATEMENTS[name]))
    assert expected.num_rows, "the tables give this job nothing to do"
