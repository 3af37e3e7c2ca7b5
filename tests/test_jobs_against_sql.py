"""Compare every job that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module
from importlib.util import find_spec

import pytest

from flintwork.cli import JOB_MODULES, JOBS, discover_jobs
from flintwork.plans import conversion, social_graph
from tests.support import assert_matches_sql, get_physical_plan

MAX_CONCURRENT_JOBS = 6

SQL_BY_JOB = {
    name: statement
    for module in JOB_MODULES
    if find_spec(f"{module.__name__}_sql")
    for name in discover_jobs(module)
    if (
        statement := getattr(
            import_module(f"{module.__name__}_sql"), name.upper(), None
        )
    )
}

JOBS_WITH_SALTING = {
    *discover_jobs(social_graph),
    *discover_jobs(conversion),
    "people_city_join",
    "csv_adults_by_city",
    "user_reduce_global",
    "libsvm_scale",
    "stream_selection_prompts",
}


def assert_job_matches_sql(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, SQL_BY_JOB[name], data_dir)
    plan = get_physical_plan(result)
    assert not [
        slow_operator
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if slow_operator in plan
    ]


@cache
def outcomes(spark, data_dir, test_name, job_names):
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, spark, data_dir, name)
            for name in job_names
        }


@pytest.fixture
def compare(spark, request):
    """Run all of a test's selected jobs concurrently on its first case, since small jobs leave most cores idle."""
    test_name = request.node.originalname
    cases = [
        item for item in request.session.items if item.function is request.function
    ]
    job_names = tuple(dict.fromkeys(case.callspec.params["name"] for case in cases))
    return lambda data_dir, name: outcomes(spark, data_dir, test_name, job_names)[
        name
    ].result()


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql(compare, data_dir, name):
    compare(data_dir, name)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_empty_tables(compare, empty_dir, name):
    compare(empty_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in SQL_BY_JOB if name in JOBS_WITH_SALTING]
)
def test_job_matches_sql_with_heavy_keys_salted(
    compare, awkward_dir, as_if_large, name
):
    compare(awkward_dir, name)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
def test_jobs_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "libsvm_logistic_confusion": 4,
        "libsvm_logistic_coefficients": 1,
    }
    assert JOBS[name](spark, empty_dir).count() == expected_row_counts.get(name, 0)
