"""Validate every job that has an exact result against its SQL specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from profitloom.registry import JOBS
from profitloom.session import session_settings
from profitloom.specs import get_query_sql, statements
from tests.support.comparison import assert_matches_sql
from tests.support.plans import LARGE_DATA_CONF

JOBS_WITH_SPEC = [name for name in JOBS if name in statements()]
JOBS_WITHOUT_SPEC = [name for name in JOBS if name not in statements()]

# Spark config overrides for each input directory fixture.
SPARK_CONF_BY_INPUT = {"sample_dir": {}, "odd_dir": LARGE_DATA_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_INPUT)
def comparisons(request, spark):
    """Compare each selected job with its SQL spec and return futures keyed by job name.

    The jobs run concurrently because single-threaded query planning dominates their runtime.
    """
    data_dir = request.getfixturevalue(request.param)

    def assert_matches_spec(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_query_sql(name), data_dir, name
        )

    tests = (test for test in request.session.items if test.module is request.module)
    cases = (
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    )
    selected_jobs = [
        case["name"] for case in cases if case[request.fixturename] == request.param
    ]
    with session_settings(
        spark, SPARK_CONF_BY_INPUT[request.param]
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(assert_matches_spec, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_matches_sql_spec(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SPEC)
def test_job_without_spec_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
