"""Test each catalog query on empty tables and against its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_results_equal, run_sql
from tillcast.catalog import QUERIES, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Queries run concurrently because planning dominates on small inputs."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["data"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0 or data == "empty_dir"
    assert_results_equal(results[name, data_dir].result(), expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimates_are_empty_for_empty_input(results, request, name, data):
    assert results[name, request.getfixturevalue(data)].result().num_rows == 0
