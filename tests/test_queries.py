"""Compare every query expressible in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeweir.plans import get_named_queries
from lakeweir.plans.sql import load_expected_result_sql
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    expected_result,
    session_settings,
)

# Run typical data with the default config, and edge-case data through the code paths used for large inputs.
SPARK_CONF_BY_FIXTURE = {"data_dir": {}, "awkward_dir": CLUSTER_LIKE_CONF}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_FIXTURE)
def results(spark, request):
    """Return the input directory and a future per selected query. Small jobs mostly wait, so run four concurrently."""
    input_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = [
        case["name"] for case in cases if case["results"] == request.param
    ]

    def run_query(name):
        return get_named_queries()[name](spark, input_dir).toArrow()

    with session_settings(
        spark, SPARK_CONF_BY_FIXTURE[request.param]
    ), ThreadPoolExecutor(4) as pool:
        return input_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }


@pytest.mark.parametrize("name", load_expected_result_sql())
def test_query(results, name):
    input_dir, futures = results
    actual = futures[name].result()
    expected = expected_result(input_dir, name)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
