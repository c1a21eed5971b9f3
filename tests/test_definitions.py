"""Check that queries with a SQL definition match it on sample, edge-case and empty data."""

import pytest

from marketpanel.queries.catalog import QUERIES
from marketpanel.queries.definitions import list_sql_queries
from tests.helpers import assert_matches_sql, run_checks_concurrently


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the SQL comparisons for one data directory concurrently to reduce test time."""
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(query):
        rows = assert_matches_sql(QUERIES[query](spark, data_dir), query, data_dir)
        assert rows or request.param == "empty_dir", "an empty result proves nothing"

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]
    return run_checks_concurrently(compare_with_sql, selected_queries)


@pytest.mark.parametrize("query", list_sql_queries())
def test_query_matches_sql_definition(comparisons, query):
    comparisons[query].result()
