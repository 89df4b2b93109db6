"""Compare each query that has a SQL equivalent against the SQL result, cell by cell."""

import pytest

from keepsight.queries.catalog import all_queries
from keepsight.queries.definitions import has_sql
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    run_sql,
    running_queries,
)

QUERIES_WITH_SQL = [name for name in all_queries() if has_sql(name)]


def get_selected_query_names(request, test_func):
    """Return the query names selected for the given test in the current pytest session."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_folder):
    with running_queries(
        spark, sample_folder, get_selected_query_names(request, test_on_sample_data)
    ) as results:
        yield results


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_folder):
    session = spark.newSession()
    for key, value in LARGE_DATA_SPARK_CONF.items():
        session.conf.set(key, value)
    query_names = get_selected_query_names(
        request, test_on_awkward_data_without_broadcasts
    )
    with running_queries(session, awkward_folder, query_names) as results:
        yield results


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_sample_data(sample_results, sample_folder, name):
    assert_same_rows(sample_results[name].result(), run_sql(name, sample_folder))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_awkward_data_without_broadcasts(awkward_results, awkward_folder, name):
    expected = run_sql(name, awkward_folder)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)
