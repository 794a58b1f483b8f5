"""Test every catalog query against its SQL definition and on an empty dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.catalog import all_queries, sql_definition
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected tests' queries concurrently, as a single query leaves most cores idle."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_query_matches_its_sql_definition(results, datasets, name, dataset):
    expected = run_sql(sql_definition(QUERIES[name]), datasets[dataset])
    assert_same_rows(results[name, dataset].result(), expected)
    assert expected.num_rows > 0 or dataset == "sample"


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_returns_no_rows_for_empty_input(results, name, dataset):
    result = results[name, dataset].result()
    assert result.num_rows == 0
    assert result.num_columns > 0
