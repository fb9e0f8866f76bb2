"""Check that every query with reference SQL matches the result computed by DuckDB.

Each query runs on the sample tables with the default settings, and on the edge-case tables with
skewed keys split into very small slices.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from domicile import catalog
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if catalog.load_query_sql(query)
}


@pytest.fixture(scope="module")
def setups(spark, skewed_spark, sample_dir, awkward_dir):
    return {"sample": (spark, sample_dir), "awkward": (skewed_spark, awkward_dir)}


@pytest.fixture(scope="module")
def results(request, setups):
    """Start the selected queries concurrently ahead of their tests, as each leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](*setups[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, tables, setups, results):
    result = results[name, tables].result()
    assert result.num_rows > 0
    assert_matches_sql(result, QUERIES[name], setups[tables][1])
