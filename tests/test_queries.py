"""Test each catalog query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postpulse.plans.catalog import discover_queries
from postpulse.plans.expected import load_expected_sql, get_sql_path
from tests.odd_forum import write_edge_case_forum
from tests.support import assert_matches_sql, get_sample_data_dir, write_tables

QUERIES = discover_queries()

# Planning and scheduling dominate the runtime on data this small, so run queries concurrently.
_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "odd": write_edge_case_forum(tmp_path_factory.mktemp("odd"), parts=3),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run each selected test case in its own session and yield (DataFrame, rows) futures by name."""

    def run_query(name: str, data: str):
        result_df = QUERIES[name](spark.newSession(), folders[data])
        return result_df, result_df.collect()

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(_CONCURRENT_QUERIES)
    yield {case.name: pool.submit(run_query, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_runs_and_matches_reference_sql(request, results, folders, name, data):
    result_df, rows = results[request.node.name].result()
    assert rows or data == "empty", "the data does not exercise this query"
    if get_sql_path(QUERIES[name]).exists():
        assert_matches_sql(
            result_df, load_expected_sql(QUERIES[name]), folders[data], rows
        )
