"""Compare each standard query that has an exact SQL equivalent with that SQL on sample and edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from candleworks.queries import QUERIES
from tests.helpers import assert_matches_sql, get_query_plan, get_reference_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir) -> Iterator[dict[str, list[Future]]]:
    """Run the selected queries' comparisons concurrently, since a single query on such small tables leaves cores idle."""

    def check_query(name: str, input_dir: str) -> None:
        result_df = QUERIES[name](spark, input_dir)
        assert assert_matches_sql(result_df, input_dir, get_reference_sql(name)) > 0
        plan = get_query_plan(result_df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: [
            pool.submit(inheritable_thread_target(spark)(check_query), name, input_dir)
            for input_dir in (data_dir, odd_dir)
        ]
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql_without_cartesian_or_nested_loop_join(
    comparisons, name
):
    for future in comparisons[name]:
        future.result()
