"""Test that each deterministic query matches its reference SQL and has a scalable plan."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from clickmill.cli import discover_queries
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql
from tests.conftest import SETTINGS_BY_DATASET

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    sql_module = importlib.import_module(
        QUERIES[name].__module__.replace(".queries", ".sql")
    )
    return getattr(sql_module, name.upper(), None)


def assert_scalable_plan(rows: DataFrame) -> None:
    plan = get_physical_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def checked_writer(rows: DataFrame) -> DataFrameWriter:
    """Check the plan in a patched ``DataFrame.write``, as jobs that write return only a scan."""
    assert_scalable_plan(rows)
    return DataFrameWriter(rows)


def compare(spark: SparkSession, tables: str, name: str) -> None:
    result_df = QUERIES[name](spark, tables)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, tables, get_reference_sql(name))


@pytest.fixture(scope="module", params=list(SETTINGS_BY_DATASET))
def comparisons(request: pytest.FixtureRequest, spark) -> Iterator[dict[str, Future]]:
    """Run the selected queries on one dataset concurrently, as each alone leaves cores idle."""
    tables = request.getfixturevalue(f"{request.param}_tables")
    session = spark.newSession()
    for key, value in SETTINGS_BY_DATASET[request.param].items():
        session.conf.set(key, value)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(session.range(0)), "write", property(checked_writer))
        yield {
            name: pool.submit(compare, session, tables, name) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
