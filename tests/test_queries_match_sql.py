"""Compare each built-in query with its DuckDB reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql
from tillscope.queries.index import QUERIES, get_reference_sql

CASES = [
    (name, shop)
    for shop in ("odd_dir", "sample_dir", "empty_dir")
    for name in QUERIES
    if get_reference_sql(name) or shop == "empty_dir"
]

_UNSCALABLE_STEPS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "MapInArrow",
)


def _assert_scalable(df) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in _UNSCALABLE_STEPS if operator in plan]


def _check_query(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark.newSession(), data_dir)
    _assert_scalable(result_df)
    if get_reference_sql(name):
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def guarded_writes():
    """Apply the same scalability check to intermediate Parquet writes as to the final query plan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        _assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, guarded_writes) -> dict[tuple[str, str], Future]:
    """Run the selected cases concurrently, since Spark overhead dominates query time on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["shop"]: request.getfixturevalue(case["shop"]) for case in selected_cases
    }
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["shop"]): pool.submit(
            _check_query, spark, case["name"], data_dirs[case["shop"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_query(checks, name, shop):
    checks[name, shop].result()
