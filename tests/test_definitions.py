"""Test registered queries against their SQL definitions on sample, edge-case and empty tables."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tallylake.definitions import definition
from tallylake.registry import all_queries
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_table,
    connect_duckdb,
    physical_plan,
    settings,
    supplied,
)

QUERIES = all_queries()
APPROXIMATE_QUERIES = {
    "approx_best_sellers",
    "approx_distinct_buyers",
    "approx_order_value_percentiles",
    "customer_segments",
    "forecast_monthly_revenue",
    "predict_customer_value",
    "predict_late_shipment",
    "recommend_products",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
QUERY_PROPERTY = "tests.query"


@contextmanager
def written_plans(spark):
    """Capture the physical plan of each DataFrame written in this context, keyed by query name.

    The name comes from a Spark local property, which child threads inherit.
    """
    plans = defaultdict(list)
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_write(df):
        query_name = spark.sparkContext.getLocalProperty(QUERY_PROPERTY)
        plans[query_name].append(physical_plan(df, "simple"))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(capture_write))
        yield plans


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def runs(request, spark, awkward_dir, empty_dir):
    """Yield the dataset path and futures for the selected queries, run concurrently for speed."""
    data_dir, overrides = {
        "supplied": (supplied("sf0.01"), {"spark.sql.ansi.enabled": "false"}),
        "awkward": (
            awkward_dir,
            LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "America/Denver"},
        ),
        "empty": (empty_dir, {}),
    }[request.param]
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames and item.callspec.params["runs"] == request.param
    ]

    def run_query(name: str):
        spark.sparkContext.setLocalProperty(QUERY_PROPERTY, name)
        result_df = QUERIES[name](spark, data_dir)
        return (
            "".join([*write_plans[name], physical_plan(result_df)]),
            result_df.toArrow(),
        )

    with settings(spark, overrides), written_plans(spark) as write_plans:
        pool = ThreadPoolExecutor(6)
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(runs, name):
    data_dir, futures = runs
    plan, result = futures[name].result()

    assert "Physical Plan" in plan
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name == "full_refresh":
        assert "FileScan csv" in plan and "Join" in plan
    if name not in APPROXIMATE_QUERIES:
        assert_same_table(
            result,
            connect_duckdb(data_dir).sql(definition(QUERIES[name])).to_arrow_table(),
        )


def test_only_approximate_queries_lack_sql_definition():
    assert {
        name for name, query in QUERIES.items() if definition(query) is None
    } == APPROXIMATE_QUERIES
