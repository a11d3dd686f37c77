"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallylake.analytics import queries, sketches
from tests.support import connect_duckdb, supplied


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return supplied("sf0.1") if request.param == "supplied" else awkward_dir


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT productline, period, count(*), count(DISTINCT customernumber)
           FROM (SELECT *, unnest([strftime(orderdate, '%Y-%m'), strftime(orderdate, '%Y'), 'all'])
                           AS period
                 FROM src_orderdetails
                 JOIN src_orders USING (ordernumber) JOIN src_products USING (productcode))
           GROUP BY ALL"""
    )
    estimates = queries.approx_distinct_buyers(spark, data_dir).collect()

    for estimate, expected in zip(
        sorted(estimates), sorted(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate.approx_buyers == pytest.approx(expected[3], rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT country, list((value * 100)::HUGEINT ORDER BY value)
           FROM (SELECT ordernumber, sum(quantityordered::DECIMAL(20) * priceeach) AS value
                 FROM src_orderdetails GROUP BY ALL)
           JOIN src_orders USING (ordernumber) JOIN src_customers USING (customernumber)
           GROUP BY ALL"""
    )
    by_country = {
        country: [c / 100 for c in cents] for country, cents in exact.fetchall()
    }
    estimates = queries.approx_order_value_percentiles(spark, data_dir).collect()

    expected_keys = [
        (country, pct) for country in by_country for pct in (25, 50, 75, 90, 99)
    ]
    assert sorted(row[:2] for row in estimates) == sorted(expected_keys)
    for country, percent, count, value in estimates:
        values = by_country[country]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def assert_best_sellers(estimates, counts: dict[str, int]) -> None:
    num_lines = sum(counts.values())
    reported = {row.productcode for row in estimates}
    assert (
        {code for code, count in counts.items() if count >= 0.01 * num_lines}
        <= reported
        != set()
    )
    for code, estimate, total_lines in estimates:
        assert counts[code] >= 0.005 * num_lines and total_lines == num_lines
        assert abs(estimate - counts[code]) <= 0.001 * num_lines


def test_best_sellers(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT productcode, count(*) FROM src_orderdetails GROUP BY ALL"
    )
    estimates = queries.approx_best_sellers(spark, data_dir).collect()
    assert_best_sellers(estimates, dict(exact.fetchall()))


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 210 = 1 THEN 'out' ELSE string(id) END"
    order_lines = spark.range(300_000).selectExpr(f"{code_expr} AS productcode")
    counts = order_lines.groupBy("productcode").count().toArrow().to_pydict()
    assert_best_sellers(
        sketches.best_sellers(order_lines).collect(), dict(zip(*counts.values()))
    )
