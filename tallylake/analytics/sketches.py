"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    substring_index,
)

from tallylake.functions.dates import month_label, month_number
from tallylake.operators.joins import join_dimension
from tallylake.reports.totals import compute_order_values

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000
# The count error is at most 3.5 / _TRACKED_PRODUCTS of the total line count.
_TRACKED_PRODUCTS = 10_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def buyer_sketches(
    order_lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of buyers per product line and month."""
    lines = order_lines.select("ordernumber", "productcode")
    enriched_lines = join_dimension(
        lines, products.select("productcode", "productline"), "productcode"
    )
    month = month_number("orderdate").alias("month")
    buyers = orders.select("ordernumber", "customernumber", month)
    return (
        join_dimension(enriched_lines, buyers, "ordernumber", skewed_like=lines)
        .groupBy("productline", "month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customernumber", _HLL_LOG_REGISTERS).alias("buyers"),
        )
        .select(
            "productline",
            month_label("month").alias("order_month"),
            "line_count",
            "buyers",
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per product line by month, year and ``all``."""
    periods = array("order_month", substring_index("order_month", "-", 1), lit("all"))
    return (
        sketches.withColumn("order_period", explode(periods))
        .groupBy("productline", "order_period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def order_value_percentiles(
    order_lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order value percentiles per country. Each result is an actual order's value."""
    order_keys = orders.select("ordernumber", "customernumber")
    order_countries = join_dimension(
        order_keys, customers.select("customernumber", "country"), "customernumber"
    )
    fractions = [percent / 100 for percent in percents]
    percentiles = percentile_approx(
        col("order_value").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    return (
        order_countries.join(compute_order_values(order_lines), "ordernumber")
        .groupBy("country")
        .agg(count("*").alias("order_count"), percentiles.alias("values"))
        .select("*", explode(map_from_arrays(lit(list(percents)), "values")))
        .selectExpr("country", "key AS pct", "order_count", "value AS approx_value")
    )


def best_sellers(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products with at least ``min_share`` of all order lines and estimate their line counts.

    The threshold is lowered by 25%, far more than the sketch's error, to avoid false negatives.
    """
    threshold = 0.75 * min_share
    partial_sketches = order_lines.groupBy(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).agg(
        count("*").alias("lines"),
        expr(f"approx_top_k_accumulate(productcode, {_TRACKED_PRODUCTS})").alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("lines").alias("total_lines"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_PRODUCTS})").alias("sketch"),
    )
    # At most 1 / threshold products can reach that share; double it to allow for overestimates.
    top_k = expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})")
    candidates = merged_sketch.select(
        inline(top_k).alias("productcode", "approx_lines"), "total_lines"
    )
    return candidates.filter(col("approx_lines") >= threshold * col("total_lines"))
