"""Shipping time metrics and the daily backlog of unshipped orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tallylake.functions.money import as_double, safe_divide
from tallylake.model import CANCELLED
from tallylake.operators.joins import join_dimension
from tallylake.operators.ordered import SlicedScan
from tallylake.reports.totals import compute_order_values


def service_levels(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute shipping times and on-time rates by customer country and order year.

    The percentiles are exact. They are computed from a histogram of days to ship, so the largest
    country has no more rows to sort than there are distinct shipping times.
    """
    group_cols = ["country", "order_year"]
    shipping_times = orders.select(
        "customernumber",
        year("orderdate").alias("order_year"),
        datediff("shippeddate", "orderdate").alias("days"),
        (col("shippeddate") > col("requireddate")).alias("is_late"),
        "ordernumber",
    )
    histogram = (
        join_dimension(
            shipping_times,
            customers.select("customernumber", "country"),
            "customernumber",
        )
        .groupBy(*group_cols, "days")
        .agg(
            count("*").alias("orders"),
            count("days").alias("shipped"),
            count_if("is_late").alias("late"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "within": F.sum("shipped").over(group_window.orderBy("days")),
            "all": F.sum("shipped").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("within") * 100 >= col("all") * percent, col("days")))

    shipped_count = F.sum("shipped")
    late_count = F.sum("late")
    return cumulative.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        shipped_count.alias("shipped_orders"),
        late_count.alias("late_orders"),
        safe_divide(shipped_count - late_count, shipped_count).alias("on_time_rate"),
        safe_divide(F.sum(col("days") * col("shipped")), shipped_count).alias(
            "avg_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def daily_backlog(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog of unshipped orders from the first order date to the last.

    To avoid exploding each order into one row per open day, an order emits a positive delta when
    it enters the backlog and a negative one when it ships. The backlog is their running total.
    """
    order_date = col("orderdate")
    shipped_date = col("shippeddate")
    overdue_from = greatest(order_date, date_add("requireddate", 1))

    def build_deltas(
        start_date: Column, open_delta: int, overdue_delta: int
    ) -> list[Column]:
        """Add on ``start_date`` and subtract on shipment, unless shipped by ``start_date``."""
        is_unshipped = shipped_date.isNull() | (shipped_date > start_date)
        return [
            struct(
                when(is_unshipped, day).alias("backlog_date"),
                lit(sign * open_delta).alias("open_orders"),
                lit(sign * overdue_delta).alias("overdue_orders"),
                (col("order_value") * (sign * open_delta)).alias("open_value"),
            )
            for day, sign in ((start_date, 1), (shipped_date, -1))
        ]

    deltas = (
        orders.filter(col("status") != CANCELLED)
        .join(compute_order_values(order_lines), "ordernumber", "left")
        .select(
            inline(
                array(
                    *build_deltas(order_date, 1, 0), *build_deltas(overdue_from, 0, 1)
                )
            )
        )
        .filter(col("backlog_date") <= orders.agg(F.max(order_date)).scalar())
    )
    days = sequence(unix_date(F.min(order_date)), unix_date(F.max(order_date)))
    date_spine = (
        orders.agg(days.alias("days"))
        .select(explode("days").alias("day"))
        .select(date_from_unix_date("day").alias("backlog_date"))
    )

    measures = ["open_orders", "overdue_orders", "open_value"]
    daily_deltas = deltas.unionByName(date_spine, allowMissingColumns=True).groupBy(
        "backlog_date"
    )
    daily_deltas = daily_deltas.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in measures)
    )
    measure_cols = {name: col(name) for name in measures}
    backlog = SlicedScan().running_totals(
        daily_deltas, ["backlog_date"], **measure_cols
    )
    return backlog.withColumn("open_value", as_double("open_value"))
