"""Predict, at order time, the probability that an order ships after its required date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lit,
    log1p,
    try_divide,
    zeroifnull,
)

from tallylake.functions.text import normalize_match_key
from tallylake.models.linear import fit_logistic_regression
from tallylake.operators.joins import join_dimension
from tallylake.workspace import materialize, materialize_and_measure

# Smooth each country and month effect with a prior of this many orders of average lead time.
_PRIOR_ORDERS = 10


def predict_late_shipment(
    orders: DataFrame, order_lines: DataFrame, customers: DataFrame, start: date
) -> DataFrame:
    """Score orders placed on or after ``start``, training on those placed and shipped before it.

    The logistic regression uses the days allowed, the line count, and historical lead times for the
    same country and calendar month. Orders with identical features are pre-aggregated, so the fit
    iterates over far fewer rows than there are orders.
    """
    order_features = materialize(_build_order_features(orders, order_lines, customers))
    training_df = order_features.filter(
        (col("orderdate") < start) & (col("shippeddate") < start)
    )

    lead_time = datediff("shippeddate", "orderdate")
    log_lead_time = log1p(greatest(lead_time, lit(0)))
    aggregated_df, metrics = materialize_and_measure(
        training_df.groupBy("country", "month", "days_allowed", "lines").agg(
            count("*").alias("orders"),
            count_if("shipped_late").alias("late"),
            F.sum(log_lead_time).alias("slowness"),
        ),
        slowness=try_divide(F.sum("slowness"), F.sum("orders")),
    )
    residual_sum = F.sum(col("slowness") - col("orders") * (metrics["slowness"] or 0.0))
    effect = residual_sum / (F.sum("orders") + _PRIOR_ORDERS)
    country_effects = aggregated_df.groupBy("country").agg(
        effect.alias("country_effect")
    )
    month_effects = dict(aggregated_df.groupBy("month").agg(effect).collect())

    features = [
        log1p(greatest("days_allowed", lit(0))),
        log1p("lines"),
        zeroifnull("country_effect"),
        get(lit([month_effects.get(month, 0.0) for month in range(13)]), "month"),
    ]
    probability = fit_logistic_regression(
        join_dimension(aggregated_df, country_effects, "country"),
        features,
        label=col("late") / col("orders"),
        weight=col("orders"),
    )
    scoring_df = order_features.filter(col("orderdate") >= start)
    return join_dimension(scoring_df, country_effects, "country", "left").select(
        "ordernumber", probability.alias("late_probability"), "shipped_late"
    )


def _build_order_features(
    orders: DataFrame, order_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    line_counts = order_lines.groupBy("ordernumber").count()
    countries = customers.select(
        "customernumber", normalize_match_key("country").alias("country")
    )
    order_dates = orders.select(
        "ordernumber", "customernumber", "orderdate", "requireddate", "shippeddate"
    )
    return (
        join_dimension(order_dates, countries, "customernumber", "left")
        .join(line_counts, "ordernumber", "left")
        .select(
            "ordernumber",
            "orderdate",
            "shippeddate",
            coalesce("country", lit("")).alias("country"),
            F.month("orderdate").alias("month"),
            datediff("requireddate", "orderdate").alias("days_allowed"),
            zeroifnull("count").alias("lines"),
            (col("shippeddate") > col("requireddate")).alias("shipped_late"),
        )
    )
