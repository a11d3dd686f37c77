"""Predict each customer's next-year value as payment rate * retention * average payment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from tallylake.functions.money import as_double, to_money
from tallylake.models.linear import fit_poisson_regression
from tallylake.workspace import materialize_and_measure

# Short histories are noisy, so smooth each with a prior of inactive days and average payments.
_PRIOR_DAYS = 180
_PRIOR_PAYMENTS = 3


def predict_customer_value(payments: DataFrame, start: date) -> DataFrame:
    """Return the past value and the predicted and actual next-year value of each customer with a
    payment before ``start``.

    Retention is fitted on a snapshot from one year earlier by regressing subsequent payments on
    recency, both in days and relative to the customer's usual payment interval. Sample weights are
    logarithmic in the payment rate so that the largest customer does not dominate the fit.
    """
    histories, metrics = materialize_and_measure(
        _build_customer_histories(payments, start),
        typical=avg(when(col("years_back") == 0, col("past_value") / col("payments"))),
        examples=count_if(col("years_back") == 1),
    )
    payment_count = col("payments")
    tenure = col("tenure")
    recency = col("silence")
    payment_rate = payment_count * 365 / (tenure + _PRIOR_DAYS)
    missed_intervals = recency * payment_count / (tenure - recency + _PRIOR_DAYS)

    retention = lit(1.0)
    if metrics["examples"]:
        retention = fit_poisson_regression(
            histories.filter("years_back = 1"),
            [log1p(missed_intervals) ** 2, recency / 365],
            label=col("next_payments") / payment_rate,
            weight=log1p(payment_rate),
        )
    prior_value = _PRIOR_PAYMENTS * (metrics["typical"] or 0.0)
    avg_payment = greatest(
        (col("past_value") + prior_value) / (payment_count + _PRIOR_PAYMENTS), lit(0.0)
    )
    predicted_value = payment_rate * retention * avg_payment
    return histories.filter("years_back = 0").select(
        "customernumber",
        "past_value",
        predicted_value.alias("predicted_value"),
        "actual_value",
    )


def _build_customer_histories(payments: DataFrame, start: date) -> DataFrame:
    """Build customer features and next-year outcomes as of ``start`` and one year earlier."""
    as_of_date = add_months(lit(start), -12 * col("years_back"))
    payment_date = col("paymentdate")
    is_past = payment_date < as_of_date
    is_next_year = ~is_past & (payment_date < add_months(as_of_date, 12))
    days_since_payment = when(is_past, datediff(as_of_date, payment_date))
    return (
        payments.withColumn("years_back", explode(lit([0, 1])))
        .groupBy("customernumber", "years_back")
        .agg(
            count_if(is_past).alias("payments"),
            F.max(days_since_payment).alias("tenure"),
            F.min(days_since_payment).alias("silence"),
            as_double(F.sum(when(is_past, to_money("amount")))).alias("past_value"),
            count_if(is_next_year).alias("next_payments"),
            as_double(F.sum(when(is_next_year, to_money("amount")))).alias(
                "actual_value"
            ),
        )
        .filter("payments > 0")
    )
