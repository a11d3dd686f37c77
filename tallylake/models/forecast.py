"""Forecast a year of monthly revenue per country as level * trend * seasonality.

Most countries have too few payments to estimate their own trend or seasonality, so both are fitted
on pooled data and only the level is estimated per country. All historical months are used, with
exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, greatest, lit, posexplode, when

from tallylake.analytics.revenue import revenue_by_country_and_month
from tallylake.functions.dates import month_label
from tallylake.functions.money import as_double
from tallylake.workspace import materialize

# Annual weight decay for the pooled trend and seasonality, and for each country's level.
_SEASONAL_DECAY = 0.7
_LEVEL_DECAY = 0.3
# The trend is damped over roughly this many years, both backwards and forwards.
_TREND_YEARS = 4
# L2 penalty that shrinks trend and seasonality towards zero, in equivalent months of data.
_SHRINKAGE = 0.1
# Payments lag orders, so revenue ramps up at the start of the history. Candidate lags, in months.
_OPENING_DELAYS = (1e-9, 0.5, 1, 1.5, 2, 3, 4, 6)
_MAX_STEPS = 500


def forecast_monthly_revenue(
    payments: DataFrame, customers: DataFrame, start: date
) -> DataFrame:
    """Forecast twelve months beginning with the month of ``start``, training on earlier months.

    Each row also includes actual revenue and a baseline, the previous year's monthly average.
    """
    start_month = start.year * 12 + start.month - 1
    monthly_revenue = materialize(revenue_by_country_and_month(payments, customers))
    month_offset = col("month") - start_month

    monthly_totals = (
        monthly_revenue.filter(month_offset < 0)
        .groupBy(month_offset)
        .agg(as_double(F.sum("revenue")))
    )
    pooled_revenue = dict(monthly_totals.collect())
    history = [
        max(pooled_revenue.get(month, 0.0), 0.0)
        for month in range(min(pooled_revenue, default=0), 0)
    ]

    def sum_revenue(first_offset: int, last_offset: int) -> Column:
        return as_double(
            F.sum(when(month_offset.between(first_offset, last_offset), col("revenue")))
        )

    decayed_revenue = when(
        month_offset < 0, col("revenue") * F.pow(lit(_LEVEL_DECAY), -month_offset / 12)
    )
    country_stats = monthly_revenue.groupBy("country").agg(
        F.min(month_offset).alias("since"),
        greatest(F.sum(decayed_revenue), lit(0.0)).alias("level"),
        sum_revenue(-12, -1).alias("last_year"),
        array(*(sum_revenue(month, month) for month in range(12))).alias("actuals"),
    )
    actuals = posexplode("actuals").alias("ahead", "actual")
    forecast_months = country_stats.filter("since < 0").select("*", actuals)
    factors = lit(_compute_monthly_factors(np.array(history)).tolist())
    return forecast_months.select(
        "country",
        month_label(col("ahead") + start_month).alias("year_month"),
        (col("level") * get(factors, "ahead")).alias("forecast_revenue"),
        (col("last_year") / 12).alias("baseline_revenue"),
        col("actual").alias("actual_revenue"),
    )


def _compute_monthly_factors(history: np.ndarray) -> np.ndarray:
    """Return the next twelve monthly multipliers of the level, a decayed sum of past revenue."""
    months = np.arange(-len(history), 12)
    trend = _TREND_YEARS * np.tanh(months / 12 / _TREND_YEARS)
    features = np.column_stack([np.ones(len(months)), trend, np.eye(12)[months % 12]])
    years_ago = -months[:-12] / 12
    weights = _SEASONAL_DECAY**years_ago
    if not weights @ history > 0:
        return np.zeros(12)
    scaled_history = history / np.average(history, weights=weights)

    ramps = (
        -np.expm1(-(np.arange(len(history)) + 0.5) / delay) for delay in _OPENING_DELAYS
    )
    fits = (
        _fit_poisson(scaled_history, features[:-12], weights, ramp) for ramp in ramps
    )
    _, coefs, fitted = min(fits, key=lambda fit: fit[0])
    return np.exp(features[-12:] @ coefs) / (_LEVEL_DECAY**years_ago @ fitted)


def _fit_poisson(
    revenue: np.ndarray, features: np.ndarray, weights: np.ndarray, ramp: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit ``ramp * exp(features @ coefs)`` by Poisson regression.

    Return the loss, coefficients and fitted values.
    """
    penalty = np.diag([0, *[_SHRINKAGE] * (features.shape[1] - 1)])
    coefs = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        fitted = ramp * np.exp(features @ coefs)
        gradient = features.T @ (weights * (revenue - fitted)) - penalty @ coefs
        step = np.linalg.solve(
            features.T * (weights * fitted) @ features + penalty, gradient
        )
        if np.abs(step).max() < 1e-9:
            loss = (
                weights @ (fitted - revenue * np.log(fitted))
                + coefs @ penalty @ coefs / 2
            )
            return loss, coefs, fitted
        coefs += step / (1 + np.abs(step).max())
    raise RuntimeError(f"the trend and season did not settle in {_MAX_STEPS} steps")
