"""Fit a generalised linear model with MLlib and return its prediction as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, least, lit

from tallylake.workspace import materialize_and_measure

# Minimal regularisation to keep the fit well defined with constant features or perfect separation.
_L2_PENALTY = 1e-4
_TOLERANCE = 1e-2
_MAX_SCORE = 30.0


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit a logistic regression; ``label`` is the positive-class fraction of a row's ``weight``."""
    return _fit_glm(df, features, label, weight, "binomial")


def fit_poisson_regression(
    df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit a Poisson regression; ``label`` is a count per unit of exposure."""
    return _fit_glm(df, features, label, weight, "poisson")


def _fit_glm(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    family: str,
) -> Column:
    training_df, label_range = materialize_and_measure(
        df.select(
            array(*(feature.cast("double") for feature in features)).alias("features"),
            label.cast("double").alias("label"),
            weight.cast("double").alias("weight"),
        ),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if label_range["least"] == label_range["greatest"]:
        return lit(label_range["least"] or 0.0)

    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_L2_PENALTY, tol=_TOLERANCE
    ).fit(training_df.withColumn("features", array_to_vector("features")))
    terms = [
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    ]
    exp_score = exp(least(sum(terms, lit(model.intercept)), lit(_MAX_SCORE)))
    return exp_score / (1 + exp_score) if family == "binomial" else exp_score
