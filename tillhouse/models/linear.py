"""Fit linear models with MLlib and apply them as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point summation order across tasks affects the last digits, so coefficients are rounded for reproducibility.
_COEFFICIENT_DECIMALS = 6


class LinearModel(NamedTuple):
    intercept: float
    weights: list[float]

    def of(self, features: Sequence[Column]) -> Column:
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Sequence[Column]) -> Column:
        return 1 / (1 + F.exp(-self.of(features)))


def _fit(
    estimator, df: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    vector = array_to_vector(F.array(*[feature.cast("double") for feature in features]))
    model = estimator.fit(
        df.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    return LinearModel(
        round(model.intercept, _COEFFICIENT_DECIMALS),
        [round(float(weight), _COEFFICIENT_DECIMALS) for weight in model.coefficients],
    )


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column, reg_param: float = 0.01
) -> LinearModel:
    """Fit an L2-regularized logistic regression. `label` must contain both classes."""
    return _fit(
        LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-5),
        df,
        features,
        label,
    )


def fit_least_squares(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    prior_rows: float = 5,
    *,
    intercept: bool = True,
) -> LinearModel:
    """Fit a ridge regression using the normal equations.

    Weights are shrunk towards 0 by a prior equivalent to `prior_rows` pseudo-observations.
    """
    count, mean, stddev = df.agg(
        F.count("*"), F.avg(label), F.stddev_pop(label)
    ).first()
    if not stddev:
        return LinearModel(mean if intercept and mean else 0.0, [0.0] * len(features))
    # MLlib divides regParam by the label's standard deviation. Cancel that to keep shrinkage independent of its unit.
    estimator = LinearRegression(
        regParam=stddev * prior_rows / count, fitIntercept=intercept, solver="normal"
    )
    return _fit(estimator, df, features, label)
