"""Linear models fitted with MLlib and scored with plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Task completion order varies, which causes small floating-point differences between fits. Rounding
# the weights to this many decimals makes predictions reproducible.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def column(self) -> Column:
        terms = [f"{weight!r}D * `{name}`" for name, weight in self.weights.items()]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))


def fit_least_squares(
    training: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a linear regression in one pass.

    A small ridge penalty handles constant and collinear features.
    """
    return _fit(GeneralizedLinearRegression(regParam=1e-3), training, features, label)


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression. Both labels, 0 and 1, must be present.

    Identical examples are aggregated into weighted rows, so iterations don't rescan the full data.
    """
    weighted_examples = training.groupBy(*features, label).agg(
        F.count("*").alias("weight")
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5, weightCol="weight")
    return _fit(estimator, weighted_examples, features, label)


def _fit(
    estimator: GeneralizedLinearRegression | LogisticRegression,
    training: DataFrame,
    features: Sequence[str],
    label: str,
) -> LinearModel:
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    examples = training.withColumns(
        {"features": vector, "label": F.col(label).cast("double")}
    )
    model = estimator.fit(examples)
    weights = [
        round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients.toArray()
    ]
    return LinearModel(
        round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
    )
