"""Linear models, fitted on the cluster and applied as a plain column expression that needs no feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and weights keyed by each feature's SQL expression."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        terms = (
            f"{weight!r}D * double({feature})"
            for feature, weight in self.weights.items()
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.value()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ordinary least squares via the normal equations, computed in one aggregation. Features may be collinear."""
    terms = df.selectExpr(
        *(f"double({term}) AS x{i}" for i, term in enumerate([1, *features, label]))
    )
    products = [
        f"sum({left} * {right})"
        for left in terms.columns[:-1]
        for right in terms.columns
    ]
    sums = np.reshape(terms.selectExpr(*products).first(), (-1, len(terms.columns)))
    intercept, *weights = np.linalg.lstsq(sums[:, :-1], sums[:, -1])[0].tolist()
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, tol=1e-4, maxIter=30
    )
    model = regression.fit(
        df.select(vector.alias("features"), F.expr(f"double({label}) AS label"))
    )
    return LinearModel(
        float(model.intercept),
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )
