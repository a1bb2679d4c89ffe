"""Linear forecasts fitted to tables of any length.

The sums of products that least squares needs come from one aggregate over all
rows; what is left to solve has one row per predictor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"


def fit_linear(rows: DataFrame, predictors: list[str], target: str) -> dict[str, float] | None:
    """Intercept and weights with the least sum of squared errors, by name; None without rows.

    Where predictors depend on each other, the smallest weights that fit best
    are chosen. Rows need non-null values.
    """
    terms = [F.lit(1.0), *map(F.col, predictors), F.col(target)]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.agg(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).first()
    if sums[0] is None:
        return None
    products = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    weights = np.linalg.pinv(products[:-1, :-1], rcond=1e-12, hermitian=True) @ products[:-1, -1]
    return dict(zip([INTERCEPT, *predictors], weights.tolist()))


def forecast_column(weights: dict[str, float] | None) -> Column:
    """The model's value for a row; null if a predictor is null or nothing could be fitted."""
    if weights is None:
        return F.lit(None).cast("double")
    return sum((F.lit(w) * F.col(name) for name, w in weights.items() if name != INTERCEPT), F.lit(weights[INTERCEPT]))
