"""Small regression models. Spark computes fixed-size summary statistics and NumPy fits the model."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

# Minimal L2 penalty that keeps the weights finite when a class is absent or perfectly separated.
RIDGE_PENALTY = 1e-6
NEWTON_STEPS = 100


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> str:
    """Regress ``target`` linearly on ``features`` with an intercept and return the prediction SQL.

    If the system is underdetermined, as with too few rows, the minimum-norm solution is used.
    """
    columns = [*features, target]
    mean_exprs = ", ".join(f"avg({column})" for column in columns)
    covariance_exprs = ", ".join(
        f"covar_pop({a}, {b})" for a in features for b in columns
    )
    summary = df.selectExpr(
        f"array({mean_exprs})", f"array({covariance_exprs})"
    ).first()
    mean, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in summary
    )
    covariance = covariance.reshape(len(features), len(columns))
    weights = np.linalg.lstsq(covariance[:, :-1], covariance[:, -1], rcond=1e-12)[0]
    return _linear_sql(mean[-1] - weights @ mean[:-1], weights, features)


def fit_logistic_regression(histogram_df: DataFrame, feature: str) -> str:
    """Fit a logistic regression on ``feature`` by Newton's method and return the probability SQL.

    ``histogram_df`` must be of bounded size, with the columns ``feature, trials, successes``.
    """
    histogram = histogram_df.selectExpr(feature, "trials", "successes").collect()
    values, trials, successes = np.array(histogram, dtype=float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(values), values])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = (
            design.T @ (trials * probability - successes) + RIDGE_PENALTY * weights
        )
        hessian = design.T * (
            trials * probability * (1 - probability)
        ) @ design + RIDGE_PENALTY * np.eye(2)
        step = np.linalg.lstsq(hessian, gradient)[0]
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    logit = _linear_sql(weights[0], weights[1:], [feature])
    return f"1 / (1 + exp(-least(greatest({logit}, -30), 30)))"


def _linear_sql(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> str:
    terms = (
        f"{float(w)!r}D * {feature}"
        for w, feature in zip(weights, features, strict=True)
    )
    return f"({float(intercept)!r}D + {' + '.join(terms)})"
