"""Logistic regression for a small number of features, solved to full precision."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p

_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-6


def probability(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def fit_logistic(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str], weight_col: str
) -> np.ndarray:
    """Return the intercept and coefficients that minimise log loss plus an L2 penalty.

    The penalty is half the sum of the squared coefficients. Both classes must be present.
    Newton's method needs one aggregation per iteration and about six iterations, whereas a
    quasi-Newton solver needs dozens of passes and reaches only half the precision.
    """
    params = np.zeros(len(feature_cols) + 1)
    loss, step = _loss_and_newton_step(
        train_df, label_col, feature_cols, weight_col, params
    )
    for _ in range(_MAX_PASSES):
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return params + step
        next_loss, next_step = _loss_and_newton_step(
            train_df, label_col, feature_cols, weight_col, params + step
        )
        if next_loss <= loss * (1 + 1e-12):
            params = params + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    raise ArithmeticError(
        f"logistic regression has not settled after {_MAX_PASSES} passes"
    )


def _loss_and_newton_step(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    weight_col: str,
    params: np.ndarray,
) -> tuple[float, np.ndarray]:
    inputs = [lit(1.0), *map(col, feature_cols)]
    logit = col("_logit")
    label = col(label_col).cast("double")
    weight = col(weight_col)
    error = col("_error")
    curvature = col("_curvature")
    log_loss = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit))) - label * logit
    loss, gradient, hessian = (
        train_df.withColumn(
            "_logit", sum(x * coef for x, coef in zip(inputs, params.tolist()))
        )
        .withColumn("_error", weight * (probability(logit) - label))
        .withColumn("_curvature", weight * probability(logit) * probability(-logit))
        .agg(
            F.sum(weight * log_loss),
            array(*[F.sum(error * x) for x in inputs]),
            array(
                *[array(*[F.sum(curvature * x * y) for y in inputs]) for x in inputs]
            ),
        )
        .first()
    )
    penalty = np.diag([0.0] + [1.0] * len(feature_cols))
    step = -np.linalg.solve(hessian + penalty, gradient + penalty @ params)
    return loss + params @ penalty @ params / 2, step
