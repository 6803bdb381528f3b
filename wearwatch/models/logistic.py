"""Unregularized logistic regression that converges to the minimum loss even with extreme feature outliers.

Each Newton step is one aggregation over all rows. An outlier many orders of magnitude away dominates the Hessian,
which makes an optimizer take tiny steps and appear to have converged. To avoid this, outliers are first clipped by
scaling them towards the centre, preserving their direction, and the clip limit is then raised in stages. Fitting
stops once no rows are clipped or the clipped rows have negligible loss, since unclipping would only lower it further.
"""

import warnings
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    when,
)

from wearwatch.domain import FEATURES
from wearwatch.errors import NoTrainingRowsError
from wearwatch.functions.labels import is_maintenance

_INITIAL_CLIP_LIMIT = 100.0
_CLIP_LIMIT_FACTOR = 100.0
_NEGLIGIBLE_LOSS = 1e-10
_CONVERGENCE_TOLERANCE = 1e-13
_MAX_STEPS = 60
_BACKTRACKING_STEP_SIZES = [0.5**halvings for halvings in range(1, 48)]

_DESIGN_COLUMNS = [f"axis_{index}" for index in range(len(FEATURES) + 1)]


class _LossEvaluation(NamedTuple):
    """The mean loss at given weights, the contribution from clipped rows, and the loss gradient and Hessian."""

    loss: float
    moved_loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_logistic_regression(df: DataFrame) -> DataFrame:
    """Fit the model and return one row with the unscaled feature weights and mean log loss. Cache ``df`` first."""
    quartiles = df.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75], 100) for name in FEATURES)
    ).first()
    if quartiles[0] is None:
        raise NoTrainingRowsError("there are no usable rows to train on")
    q1, medians, q3 = np.array(quartiles, float).T
    scales = np.where(q3 > q1, q3 - q1, 1.0)

    weights = np.zeros(len(_DESIGN_COLUMNS))
    clip_limit = _INITIAL_CLIP_LIMIT
    while True:
        weights, evaluation = _minimize_loss(
            _build_signed_design_matrix(df, medians, scales, clip_limit), weights
        )
        if evaluation.moved_loss < _NEGLIGIBLE_LOSS:
            break
        clip_limit *= _CLIP_LIMIT_FACTOR

    coefficients = weights[1:] / scales
    intercept = float(weights[0] - coefficients @ medians)
    logit = intercept + _weighted_sum(FEATURES, coefficients)
    return df.agg(
        count("*").alias("usable_rows"),
        lit(intercept).alias("intercept"),
        *(
            lit(weight).alias(f"w_{name}")
            for name, weight in zip(FEATURES, coefficients.tolist(), strict=True)
        ),
        avg(_log_loss(when(is_maintenance(), logit).otherwise(-logit))).alias(
            "log_loss"
        ),
    )


def _build_signed_design_matrix(
    df: DataFrame, medians: np.ndarray, scales: np.ndarray, clip_limit: float
) -> DataFrame:
    """Build rows of [1, scaled features], clipped to a max norm of ``clip_limit`` and negated for NoMaintenance."""
    scaling_params = zip(FEATURES, medians.tolist(), scales.tolist(), strict=True)
    scaled_cols = [
        lit(1.0),
        *(
            (F.col(name).cast("double") - median) / scale
            for name, median, scale in scaling_params
        ),
    ]
    max_norm = greatest(*map(F.abs, scaled_cols))
    factor = when(is_maintenance(), 1.0).otherwise(-1.0) * least(
        lit(1.0), clip_limit / max_norm
    )
    return df.select(
        *(factor * col for col in scaled_cols), max_norm > clip_limit
    ).toDF(*_DESIGN_COLUMNS, "moved")


def _minimize_loss(
    df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, _LossEvaluation]:
    """Run damped Newton iterations until the expected decrease in loss falls below the convergence tolerance."""
    current = _evaluate_loss(df, weights)
    for _ in range(_MAX_STEPS):
        scale = np.sqrt(np.maximum(current.curvature.diagonal(), np.finfo(float).tiny))
        step = (
            -np.linalg.lstsq(
                current.curvature / scale / scale[:, None],
                current.gradient / scale,
                rcond=1e-14,
            )[0]
            / scale
        )
        expected_decrease = -current.gradient @ step
        if expected_decrease < _CONVERGENCE_TOLERANCE:
            return weights, current
        candidate = _evaluate_loss(df, weights + step)
        if not candidate.loss < current.loss:
            step *= _line_search(df, weights, step)
            candidate = _evaluate_loss(df, weights + step)
            if not candidate.loss < current.loss:
                break
        weights, current = weights + step, candidate
    if expected_decrease > _NEGLIGIBLE_LOSS:
        warnings.warn(
            f"the logistic fit stopped about {expected_decrease / 2:.1g} above the least loss",
            stacklevel=3,
        )
    return weights, current


def _evaluate_loss(df: DataFrame, weights: np.ndarray) -> _LossEvaluation:
    margin = F.col("margin")
    error_probability = 1 / (1 + exp(margin))
    terms = {
        "loss": _log_loss(margin),
        "wrong": error_probability,
        "bend": error_probability / (1 + exp(-margin)),
    }
    means = (
        df.withColumn("margin", _weighted_sum(_DESIGN_COLUMNS, weights))
        .withColumns(terms)
        .selectExpr(
            "avg(loss)",
            "avg(if(moved, loss, 0))",
            *(f"-avg(wrong * {name})" for name in _DESIGN_COLUMNS),
            *(
                f"avg(bend * {first} * {second})"
                for first, second in combinations_with_replacement(_DESIGN_COLUMNS, 2)
            ),
        )
        .first()
    )
    hessian_upper = np.zeros((len(_DESIGN_COLUMNS), len(_DESIGN_COLUMNS)))
    hessian_upper[np.triu_indices(len(_DESIGN_COLUMNS))] = means[
        2 + len(_DESIGN_COLUMNS) :
    ]
    return _LossEvaluation(
        means[0],
        means[1],
        np.array(means[2 : 2 + len(_DESIGN_COLUMNS)]),
        hessian_upper + np.triu(hessian_upper, 1).T,
    )


def _line_search(df: DataFrame, weights: np.ndarray, step: np.ndarray) -> float:
    """Return the step size with the lowest loss, evaluating all candidates in a single pass."""
    margins_df = df.select(
        _weighted_sum(_DESIGN_COLUMNS, weights).alias("margin"),
        _weighted_sum(_DESIGN_COLUMNS, step).alias("change"),
    )
    candidates_df = margins_df.withColumn(
        "share", explode(lit(_BACKTRACKING_STEP_SIZES))
    )
    losses_df = candidates_df.groupBy("share").agg(
        avg(_log_loss(F.col("margin") + F.col("share") * F.col("change")))
    )
    return min(losses_df.collect(), key=lambda row: (row[1], -row.share)).share


def _weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return sum(
        F.col(name).cast("double") * weight
        for name, weight in zip(columns, weights.tolist(), strict=True)
    )


def _log_loss(margin: Column) -> Column:
    """Compute log(1 + exp(-margin)) in a numerically stable form that avoids overflow."""
    return greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
