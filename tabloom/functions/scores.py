"""Binary classifier scores and confusion matrix metrics."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_max, coalesce, expr, get, size, when

from tabloom.functions.sql import literal, number

# Metric name aliases, the minimum acceptable score per metric, and the loss metrics.
METRIC_ALIASES = {"acc": "accuracy", "f1_score": "f1", "auc": "roc_auc"}
METRIC_THRESHOLDS = {"r2": 0.5, "accuracy": 0.7, "f1": 0.7, "roc_auc": 0.75}
LOWER_IS_BETTER = ("logloss", "rmse", "mae")


def normalise_metric_name(name: str) -> str:
    """Return the canonical name of a metric."""
    return METRIC_ALIASES.get(name.lower(), name.lower())


def sigmoid(margin: str) -> Column:
    """Map a column of signed decision values to (0, 1)."""
    return expr(f"1D / (1D + exp(-{number(margin)}))")


def positive_class_score(
    probability: str = "probability",
    margin: str = "margin",
    prediction: str = "prediction",
) -> Column:
    """Return the class 1 score: the first non-null of the probability, the margin's sigmoid and the prediction."""
    return coalesce(
        expr(number(probability)), sigmoid(margin), expr(number(prediction))
    )


def class_score(probabilities: Column) -> Column:
    """Return the class 1 probability for binary models, or the maximum probability for multiclass models."""
    return when(size(probabilities) == 2, get(probabilities, 1)).otherwise(
        array_max(probabilities)
    )


def confusion_matrix_metric(name: str) -> Column:
    """Return ``accuracy`` or an F-score such as ``f1`` or ``f0.5`` from the columns tp, fp, fn and tn.

    The F-score is 0 when there are no actual or predicted positives.
    """
    metric = normalise_metric_name(name)
    if metric == "accuracy":
        return expr("try_divide(tp + tn, tp + fp + fn + tn)")
    if not re.fullmatch(r"f\d*\.?\d+", metric):
        raise ValueError(f"unknown metric {name!r}: expected accuracy or f<beta>")
    beta_sq = literal(float(metric[1:]) ** 2)
    return expr(
        f"coalesce(try_divide((1 + {beta_sq}) * tp, (1 + {beta_sq}) * tp + {beta_sq} * fn + fp), 0D)"
    )
