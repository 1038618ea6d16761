"""Linear and logistic regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.scores import sigmoid
from tabloom.functions.sql import literal
from tabloom.models.least_squares import QRFactor, factors
from tabloom.models.newton import Objective, log_loss, minimise
from tabloom.models.predictor import (
    EXAMPLE_VALUES_SQL,
    Examples,
    Predictor,
    squashed,
    weighted_sum,
)
from tabloom.operators.blocks import BLOCK_COLUMN, pack_blocks
from tabloom.operators.execution import cached


@dataclass(frozen=True)
class LinearPredictor(Predictor):
    """A linear model whose ``coefficients`` are the intercept followed by one weight per feature."""

    coefficients: list[float]
    logistic: bool

    def evaluate(self, features: np.ndarray) -> np.ndarray:
        raw_predictions = weighted_sum(features, self.coefficients)
        return squashed(raw_predictions) if self.logistic else raw_predictions

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        scored_df = rows.withColumn(output, expr(linear_output(self.coefficients)))
        return (
            scored_df.withColumn(output, sigmoid(output))
            if self.logistic
            else scored_df
        )


def linear_output(coefficients: Sequence[float]) -> str:
    """Return SQL for the intercept plus the weighted sum of ``features``."""
    terms = (
        f"{literal(weight)} * features[{index}]"
        for index, weight in enumerate(coefficients[1:])
    )
    return " + ".join([literal(coefficients[0]), *terms])


def solve_least_squares(
    factor: QRFactor, params: Mapping[str, Any], penalty: str | None
) -> np.ndarray:
    """Solve with no penalty, with ``l2`` (``SSE + alpha * sum(w^2)``) or ``l1`` (``SSE / 2n + alpha * sum(|w|)``)."""
    options = {name: value for name, value in params.items() if name != "alpha"}
    if penalty:
        options[penalty] = params["alpha"] * (factor.n_rows if penalty == "l1" else 1)
    return factor.solve(**options)


def logistic_objective(width: int, params: Mapping[str, Any]) -> Objective:
    """Return the objective ``C * log loss + sum(w^2) / 2`` with coefficients initialised to zero."""
    return Objective(np.zeros(width + 1), params["C"], params["fit_intercept"])


def fit_least_squares(
    examples: Examples, params: Mapping[str, Any], penalty: str | None = None
) -> LinearPredictor:
    """Fit ordinary least squares, ridge or lasso regression in a single pass."""
    factor = factors(examples.rows, EXAMPLE_VALUES_SQL, [examples.width])[()]
    return LinearPredictor(
        solve_least_squares(factor, params, penalty).tolist(), logistic=False
    )


def fit_logistic(examples: Examples, params: Mapping[str, Any]) -> LinearPredictor:
    """Fit logistic regression to convergence on unscaled features."""
    objectives = {(): logistic_objective(examples.width, params)}
    with cached(pack_blocks(examples.rows, EXAMPLE_VALUES_SQL)) as blocks_df:
        coefficients = minimise(
            blocks_df, BLOCK_COLUMN, objectives, log_loss, max_iter=params["max_iter"]
        )
    return LinearPredictor(coefficients[()].tolist(), logistic=True)
