"""Newton's method for L2-regularised linear models with a convex loss, fitting multiple datasets in shared passes.

With tens or hundreds of features, scanning a large table costs far more than computing the Hessian during the scan.
Newton's method converges in a few passes where a quasi-Newton method needs about a hundred, and it does not require
feature scaling.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabloom.models.least_squares import PreprocessFn, as_given
from tabloom.operators.blocks import GroupKey, collect_summaries

log = logging.getLogger(__name__)

# Aggregate rows in chunks of about this many values so that each chunk fits in the CPU cache.
CELLS_PER_CHUNK = 1 << 17
# Minimum fraction of an overshooting step to keep when backtracking.
MIN_SHARE = 0.1
# Damping floor and growth factor when the step fraction falls below MIN_SHARE, and decay factor after a good step.
FIRST_DAMPING = 0.3
DAMPING_RISE = 10
DAMPING_FALL = 1.2

# Maps outputs and labels to the per-row loss and its first and second derivatives with respect to the output.
LossFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def smooth_relu(
    x: np.ndarray, width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return softplus, i.e. ``max(x, 0)`` smoothed over ``width``, and its first and second derivatives."""
    slope = (1 + np.tanh(x / (2 * width))) / 2
    return width * np.logaddexp(0, x / width), slope, slope * (1 - slope) / width


def log_loss(
    outputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss for 0/1 labels, and its first and second derivatives."""
    value, slope, curvature = smooth_relu(outputs, 1.0)
    return value - labels * outputs, slope - labels, curvature


@dataclass
class Objective:
    """The objective ``c * sum(loss) + sum(w^2) / 2`` and its optimiser state for one dataset.

    ``coefficients`` holds the unpenalised intercept followed by the weights.
    """

    coefficients: np.ndarray
    c: float
    fit_intercept: bool = True
    _value: float = np.inf
    _step: np.ndarray | None = None
    _promised: float = 0.0

    def advance(self, sums: np.ndarray, tolerance: float) -> bool:
        """Take a step using the summed loss, gradient and Hessian at the current point. Return whether converged."""
        penalty_mask = np.concatenate([[0.0], np.ones(len(self.coefficients) - 1)])
        value = self.c * sums[0, 0] + penalty_mask @ self.coefficients**2 / 2
        if value > self._value:
            # The step overshot: backtrack to the minimum of a quadratic interpolation along it.
            self._retreat(self._promised / (2 * (value - self._value + self._promised)))
            return self._promised <= 1e-15 * self._value
        gradient = self.c * sums[1] + penalty_mask * self.coefficients
        hessian = self.c * sums[2:] + np.diag(penalty_mask + 1e-10 * (1 - penalty_mask))
        self._value = value
        self._descend(gradient, hessian)
        return self._promised <= tolerance * max(value, self.c)

    def _descend(self, gradient: np.ndarray, hessian: np.ndarray) -> None:
        trainable = slice(0 if self.fit_intercept else 1, None)
        self._step = np.zeros_like(gradient)
        self._step[trainable] = -np.linalg.solve(
            hessian[trainable, trainable], gradient[trainable]
        )
        self._promised = -gradient @ self._step
        self.coefficients = self.coefficients + self._step

    def _retreat(self, step_fraction: float) -> None:
        step_fraction = max(step_fraction, MIN_SHARE)
        self.coefficients = self.coefficients - (1 - step_fraction) * self._step
        self._step, self._promised = (
            step_fraction * self._step,
            step_fraction * self._promised,
        )


@dataclass
class DampedObjective(Objective):
    """An objective with Levenberg-Marquardt damping, for nearly piecewise-linear losses such as the smoothed hinge.

    A direction that only affects rows in the linear regions has no curvature, so a step overshoots along it, and
    backtracking stalls all other directions too. After such a step, a multiple of the initial Hessian, in which all
    rows had curvature, is added to later Hessians. This changes the optimisation path but not the minimum.
    """

    _damping: float = 0.0
    _first_hessian: np.ndarray | None = None
    _derivatives: tuple[np.ndarray, np.ndarray] | None = None

    def resumed(self) -> Self:
        """Return a copy with the objective value reset, to warm-start with a different loss."""
        return replace(self, _value=np.inf)

    def _descend(self, gradient: np.ndarray, hessian: np.ndarray) -> None:
        if self._first_hessian is None:
            self._first_hessian = hessian
        super()._descend(gradient, hessian + self._damping * self._first_hessian)
        self._derivatives, self._damping = (
            gradient,
            hessian,
        ), self._damping / DAMPING_FALL

    def _retreat(self, step_fraction: float) -> None:
        if step_fraction >= MIN_SHARE:
            super()._retreat(step_fraction)
        else:
            self._damping = max(DAMPING_RISE * self._damping, FIRST_DAMPING)
            self.coefficients = self.coefficients - self._step
            self._descend(*self._derivatives)


def minimise(
    df: DataFrame,
    values_sql: str,
    objectives: Mapping[GroupKey, Objective],
    loss: LossFn,
    by: str | None = None,
    prepare: PreprocessFn = as_given,
    tolerance: float = 1e-10,
    max_iter: int = 100,
    basis: np.ndarray | None = None,
) -> dict[GroupKey, np.ndarray]:
    """Return each group's fitted coefficients. ``prepare`` converts a block of ``values_sql`` into features and label.

    A group converges once the predicted relative decrease in its objective is within ``tolerance``, and its rows are
    filtered out of later passes. With a ``basis``, the coefficients apply to ``features @ basis``; the projection is
    applied to each pass's aggregates rather than to every row. Cache ``df`` before calling.
    """
    active = dict(objectives)
    for _ in range(max_iter):
        if not active:
            break
        points = {key: objective.coefficients for key, objective in active.items()}
        sums = _aggregate_loss_derivatives(
            df, values_sql, points, loss, by, prepare, basis
        )
        active = {
            key: objective
            for key, objective in active.items()
            if not objective.advance(sums[key], tolerance)
        }
    if active:
        log.warning(
            "%d of %d models had not converged after %d passes",
            len(active),
            len(objectives),
            max_iter,
        )
    return {key: objective.coefficients for key, objective in objectives.items()}


def _aggregate_loss_derivatives(
    df: DataFrame,
    values_sql: str,
    points: Mapping[GroupKey, np.ndarray],
    loss: LossFn,
    by: str | None,
    prepare: PreprocessFn,
    basis: np.ndarray | None = None,
) -> dict[GroupKey, np.ndarray]:
    """Return one matrix per group: the summed loss in row 0, its gradient in row 1 and its Hessian in the rest."""
    if basis is not None:
        projection = np.pad(basis, ((1, 0), (1, 0)))
        projection[0, 0] = 1
        raw_sums = _aggregate_loss_derivatives(
            df,
            values_sql,
            {key: projection @ point for key, point in points.items()},
            loss,
            by,
            prepare,
        )
        return {
            key: np.vstack(
                [
                    np.full(projection.shape[1], sums[0, 0]),
                    sums[1] @ projection,
                    projection.T @ sums[2:] @ projection,
                ]
            )
            for key, sums in raw_sums.items()
        }

    def summarise(key: GroupKey, rows: np.ndarray) -> np.ndarray:
        width = len(points[key])
        sums = np.zeros((width + 2, width))
        chunk_size = max(CELLS_PER_CHUNK // width, width)
        buffer = np.empty((min(chunk_size, len(rows)), width))
        for start in range(0, len(rows), chunk_size):
            chunk = prepare(key, rows[start : start + chunk_size])
            design = buffer[: len(chunk)]
            design[:, 0], design[:, 1:] = 1, chunk[:, :-1]
            value, slope, curvature = loss(design @ points[key], chunk[:, -1])
            sums[0] += value.sum()
            sums[1] += slope @ design
            design *= np.sqrt(curvature)[:, None]
            sums[2:] += design.T @ design
        return sums

    active_df = df.where(col(by).isin([group for (group,) in points])) if by else df
    summary_size = sum((len(point) + 2) * len(point) for point in points.values())
    return collect_summaries(
        active_df, values_sql, [by] if by else [], summarise, np.add, summary_size
    )
