"""Single-pass least squares, ridge and lasso regression.

Each task reduces its rows ``[1, features, label]`` to the R factor of their QR decomposition. Factors are merged by
stacking and decomposing them again (tall-and-skinny QR). The merged factor defines the same least-squares problem as
the full dataset and avoids the precision loss of the normal equations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabloom.operators.blocks import GroupKey, collect_summaries, summarise_groups

# Variation below this fraction of a column's norm is treated as floating-point noise.
NUMERICAL_TOLERANCE = 1e-12

PreprocessFn = Callable[[GroupKey, np.ndarray], np.ndarray]


def as_given(_: GroupKey, rows: np.ndarray) -> np.ndarray:
    """Return ``rows`` unchanged, for input that already holds the features followed by the label."""
    return rows


@dataclass(frozen=True)
class QRFactor:
    """The R factor of the matrix ``[1, features, label]``. Adding two gives the factor of their combined rows."""

    triangle: np.ndarray

    def __add__(self, other: QRFactor) -> QRFactor:
        return QRFactor(_merge_r_factors(self.triangle, other.triangle))

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return round(self.triangle[0, 0] ** 2)

    @property
    def means(self) -> np.ndarray:
        """The means of the features and the label."""
        return self.triangle[0, 1:] / self.triangle[0, 0]

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviations of the features and the label."""
        return np.linalg.norm(self._centred(), axis=0) / abs(self.triangle[0, 0])

    def solve(
        self,
        l2: float = 0.0,
        l1: float = 0.0,
        positive: bool = False,
        fit_intercept: bool = True,
        max_iter: int = 100_000,
    ) -> np.ndarray:
        """Return the intercept and weights that minimise ``SSE + l2 * sum(w^2) + 2 * l1 * sum(|w|)``.

        With constant or collinear features and neither ``l1`` nor ``positive``, this is the minimum-norm solution.
        """
        system = self._centred() if fit_intercept else self.triangle[:, 1:]
        features, label = system[:, :-1], system[:, -1]
        penalty = np.eye(features.shape[1]) * l2
        if l1 or positive:
            tolerance = NUMERICAL_TOLERANCE * np.linalg.norm(label)
            weights = _descend(
                features.T @ features + penalty,
                features.T @ label,
                l1,
                positive,
                tolerance,
                max_iter,
            )
        else:
            padded_label = np.concatenate([label, np.zeros(len(penalty))])
            weights = np.linalg.lstsq(
                np.vstack([features, np.sqrt(penalty)]),
                padded_label,
                rcond=NUMERICAL_TOLERANCE,
            )[0]
        return np.concatenate(
            [
                [self.means[-1] - self.means[:-1] @ weights if fit_intercept else 0.0],
                weights,
            ]
        )

    def r2(self, coefficients: np.ndarray) -> float:
        """Return the R-squared of the given intercept and weights on this data, or 0 if the label is constant."""
        ss_total = np.sum(self._centred()[:, -1] ** 2)
        return (
            float(
                1
                - np.sum((self.triangle @ np.append(coefficients, -1)) ** 2) / ss_total
            )
            if ss_total
            else 0.0
        )

    def _centred(self) -> np.ndarray:
        """Return the R factor of the centred features and label, with constant columns set to exactly 0."""
        centred = self.triangle[1:, 1:]
        return centred * (
            np.linalg.norm(centred, axis=0)
            > NUMERICAL_TOLERANCE * np.linalg.norm(self.triangle[:, 1:], axis=0)
        )


def factors(
    df: DataFrame,
    values_sql: str,
    widths: Iterable[int],
    by: Sequence[str] = (),
    prepare: PreprocessFn = as_given,
) -> dict[GroupKey, QRFactor]:
    """Collect the R factor of each group. ``widths`` gives the number of features in each group.

    ``prepare`` converts a block of the array expression ``values_sql`` into features and label.
    """

    def summarise(key: GroupKey, rows: np.ndarray) -> np.ndarray:
        return _compute_r_factor(key, prepare(key, rows))

    r_factors = collect_summaries(
        df,
        values_sql,
        by,
        summarise,
        _merge_r_factors,
        sum((width + 2) ** 2 for width in widths),
    )
    return {key: QRFactor(r_factor) for key, r_factor in r_factors.items()}


def factor_table(df: DataFrame, values_sql: str, by: Sequence[str]) -> DataFrame:
    """Like :func:`factors`, but return a DataFrame with each group's R factor in the ``summary`` column."""
    return summarise_groups(df, values_sql, by, _compute_r_factor, _merge_r_factors)


def _compute_r_factor(_: GroupKey, rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.column_stack([np.ones(len(rows)), rows]), mode="r")


def _merge_r_factors(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([upper, lower]), mode="r")


def _descend(
    gram: np.ndarray,
    xty: np.ndarray,
    l1: float,
    positive: bool,
    tolerance: float,
    max_iter: int,
) -> np.ndarray:
    """Run coordinate descent with soft-thresholding until the predictions converge or ``max_iter`` is reached."""
    weights = np.zeros(len(xty))
    for _ in range(max_iter):
        previous_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram)):
            correlation = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                max(correlation - l1, 0.0)
                + (0.0 if positive else min(correlation + l1, 0.0))
            ) / gram[j, j]
        if np.all(
            np.abs(weights - previous_weights) * np.sqrt(np.diag(gram)) <= tolerance
        ):
            break
    return weights
