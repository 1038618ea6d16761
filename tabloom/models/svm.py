"""Support-vector classification and regression, trained on the full dataset in linear time.

An exact kernel SVM evaluates the kernel for every pair of rows. Here each row is compared with a fixed number of
landmark rows instead (the Nystroem method of Williams and Seeger, 2001), which makes the model linear. It is then
trained in the primal (Chapelle, 2007) with progressively less smoothing of the loss.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.scores import sigmoid
from tabloom.models.least_squares import factors
from tabloom.models.newton import DampedObjective, minimise, smooth_relu
from tabloom.models.predictor import (
    EXAMPLE_VALUES_SQL,
    Examples,
    Predictor,
    map_feature_blocks,
    squashed,
)
from tabloom.operators.blocks import GroupKey
from tabloom.operators.ordering import random_sort_key

KERNELS = ("rbf", "linear", "poly", "sigmoid")

# (smoothing width, relative convergence tolerance) for each training stage. Every stage uses all rows, and the width
# is in units of the margin (classification) or of the label's standard deviation (regression).
SMOOTHING_SCHEDULE = ((1.0, 0.03), (0.35, 0.03), (0.12, 0.03), (0.05, 0.001))


@dataclass(frozen=True)
class KernelPredictor(Predictor):
    """A weighted sum of kernel values between standardised features and landmarks, plus an intercept."""

    classifying: bool
    centre: list[float]
    spread: list[float]
    kernel: dict[str, Any]
    landmarks: list[list[float]]
    coefficients: list[float]

    def decide(self, features: np.ndarray) -> np.ndarray:
        """Return the margin (classification) or predicted value (regression) for each row of a block."""
        return self.coefficients[0] + np.einsum(
            "ij,j->i", self.expansion()(features), self.coefficients[1:]
        )

    def evaluate(self, features: np.ndarray) -> np.ndarray:
        return (
            squashed(self.decide(features))
            if self.classifying
            else self.decide(features)
        )

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        if not self.classifying:
            return super().predict(rows, output)
        margin_col = f"{output}_margin"
        return rows.withColumn(margin_col, map_feature_blocks(self.decide)).withColumn(
            output, sigmoid(margin_col)
        )

    def expansion(self) -> partial[np.ndarray]:
        """Return the function that maps a block of input features to kernel features."""
        arrays = {
            name: np.array(getattr(self, name))
            for name in ("centre", "spread", "landmarks")
        }
        return partial(_kernel_matrix, **arrays, **self.kernel)


def fit_svm(examples: Examples, params: Mapping[str, Any]) -> KernelPredictor:
    """Fit an SVM by minimising ``C`` times the hinge or epsilon-insensitive loss, plus half the squared weight norm."""
    factor = factors(examples.rows, EXAMPLE_VALUES_SQL, [examples.width])[()]
    *feature_means, label_mean = factor.means.tolist()
    *feature_stds, label_std = (std or 1.0 for std in factor.deviations.tolist())

    sort_key = random_sort_key("key", params["random_state"])
    sample_df = examples.rows.orderBy(expr(sort_key)).limit(params["n_landmarks"])
    landmarks = (
        []
        if params["kernel"] == "linear"
        else [row.features for row in sample_df.select("features").collect()]
    )
    gamma = (
        1 / examples.width if params["gamma"] in ("scale", "auto") else params["gamma"]
    )
    kernel = {
        "name": params["kernel"],
        "gamma": gamma,
        "degree": params["degree"],
        "coef0": params["coef0"],
    }
    unfitted = KernelPredictor(
        examples.classifying, feature_means, feature_stds, kernel, landmarks, []
    )
    feature_map = unfitted.expansion()
    basis = (
        _whitening_matrix(feature_map(np.array(landmarks)))
        if landmarks
        else np.eye(examples.width)
    )

    def prepare(_: GroupKey, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([feature_map(rows[:, :-1]), rows[:, -1]])

    coefficients = np.concatenate(
        [[0.0 if examples.classifying else label_mean], np.zeros(basis.shape[1])]
    )
    objective = DampedObjective(coefficients, params["C"])
    for width, tolerance in SMOOTHING_SCHEDULE:
        if examples.classifying:
            loss = partial(_hinge_loss, width=width)
        else:
            loss = partial(
                _epsilon_insensitive_loss,
                epsilon=params["epsilon"],
                width=width * label_std,
            )
        objective = objective.resumed()
        options = {"prepare": prepare, "tolerance": tolerance, "basis": basis}
        coefficients = minimise(
            examples.rows, EXAMPLE_VALUES_SQL, {(): objective}, loss, **options
        )[()]
    return replace(
        unfitted,
        coefficients=[float(coefficients[0]), *(basis @ coefficients[1:]).tolist()],
    )


def _kernel_matrix(
    features: np.ndarray,
    centre: np.ndarray,
    spread: np.ndarray,
    landmarks: np.ndarray,
    name: str,
    gamma: float,
    degree: int,
    coef0: float,
) -> np.ndarray:
    scaled_features = (features - centre) / spread
    if name == "linear":
        return scaled_features
    scaled_landmarks = (landmarks - centre) / spread
    if name == "rbf":
        # Append the squared norms as extra columns so that one matrix product gives all exponents.
        left = np.column_stack(
            [
                scaled_features,
                (scaled_features**2).sum(axis=1),
                np.ones(len(scaled_features)),
            ]
        )
        right = np.column_stack(
            [
                2 * scaled_landmarks,
                -np.ones(len(scaled_landmarks)),
                -(scaled_landmarks**2).sum(axis=1),
            ]
        )
        exponents = left @ (gamma * right.T)
        return np.exp(exponents, out=exponents)
    products = gamma * scaled_features @ scaled_landmarks.T
    return (products + coef0) ** degree if name == "poly" else np.tanh(products + coef0)


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the Gram matrix's inverse square root, dropping near-zero and negative (sigmoid kernel) eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    positive_mask = eigenvalues > max(1e-8 * eigenvalues[-1], 0.0)
    return eigenvectors[:, positive_mask] / np.sqrt(eigenvalues[positive_mask])


def _hinge_loss(
    outputs: np.ndarray, labels: np.ndarray, width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    signed_labels = 2 * labels - 1
    value, slope, curvature = smooth_relu(1 - signed_labels * outputs, width)
    return value, -signed_labels * slope, curvature


def _epsilon_insensitive_loss(
    outputs: np.ndarray, labels: np.ndarray, epsilon: float, width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    above = smooth_relu(outputs - labels - epsilon, width)
    below = smooth_relu(labels - outputs - epsilon, width)
    return above[0] + below[0], above[1] - below[1], above[2] + below[2]
