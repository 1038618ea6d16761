"""The training data container and the base class for fitted models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tabloom.operators.blocks import to_matrix
from tabloom.sources.tables import CLASSIFICATION

# SQL for one example as a matrix row: its features followed by its label.
EXAMPLE_VALUES_SQL = "concat(features, array(label))"


@dataclass(frozen=True)
class Examples:
    """Training rows: a unique ``key``, a ``label`` and a ``features`` array of ``width`` non-missing doubles."""

    rows: DataFrame
    task: str
    width: int

    @property
    def classifying(self) -> bool:
        """Whether the task is binary classification, with labels 0 and 1."""
        return self.task == CLASSIFICATION

    def where(self, condition: str) -> Examples:
        """Return the examples that match a SQL condition."""
        return replace(self, rows=self.rows.where(condition))


class Predictor:
    """Base class for fitted models. Subclasses are dataclasses, and by default only their fields are serialised.

    A ``compact`` model is a few in-memory arrays that any task can :meth:`evaluate`. Others override :meth:`predict`.
    """

    compact = True

    def evaluate(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted value, or the probability of class 1, for each row of a block."""
        raise TypeError(f"a {type(self).__name__} predicts only on a table")

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Score rows of ``key`` and ``features``, adding the predicted value or class 1 probability as ``output``.

        Auxiliary values, such as margins or member predictions, are added as ``<output>_<detail>`` columns.
        """
        return rows.withColumn(output, map_feature_blocks(self.evaluate))

    def save(self, path: str) -> dict[str, Any]:
        """Write large artifacts under ``path`` and return the remaining JSON-serialisable state for :meth:`load`."""
        return {"kind": type(self).__name__, "state": self._save_state(path)}

    @staticmethod
    def load(spark: SparkSession, path: str, metadata: Mapping[str, Any]) -> Predictor:
        """Load a saved predictor as the subclass named in ``metadata``."""
        subclasses = {
            subclass.__name__: subclass for subclass in Predictor.__subclasses__()
        }
        return subclasses[metadata["kind"]]._load_state(spark, path, metadata["state"])

    def _save_state(self, path: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: Mapping[str, Any]
    ) -> Self:
        return cls(**state)


def map_feature_blocks(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``func``, which maps a matrix to one value per row, to the ``features`` column as an Arrow UDF."""

    @arrow_udf("double")
    def apply(features: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(features)))

    return apply("features")


def weighted_sum(features: np.ndarray, coefficients: Sequence[float]) -> np.ndarray:
    """Return the intercept plus the weighted features, summed in a fixed order so equal rows give equal results."""
    total = np.full(len(features), coefficients[0])
    for column, weight in zip(features.T, coefficients[1:]):
        total += weight * column
    return total


def squashed(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function to map margins to (0, 1)."""
    return np.exp(-np.logaddexp(0, -margins))
