"""K-nearest-neighbour models. The fitted model stores its training data as a distributed DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.models.predictor import Examples, Predictor
from tabloom.operators.neighbours import nearest_neighbours

# SQL for the unweighted mean label of a row's neighbours (the fraction of positives, for classification).
MEAN_LABEL_SQL = "try_divide(aggregate(neighbours.label, 0D, (total, label) -> total + label), size(neighbours))"


@dataclass(frozen=True)
class NeighbourPredictor(Predictor):
    """Predicts the mean label of the ``k`` nearest training rows."""

    known: DataFrame
    k: int
    reach: float
    compact = False

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        neighbours_df = nearest_neighbours(rows, self.known, self.k, reach=self.reach)
        return neighbours_df.withColumn(output, expr(MEAN_LABEL_SQL)).drop("neighbours")

    def _save_state(self, path: str) -> dict[str, Any]:
        self.known.write.parquet(f"{path}/rows")
        return {"k": self.k, "reach": self.reach}

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: Mapping[str, Any]
    ) -> Self:
        return cls(spark.read.parquet(f"{path}/rows"), **state)


def fit_neighbours(examples: Examples, params: Mapping[str, Any]) -> NeighbourPredictor:
    """Build a KNN predictor from the training rows. A ``reach`` below 1 makes the search approximate."""
    return NeighbourPredictor(
        examples.rows.select("key", "label", "features"),
        params["n_neighbors"],
        params["reach"],
    )
