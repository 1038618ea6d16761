"""A fitted model with the metadata needed to score new data: its feature columns and their fill values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.functions.sql import array, number, evaluate_once, quote_identifier
from tabloom.models.catalogue import LEAST_SQUARES_PENALTIES, ModelSpec
from tabloom.models.predictor import Examples, Predictor
from tabloom.operators.columns import feature_means, feature_values, require_columns
from tabloom.operators.execution import cached, run_concurrently, spread
from tabloom.operators.metrics import DEFAULT_THRESHOLD
from tabloom.sources.stored import CommitLog
from tabloom.sources.tables import KEY, LABEL, REGRESSION, valid_label_sql


class NoTrainingDataError(ValueError):
    """Raised when there are no features or no rows with a valid label."""


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model. ``fills`` maps each training feature, in order, to its fill value. ``key`` identifies rows."""

    spec: ModelSpec
    fills: Mapping[str, float]
    key: str
    n_rows: int
    predictor: Predictor

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for a classifier, the class 1 ``score`` that is thresholded to produce it.

        The input is first aligned with the training features: missing columns default to 0 and extra ones are ignored.
        """
        features_sql = array(feature_values(df, list(self.fills), self.fills))
        features_df = df.selectExpr(
            "struct(*) AS _row",
            f"{quote_identifier(self.key)} AS key",
            f"{evaluate_once(features_sql)} AS features",
        )
        if self.spec.task == REGRESSION:
            scored_df = self.predictor.predict(features_df, "prediction")
        else:
            scored_df = self.predictor.predict(features_df, "score").withColumn(
                "prediction", expr(f"int(score >= {DEFAULT_THRESHOLD})")
            )
        return scored_df.selectExpr("_row.*", "* EXCEPT (_row, key, features)")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``. The previous version stays current until the new one is committed."""

        def write_model(folder: str) -> dict[str, Any]:
            metadata = {
                "spec": asdict(self.spec),
                "fills": dict(self.fills),
                "key": self.key,
                "n_rows": self.n_rows,
            }
            return {**metadata, "predictor": self.predictor.save(folder)}

        CommitLog(spark, path).add(write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedModel:
        """Load the latest model saved at ``path``."""
        folder, metadata = CommitLog(spark, path).newest()
        predictor = Predictor.load(spark, folder, metadata["predictor"])
        return cls(
            ModelSpec(**metadata["spec"]),
            metadata["fills"],
            metadata["key"],
            metadata["n_rows"],
            predictor,
        )


def train(
    df: DataFrame,
    spec: ModelSpec,
    features: Sequence[str],
    label: str = LABEL,
    key: str = KEY,
) -> TrainedModel:
    """Train a model on the rows with a valid label, imputing missing values with their feature's training mean, or 0.

    A feature is a numeric column, or ``<column>_<value>`` for a one-hot indicator of a string column.
    """
    return train_all(df, [spec], features, label, key)[0]


def train_all(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    features: Sequence[str],
    label: str = LABEL,
    key: str = KEY,
) -> list[TrainedModel]:
    """Train several models for the same task concurrently, sharing one cached copy of the training data."""
    require_columns(df, label, key)
    if len({spec.task for spec in specs}) != 1:
        raise ValueError("models that are trained together need to have one task")
    if not features:
        raise NoTrainingDataError("there is no feature to learn from")
    labelled_df = df.where(valid_label_sql(specs[0].task, label))
    n_rows, means = labelled_df.selectExpr(
        "count(*)", feature_means(df, features)
    ).first()
    if not n_rows:
        raise NoTrainingDataError(f"no row has a {specs[0].task} label in {label!r}")
    fills = dict(zip(features, means))
    features_sql = array(feature_values(df, list(fills), fills))
    training_df = labelled_df.selectExpr(
        f"{quote_identifier(key)} AS key",
        f"{number(label)} AS label",
        f"{features_sql} AS features",
    )
    is_single_pass = len(specs) == 1 and specs[0].family in (
        *LEAST_SQUARES_PENALTIES,
        "KNN",
    )
    with (
        nullcontext(training_df)
        if is_single_pass
        else cached(spread(training_df, "key", n_rows))
    ) as prepared_df:
        examples = Examples(prepared_df, specs[0].task, len(fills))
        predictors = run_concurrently(
            df.sparkSession, lambda spec: spec.fit(examples), specs
        )
    return [
        TrainedModel(spec, fills, key, n_rows, predictor)
        for spec, predictor in zip(specs, predictors)
    ]
