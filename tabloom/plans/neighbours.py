"""Predict holdout rows from their k nearest neighbours (k-NN) in the training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.functions.sql import array
from tabloom.models.knn import MEAN_LABEL_SQL
from tabloom.operators.columns import align_columns
from tabloom.operators.metrics import DEFAULT_THRESHOLD
from tabloom.operators.neighbours import APPROXIMATE_REACH, nearest_neighbours
from tabloom.operators.splits import mark_holdout
from tabloom.operators.transforms import (
    TransformChain,
    Operation,
    apply_fitted,
    fit_chains,
)
from tabloom.plans import job
from tabloom.plans.pooled import MODEL_FEATURES
from tabloom.sources.tables import (
    CLASSIFICATION,
    KEY,
    LABEL,
    PROBLEM,
    REGRESSION,
    read_task_rows,
    valid_label_sql,
)

WEATHER_FEATURES = ("temperature_c", "rainfall_mm", "wind_speed_mps", "snowfall_cm")
DEMAND_FEATURES = (
    "mobility_inflow_index",
    "tourist_inflow_count",
    "lodging_occupancy_ratio",
    "rail_ridership",
)

# Round squared distances to four more decimals than the inputs have, so floating-point error does not break ties.
WEATHER_DECIMALS = 6
DEMAND_DECIMALS = 10


@job
def knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Classify each problem's holdout rows using exact k-NN on the weather features."""
    holdout_df, train_df = _split_points(
        spark, data_dir, CLASSIFICATION, WEATHER_FEATURES, [PROBLEM]
    )
    neighbours_df = nearest_neighbours(
        holdout_df, train_df, k, [PROBLEM], WEATHER_DECIMALS
    ).withColumn("score", expr(MEAN_LABEL_SQL))
    return neighbours_df.selectExpr(
        f"key AS {KEY}",
        PROBLEM,
        f"label AS {LABEL}",
        "score",
        f"int(score >= {DEFAULT_THRESHOLD}) AS prediction",
    )


@job
def knn_regressor(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict each problem's holdout rows using exact k-NN on the demand features."""
    holdout_df, train_df = _split_points(
        spark, data_dir, REGRESSION, DEMAND_FEATURES, [PROBLEM]
    )
    neighbours_df = nearest_neighbours(
        holdout_df, train_df, k, [PROBLEM], DEMAND_DECIMALS
    )
    return neighbours_df.selectExpr(
        f"key AS {KEY}", PROBLEM, f"label AS {LABEL}", f"{MEAN_LABEL_SQL} AS prediction"
    )


@job
def approx_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Predict the pooled regression holdout using approximate k-NN on all standardised features."""
    holdout_df, train_df = _split_points(
        spark, data_dir, REGRESSION, MODEL_FEATURES, [], standardise=True
    )
    neighbours_df = nearest_neighbours(holdout_df, train_df, k, reach=reach)
    return neighbours_df.selectExpr(
        f"key AS {KEY}",
        f"label AS {LABEL}",
        "neighbours.key AS neighbour_ids",
        f"{MEAN_LABEL_SQL} AS prediction",
    )


def _split_points(
    spark: SparkSession,
    data_dir: str,
    task: str,
    features: Sequence[str],
    by: Sequence[str],
    standardise: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return holdout and training feature vectors, with imputation and scaling fitted on the training rows only."""
    labelled_df = read_task_rows(spark, data_dir, task).where(valid_label_sql(task))
    split_df = mark_holdout(
        align_columns(labelled_df, features, keep=[KEY, PROBLEM, LABEL]), KEY, by
    )
    operations = (
        Operation("mean"),
        Operation("constant", 0.0),
        *([Operation("standard")] if standardise else []),
    )
    transformed_df = apply_fitted(
        split_df,
        fit_chains(
            split_df,
            [TransformChain(name, operations) for name in features],
            by,
            "NOT is_holdout",
        ),
    )
    points_df = transformed_df.selectExpr(
        f"{KEY} AS key",
        PROBLEM,
        f"{LABEL} AS label",
        f"{array(features)} AS features",
        "is_holdout",
    )
    return points_df.where("is_holdout"), points_df.where("NOT is_holdout")
