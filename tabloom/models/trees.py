"""Decision trees, random forests and gradient-boosted trees.

Ensembles of shallow trees are trained by :mod:`tabloom.models.binned_trees`; single and deep trees by MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from tabloom.functions.scores import class_score
from tabloom.models.binned_trees import (
    TreeParams,
    fit_boosted_trees,
    grow_deep_forest,
    grow_forest,
)
from tabloom.models.predictor import Examples, Predictor
from tabloom.session import ensure_checkpoint_dir

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
# Deep forests use one task per FOREST_TASK_ROWS rows; small tables are still split into up to SMALL_TASKS tasks.
FOREST_TASK_ROWS = 250_000
SMALL_TASK_ROWS = 1_200
SMALL_TASKS = 8


@dataclass(frozen=True)
class TreePredictor(Predictor):
    """A fitted MLlib tree model."""

    model: Model
    classifying: bool
    compact = False

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        scored_df = self.model.transform(
            rows.withColumn("_vector", array_to_vector("features"))
        )
        prediction = (
            class_score(vector_to_array("_probabilities"))
            if self.classifying
            else col("_value")
        )
        return scored_df.withColumn(output, explode(array(prediction))).drop(
            "_vector", "_value", "_votes", "_probabilities"
        )

    def _save_state(self, folder: str) -> dict[str, Any]:
        self.model.save(f"{folder}/trees")
        return {
            "model_class": type(self.model).__name__,
            "classifying": self.classifying,
        }

    @classmethod
    def _load_state(
        cls, spark: SparkSession, folder: str, state: Mapping[str, Any]
    ) -> Self:
        model_class = getattr(
            classification if state["classifying"] else regression, state["model_class"]
        )
        return cls(model_class.load(f"{folder}/trees"), state["classifying"])


def fit_tree(examples: Examples, params: Mapping[str, Any]) -> Predictor:
    """Fit a decision tree using Gini impurity or variance reduction."""
    estimator_class = (
        classification.DecisionTreeClassifier
        if examples.classifying
        else regression.DecisionTreeRegressor
    )
    return _fit(estimator_class, examples, params)


def fit_forest(examples: Examples, params: Mapping[str, Any]) -> Predictor:
    """Fit a random forest on bootstrap samples. Classifiers consider sqrt(n_features) per split, regressors all."""
    estimator_class = (
        classification.RandomForestClassifier
        if examples.classifying
        else regression.RandomForestRegressor
    )
    subset_strategy = "sqrt" if examples.classifying else "all"
    return _fit(
        estimator_class,
        examples,
        params,
        numTrees=params["n_estimators"],
        featureSubsetStrategy=subset_strategy,
    )


def fit_boosting(examples: Examples, params: Mapping[str, Any]) -> Predictor:
    """Fit gradient-boosted trees using log loss or squared loss."""
    estimator_class = (
        classification.GBTClassifier
        if examples.classifying
        else regression.GBTRegressor
    )
    # MLlib's squared loss gradient is twice the residual, so halve the learning rate to compensate.
    step_size = params["learning_rate"] / (1 if examples.classifying else 2)
    ensure_checkpoint_dir(examples.rows.sparkSession)
    return _fit(
        estimator_class,
        examples,
        params,
        maxIter=params["n_estimators"],
        stepSize=step_size,
    )


def _fit(
    kind: type[Estimator],
    examples: Examples,
    params: Mapping[str, Any],
    **settings: Any,
) -> Predictor:
    tree_params = TreeParams(
        params["max_depth"],
        math.ceil(params["min_samples_split"] / 2),
        params["random_state"],
    )
    if "maxIter" in settings and tree_params.suits(examples):
        return fit_boosted_trees(
            examples, tree_params, settings["maxIter"], settings["stepSize"]
        )
    if "numTrees" in settings:
        max_features = {
            "sqrt": math.ceil(math.sqrt(examples.width)),
            "all": examples.width,
        }[settings["featureSubsetStrategy"]]
        if tree_params.needs_branches(examples):
            return grow_deep_forest(
                examples, tree_params, settings["numTrees"], max_features
            )
        if tree_params.suits(examples):
            return grow_forest(
                examples, tree_params, settings["numTrees"], max_features
            )
    return _fit_with_mllib(
        kind,
        _partition_and_sort_by_key(examples) if "numTrees" in settings else examples,
        tree_params,
        **settings,
    )


def _partition_and_sort_by_key(examples: Examples) -> Examples:
    """Make partitioning and row order deterministic, since MLlib's bootstrap sampling depends on both."""
    n_rows = examples.rows.count()
    n_partitions = max(
        math.ceil(n_rows / FOREST_TASK_ROWS),
        min(math.ceil(n_rows / SMALL_TASK_ROWS), SMALL_TASKS),
    )
    return replace(
        examples,
        rows=examples.rows.repartition(n_partitions, "key").sortWithinPartitions("key"),
    )


def _fit_with_mllib(
    kind: type[Estimator], examples: Examples, growth: TreeParams, **settings: Any
) -> TreePredictor:
    estimator = kind(
        featuresCol="_vector",
        predictionCol="_value",
        maxDepth=growth.depth,
        minInstancesPerNode=growth.min_leaf_rows,
        seed=growth.seed,
        **settings,
    )
    if examples.classifying:
        estimator.setProbabilityCol("_probabilities").setRawPredictionCol("_votes")
    # Declaring class and feature counts saves MLlib a pass, and keeps both classes if the training data has only one.
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": 2}} if examples.classifying else {}
    )
    training_df = examples.rows.select(
        col("label").alias("label", metadata=label_metadata),
        array_to_vector("features").alias(
            "_vector", metadata={"ml_attr": {"num_attrs": examples.width}}
        ),
    )
    return TreePredictor(estimator.fit(training_df), examples.classifying)
