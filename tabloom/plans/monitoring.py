"""Evaluate and ensemble deployed models from the ``model_outputs`` prediction log. Duplicates are counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.functions.scores import (
    METRIC_ALIASES,
    METRIC_THRESHOLDS,
    confusion_matrix_metric,
)
from tabloom.functions.sql import literal_map
from tabloom.operators import metrics, roc, voting
from tabloom.plans import job
from tabloom.sources.tables import (
    CLASSIFICATION,
    LABEL,
    PROBLEM,
    REGRESSION,
    select_classifier_outputs,
    read_table,
    select_regressor_outputs,
)

MODEL_KEYS = [PROBLEM, "model"]


@job
def positive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every classifier's output to a [0, 1] score, whether it logs a probability, margin or class label."""
    return _read_classifier_outputs(spark, data_dir)


@job
def combine_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the classifiers' predictions for each case by soft and hard voting."""
    outputs_df = select_classifier_outputs(
        read_table(spark, data_dir, "model_outputs"), "score", "prediction"
    )
    return voting.vote(outputs_df, "case_id", "score", "prediction")


@job
def ensemble_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the regressors' predictions for each case."""
    return voting.average_predictions(
        select_regressor_outputs(
            read_table(spark, data_dir, "model_outputs"), "prediction"
        ),
        "case_id",
        "prediction",
    )


@job
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the R-squared, mean absolute error and root mean squared error of every regression model."""
    return metrics.compute_regression_metrics(
        _read_regressor_outputs(spark, data_dir), LABEL, "prediction", MODEL_KEYS
    ).drop("constant_label")


@job
def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points and shared axis range for each regression model's actual vs. predicted plot."""
    return metrics.with_axis_range(
        _read_regressor_outputs(spark, data_dir), LABEL, "prediction", MODEL_KEYS
    )


@job
def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = metrics.DEFAULT_THRESHOLD
) -> DataFrame:
    """Return every classifier's confusion matrix at the given threshold, in long format for a heatmap."""
    return metrics.unpivot_confusion_counts(
        metrics.compute_confusion_counts(
            _read_classifier_outputs(spark, data_dir),
            LABEL,
            "score",
            MODEL_KEYS,
            threshold,
        ),
        MODEL_KEYS,
    )


@job
def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = metrics.DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the confusion counts, accuracy and F-scores of every classifier."""
    metric_by_column = {
        "accuracy": "accuracy",
        "f1": "f1",
        "f_half": "f0.5",
        "f2": "f2",
    }
    counts_df = metrics.compute_confusion_counts(
        _read_classifier_outputs(spark, data_dir), LABEL, "score", MODEL_KEYS, threshold
    )
    return counts_df.withColumns(
        {
            column: confusion_matrix_metric(metric)
            for column, metric in metric_by_column.items()
        }
    )


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve of every classifier, without redundant points."""
    return roc.roc_points(
        _read_classifier_outputs(spark, data_dir), LABEL, "score", MODEL_KEYS
    )


@job
def roc_auc_youden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every classifier's exact ROC AUC and best threshold by Youden's J, if both classes are present."""
    rate_exprs = (
        f"IF(auc IS NULL, NULL, {name}) AS {name}"
        for name in ("tpr", "fpr", "accuracy")
    )
    summary_df = roc.youden_summary(
        _read_classifier_outputs(spark, data_dir), LABEL, "score", MODEL_KEYS
    )
    return summary_df.selectExpr(
        *MODEL_KEYS, "n_positive", "n_negative", "auc", "best_threshold", *rate_exprs
    )


@job
def threshold_search(
    spark: SparkSession,
    data_dir: str,
    objectives: Sequence[str] = ("accuracy", "f1", "f0.5", "f2"),
    steps: int = 101,
) -> DataFrame:
    """Search a uniform grid for every classifier's best threshold, by accuracy or any F-score."""
    return metrics.grid_search_thresholds(
        _read_classifier_outputs(spark, data_dir),
        LABEL,
        "score",
        objectives,
        MODEL_KEYS,
        steps,
    )


@job
def evaluate_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every model on its problem's metric and check the score against that metric's pass threshold.

    Regressors always use R-squared. Classifiers fall back to accuracy if the problem's metric is neither F1 nor
    ROC AUC, or if it is ROC AUC and only one class is present, which leaves it undefined.
    """
    canonical_metric_sql = f"coalesce(try_element_at({literal_map(METRIC_ALIASES)}, lower(metric)), lower(metric)) AS asked"
    effective_metric_sql = "CASE WHEN asked = 'f1' OR asked = 'roc_auc' AND auc IS NOT NULL THEN asked ELSE 'accuracy' END"
    classifiers_df = (
        roc.fixed_cut_summary(
            _read_classifier_outputs(spark, data_dir), LABEL, "score", MODEL_KEYS
        )
        .join(
            read_table(spark, data_dir, "problems").selectExpr(
                PROBLEM, canonical_metric_sql
            ),
            PROBLEM,
            "left",
        )
        .withColumn("metric", expr(effective_metric_sql))
        .selectExpr(
            *MODEL_KEYS,
            f"'{CLASSIFICATION}' AS task",
            "metric",
            "n_positive + n_negative AS n_cases",
            "CASE metric WHEN 'f1' THEN f1 WHEN 'roc_auc' THEN auc ELSE accuracy END AS score",
        )
    )
    regressors_df = regression_metrics(spark, data_dir).selectExpr(
        *MODEL_KEYS,
        f"'{REGRESSION}' AS task",
        "'r2' AS metric",
        "n_cases",
        "r2 AS score",
    )
    return classifiers_df.unionByName(regressors_df).withColumn(
        "passed", expr(f"score >= {literal_map(METRIC_THRESHOLDS)}[metric]")
    )


def _read_classifier_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_classifier_outputs(
        read_table(spark, data_dir, "model_outputs"), PROBLEM, LABEL, "score"
    )


def _read_regressor_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_regressor_outputs(
        read_table(spark, data_dir, "model_outputs"), PROBLEM, LABEL, "prediction"
    )
