"""Train, evaluate and record models for each problem."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.functions.sql import to_columns
from tabloom.models.catalogue import DEFAULT_MODELS, resolve
from tabloom.models.problem_models import Request, apply_models, describe
from tabloom.models.registry import ModelRegistry
from tabloom.models.runs import record_runs
from tabloom.models.validation import evaluate, ridge_path
from tabloom.operators.columns import feature_means
from tabloom.operators.execution import checkpoint, collect_small, local_table
from tabloom.operators.metrics import DEFAULT_THRESHOLD, compute_confusion_counts
from tabloom.plans import job
from tabloom.plans.pooled import MODEL_FEATURES, PREPROCESSING_RECIPE
from tabloom.plans.problem_tables import score_raw, tails
from tabloom.sources.tables import (
    CLASSIFICATION,
    KEY,
    LABEL,
    PROBLEM,
    REGRESSION,
    read_observations,
    read_problems,
    read_task_rows,
    require_label,
    valid_label_sql,
)
from tabloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

RIDGE_ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)


@job
def train_evaluate_regression(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    problems: Sequence[str] | None = None,
    params: Mapping[str, Any] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """For each regression problem: impute, encode, fit a least-squares model, save, evaluate and record a run card.

    The model is fitted on all labelled rows and evaluated on the last 20% of them, so the metrics are in-sample and do
    not measure generalisation. R-squared is null for a single evaluation row, and 1 or 0 if those labels are constant.
    """
    metrics_df = _train_baseline(
        spark,
        data_dir,
        Workspace(spark, workspace),
        REGRESSION,
        problems,
        params,
        run_id,
    )
    return metrics_df.selectExpr(
        PROBLEM, "n_rows", "n_cases AS n_tail", "score AS r2", "mae", "rmse", "passed"
    )


@job
def train_evaluate_classification(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    problems: Sequence[str] | None = None,
    params: Mapping[str, Any] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """For each classification problem: impute, encode, fit a logistic model, save, tune its threshold and record a card.

    The model is fitted on all labelled rows and evaluated on the last 20% of them. Problems that do not contain both
    classes are skipped.
    """
    metrics_df = _train_baseline(
        spark,
        data_dir,
        Workspace(spark, workspace),
        CLASSIFICATION,
        problems,
        params,
        run_id,
    )
    return metrics_df.selectExpr(
        PROBLEM,
        "n_rows",
        "n_cases AS n_tail",
        "auc",
        "best_threshold",
        "accuracy",
        "passed",
    )


@job
def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    problem: str,
    model: str,
    cut: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate a saved model against the passing score on the last 20% of its problem's rows.

    Rows are preprocessed as they were in training. A classifier is evaluated at its best threshold, and ``at_cut``
    holds its confusion matrix counts at threshold ``cut``. Raises an error if the model has not been trained.
    """
    saved_model = ModelRegistry(Workspace(spark, workspace)).require(problem, model)
    task = saved_model.request.spec.task
    outputs_df = score_raw(read_observations(spark, data_dir), [saved_model], tails)
    scored_df = checkpoint(outputs_df.withColumnRenamed("output", "score"))
    metrics_df = evaluate(scored_df, task, ["model_no"])
    if task == CLASSIFICATION:
        confusion_df = compute_confusion_counts(
            scored_df, LABEL, "score", ["model_no"], cut
        )
        metrics_df = metrics_df.join(
            confusion_df.selectExpr("model_no", "struct(tp, fp, fn, tn) AS at_cut"),
            "model_no",
        )
    return describe(metrics_df, [saved_model.request]).select(
        PROBLEM, "model", *metrics_df.columns[1:]
    )


@job
def holdout_outputs(
    spark: SparkSession, data_dir: str, workspace: str, problem: str, model: str
) -> DataFrame:
    """Return a saved model's predictions on the last 20% of its problem's rows, in the ``model_outputs`` schema.

    When saved under that name, they are the input to every monitoring job (ROC curve, threshold search, etc.).
    """
    saved_model = ModelRegistry(Workspace(spark, workspace)).require(problem, model)
    scored_df = score_raw(read_observations(spark, data_dir), [saved_model], tails)
    case_exprs = [
        f"{KEY} AS case_id",
        "model",
        PROBLEM,
        "task",
        "localtimestamp() AS scored_at",
        LABEL,
    ]
    probability_expr = f"IF(task = '{REGRESSION}', NULL, output) AS probability"
    return scored_df.selectExpr(
        *case_exprs, probability_expr, "double(NULL) AS margin", "prediction"
    )


@job
def select_ridge_by_cv(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = RIDGE_ALPHAS,
    folds: int = 5,
) -> DataFrame:
    """Select each regression problem's ridge penalty by cross-validation on contiguous folds."""
    return ridge_path(
        read_task_rows(spark, data_dir, REGRESSION), MODEL_FEATURES, alphas, folds
    )


def _train_baseline(
    spark: SparkSession,
    data_dir: str,
    store: Workspace,
    task: str,
    problems: Sequence[str] | None,
    params: Mapping[str, Any] | None,
    run_id: str | None,
) -> DataFrame:
    spec = resolve(DEFAULT_MODELS[task], task, params)
    require_label(spark, data_dir)
    df = read_task_rows(spark, data_dir, task, problems)
    means_expr = f"{feature_means(df, MODEL_FEATURES)} AS means"
    agg_exprs = to_columns(
        ["count(*) AS n_rows", f"min({LABEL}) < max({LABEL}) AS varied", means_expr]
    )
    stats = collect_small(
        df.groupBy(PROBLEM, expr(f"{valid_label_sql(task)} AS usable")).agg(*agg_exprs),
        "problems",
    )
    _report_invalid_labels(store, stats)
    requests = [
        Request(
            row[PROBLEM],
            spec,
            dict(zip(MODEL_FEATURES, row["means"])),
            row["n_rows"],
            PREPROCESSING_RECIPE,
        )
        for row in stats
        if row["usable"] and (row["varied"] or task == REGRESSION)
    ]
    scored_df = apply_models(
        tails(df, requests), ModelRegistry(store).train(df, requests)
    )
    metrics_df = evaluate(
        scored_df.withColumnRenamed("output", "score"), task, ["model_no"]
    )
    return record_runs(
        store, requests, metrics_df, read_problems(spark, data_dir), run_id
    )


def _report_invalid_labels(
    store: Workspace, stats: Sequence[Mapping[str, Any]]
) -> None:
    """Upsert each problem's count of rows excluded for an invalid label, and log the total."""
    totals = Counter()
    invalid_counts = Counter(
        {row[PROBLEM]: row["n_rows"] for row in stats if not row["usable"]}
    )
    for row in stats:
        totals[row[PROBLEM]] += row["n_rows"]
    report_rows = (
        (problem, total, invalid_counts[problem]) for problem, total in totals.items()
    )
    schema = "problem STRING, n_rows BIGINT, n_left_out BIGINT"
    store.table("label_report").upsert(
        local_table(store.spark, report_rows, schema).coalesce(1)
    )
    log.info("%d rows have no usable label and are left out", invalid_counts.total())
