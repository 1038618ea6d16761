"""Train one model on the pooled rows of all problems of a task, and evaluate it on the last 20% as a holdout set.

The features are the measures, with missing values imputed by their training means, and a holiday flag. Every job
saves its model and scores with the reloaded copy, so its output matches later inference with the saved model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabloom.functions.scores import METRIC_THRESHOLDS
from tabloom.models import ModelSpec, TrainedModel, resolve, train_all
from tabloom.models.catalogue import column_prefix
from tabloom.models.problem_models import Request
from tabloom.models.runs import record_runs
from tabloom.models.validation import CLASSIFICATION_METRICS, cross_validate
from tabloom.operators.execution import run_concurrently, spread, union_all
from tabloom.operators.metrics import DEFAULT_THRESHOLD
from tabloom.operators.recipes import FittedRecipe
from tabloom.operators.roc import fixed_cut_summary
from tabloom.operators.splits import DEFAULT_SEED, split_holdout
from tabloom.plans import job
from tabloom.sources.tables import (
    CLASSIFICATION,
    FEATURES,
    KEY,
    LABEL,
    MEASURES,
    REGRESSION,
    read_problems,
    read_task_rows,
    valid_label_sql,
)
from tabloom.sources.workspace import Workspace

Params = Mapping[str, Any] | None

MODEL_FEATURES = (*MEASURES, "holiday_holiday")
# One-hot encoding that produces the holiday flag. Imputation is part of each model.
PREPROCESSING_RECIPE = FittedRecipe([{"type": "onehot", "columns": ["holiday"]}], [])

BOOSTING_PRESETS = {"depth6": "XGBoost", "leaves31": "LightGBM"}
COMPARED_CLASSIFIERS = {
    "LogisticRegression": {},
    "DecisionTree": {},
    "RandomForest": {"n_estimators": 120},
}
POOLED_PROBLEM = "pooled_classification"
HARD_VOTERS = ("LogisticRegression", "DecisionTree", "RandomForest", "SVM")


@job
def fit_linear(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train an ordinary least squares regression and predict the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("LinearRegression", REGRESSION)
    )


@job
def fit_linear_nonnegative(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train a non-negative least squares regression, so that increasing a feature never lowers a prediction."""
    return _predict_holdout(
        spark,
        data_dir,
        workspace,
        resolve("LinearRegression", REGRESSION, {"positive": True}),
    )


@job
def fit_ridge(
    spark: SparkSession, data_dir: str, workspace: str | None = None, alpha: float = 1.0
) -> DataFrame:
    """Train a ridge regression and predict the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("Ridge", REGRESSION, {"alpha": alpha})
    )


@job
def fit_lasso(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    alpha: float = 0.001,
) -> DataFrame:
    """Train a lasso regression, which drops weak features, and predict the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("Lasso", REGRESSION, {"alpha": alpha})
    )


@job
def fit_logistic(
    spark: SparkSession, data_dir: str, workspace: str | None = None, c: float = 1.0
) -> DataFrame:
    """Train an L2-regularised logistic regression and score the holdout rows."""
    spec = resolve("LogisticRegression", CLASSIFICATION, {"C": c})
    return _predict_holdout(spark, data_dir, workspace, spec).drop("prediction")


@job
def fit_svm_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    kernel: str = "rbf",
) -> DataFrame:
    """Train a support-vector classifier with the rbf, linear, poly or sigmoid kernel and score the holdout rows."""
    scored_df = _predict_holdout(
        spark, data_dir, workspace, resolve("SVM", CLASSIFICATION, {"kernel": kernel})
    )
    return scored_df.withColumnRenamed("score_margin", "margin")


@job
def fit_svm_regressor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    kernel: str = "rbf",
) -> DataFrame:
    """Train a support-vector regressor with the rbf, linear, poly or sigmoid kernel and predict the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("SVM", REGRESSION, {"kernel": kernel})
    )


@job
def fit_tree_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    params: Params = None,
) -> DataFrame:
    """Train a decision tree and score the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("DecisionTree", CLASSIFICATION, params)
    )


@job
def fit_tree_regressor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    params: Params = None,
) -> DataFrame:
    """Train a regression tree and predict the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("DecisionTree", REGRESSION, params)
    )


@job
def fit_forest_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    params: Params = None,
) -> DataFrame:
    """Train a random forest and score the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("RandomForest", CLASSIFICATION, params)
    )


@job
def fit_forest_regressor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    params: Params = None,
) -> DataFrame:
    """Train a random forest and predict the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("RandomForest", REGRESSION, params)
    )


@job
def fit_gbt_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    params: Params = None,
) -> DataFrame:
    """Train gradient-boosted trees on log loss and score the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("GradientBoosting", CLASSIFICATION, params)
    )


@job
def fit_gbt_regressor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    params: Params = None,
) -> DataFrame:
    """Train gradient-boosted trees on squared loss and predict the holdout rows."""
    return _predict_holdout(
        spark, data_dir, workspace, resolve("GradientBoosting", REGRESSION, params)
    )


@job
def fit_boosting_presets(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    presets: Sequence[str] = tuple(BOOSTING_PRESETS),
    task: str = REGRESSION,
    params: Params = None,
) -> DataFrame:
    """Train the larger boosted-tree presets for either task, and return each preset's holdout predictions."""
    specs = [
        resolve(BOOSTING_PRESETS.get(preset, preset), task, params)
        for preset in presets
    ]
    models, holdout_df = _train_and_reload(
        spark, data_dir, Workspace(spark, workspace), specs
    )
    prediction_dfs = (
        _predict(model, holdout_df).select(lit(preset).alias("preset"), "*")
        for preset, model in zip(presets, models)
    )
    return union_all(prediction_dfs)


@job
def train_voting_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    members: Sequence[str] = ("LogisticRegression", "RandomForest"),
    voting: str = "soft",
) -> DataFrame:
    """Train a voting classifier, and return holdout scores for the ensemble and each member."""
    spec = resolve("Voting", CLASSIFICATION, {"members": members, "voting": voting})
    return _predict_ensemble_holdout(spark, data_dir, workspace, spec)


@job
def train_hard_voting_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    members: Sequence[str] = HARD_VOTERS,
) -> DataFrame:
    """Train a majority-vote classifier and return every vote on the holdout rows. Ties resolve to 0."""
    member_configs = [
        {"model": name, "params": COMPARED_CLASSIFIERS.get(name)} for name in members
    ]
    spec = resolve(
        "Voting", CLASSIFICATION, {"members": member_configs, "voting": "hard"}
    )
    vote_exprs = (
        f"int(score_{index} >= {DEFAULT_THRESHOLD}) AS {column_prefix(name)}_vote"
        for index, name in enumerate(members)
    )
    return _predict_holdout(spark, data_dir, workspace, spec).selectExpr(
        KEY, LABEL, *vote_exprs, "prediction"
    )


@job
def train_voting_regressor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    members: Sequence[str] = ("LinearRegression", "RandomForest"),
) -> DataFrame:
    """Train an averaging ensemble of regressors, and return holdout predictions for the ensemble and each member."""
    spec = resolve("Voting", REGRESSION, {"members": members})
    return _predict_ensemble_holdout(spark, data_dir, workspace, spec)


@job
def train_stacking_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    members: Sequence[str] = ("LogisticRegression", "DecisionTree"),
    final: str = "LogisticRegression",
) -> DataFrame:
    """Train a stacking classifier on out-of-fold member scores, and return ensemble and member holdout scores."""
    spec = resolve("Stacking", CLASSIFICATION, {"members": members, "final": final})
    return _predict_ensemble_holdout(spark, data_dir, workspace, spec)


@job
def train_stacking_regressor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    members: Sequence[str] = ("LinearRegression", "DecisionTree"),
    final: str = "LinearRegression",
) -> DataFrame:
    """Train a stacking regressor on out-of-fold predictions, and return ensemble and member holdout predictions."""
    spec = resolve("Stacking", REGRESSION, {"members": members, "final": final})
    return _predict_ensemble_holdout(spark, data_dir, workspace, spec)


@job
def cross_validate_regression(
    spark: SparkSession,
    data_dir: str,
    model: str = "LinearRegression",
    folds: int = 5,
    shuffle: bool = True,
    seed: int = DEFAULT_SEED,
    problems: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate a regression model's R-squared by cross-validation on all or selected problems."""
    pooled_df = read_pooled_rows(spark, data_dir, REGRESSION, problems)
    scores_df = cross_validate(
        pooled_df,
        resolve(model, REGRESSION),
        MODEL_FEATURES,
        ["r2"],
        folds,
        shuffle,
        seed,
    )
    return scores_df.selectExpr(
        "fold",
        "n_train",
        "n_test",
        "score AS r2",
        "mean_score AS mean_r2",
        "sd_score AS sd_r2",
    )


@job
def cross_validate_classification(
    spark: SparkSession,
    data_dir: str,
    model: str = "LogisticRegression",
    metrics: Sequence[str] = CLASSIFICATION_METRICS,
    folds: int = 5,
    shuffle: bool = True,
    seed: int = DEFAULT_SEED,
    problems: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate a classifier's accuracy, F1 and ROC AUC by stratified cross-validation on all or selected problems."""
    pooled_df = read_pooled_rows(spark, data_dir, CLASSIFICATION, problems)
    scores_df = cross_validate(
        pooled_df,
        resolve(model, CLASSIFICATION),
        MODEL_FEATURES,
        metrics,
        folds,
        shuffle,
        seed,
    )
    return scores_df.select(
        "fold", "metric", "n_test", "n_positive", "score", "mean_score", "sd_score"
    )


@job
def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    models: Mapping[str, Mapping[str, Any]] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Train several classifiers on the same split, rank them by holdout accuracy and record a run card for each."""
    store = Workspace(spark, workspace)
    specs = [
        resolve(name, CLASSIFICATION, params)
        for name, params in (models or COMPARED_CLASSIFIERS).items()
    ]
    trained_models, holdout_df = _train_and_reload(spark, data_dir, store, specs)
    scored_df = union_all(
        model.transform(holdout_df).selectExpr(f"{index} AS model_no", LABEL, "score")
        for index, model in enumerate(trained_models)
    )
    metrics_df = fixed_cut_summary(scored_df, LABEL, "score", ["model_no"]).selectExpr(
        "*",
        "'accuracy' AS metric",
        "accuracy AS score",
        f"accuracy >= {METRIC_THRESHOLDS['accuracy']}D AS passed",
        "to_json(struct(f1, auc, n_positive + n_negative AS public_rows)) AS extras",
    )
    runs = [
        Request(
            POOLED_PROBLEM, model.spec, model.fills, model.n_rows, PREPROCESSING_RECIPE
        )
        for model in trained_models
    ]
    split_size_exprs = ["n_rows AS n_train", "n_positive + n_negative AS n_holdout"]
    rank_sql = "row_number() OVER (PARTITION BY problem ORDER BY accuracy DESC, model) AS model_rank"
    runs_df = record_runs(
        store, runs, metrics_df, read_problems(spark, data_dir), run_id
    )
    return runs_df.selectExpr(
        "model", *split_size_exprs, "accuracy", "f1", "auc", "passed", rank_sql
    )


def read_pooled_rows(
    spark: SparkSession, data_dir: str, task: str, problems: Sequence[str] | None = None
) -> DataFrame:
    """Return the key, features and label of every labelled observation for one task."""
    return (
        read_task_rows(spark, data_dir, task, problems)
        .where(valid_label_sql(task))
        .select(KEY, *FEATURES, LABEL)
    )


def _train_and_reload(
    spark: SparkSession, data_dir: str, store: Workspace, specs: Sequence[ModelSpec]
) -> tuple[list[TrainedModel], DataFrame]:
    train_df, holdout_df = split_holdout(
        read_pooled_rows(spark, data_dir, specs[0].task), KEY
    )

    def save_and_reload(model: TrainedModel) -> TrainedModel:
        model.save(spark, store.model_path(model.spec.name))
        return TrainedModel.load(spark, store.model_path(model.spec.name))

    models = run_concurrently(
        spark, save_and_reload, train_all(train_df, specs, MODEL_FEATURES)
    )
    return models, (
        holdout_df if all(spec.is_linear for spec in specs) else spread(holdout_df, KEY)
    )


def _predict(model: TrainedModel, df: DataFrame) -> DataFrame:
    return model.transform(df).drop(*FEATURES)


def _predict_holdout(
    spark: SparkSession, data_dir: str, workspace: str | None, spec: ModelSpec
) -> DataFrame:
    (model,), holdout_df = _train_and_reload(
        spark, data_dir, Workspace(spark, workspace), [spec]
    )
    return _predict(model, holdout_df)


def _predict_ensemble_holdout(
    spark: SparkSession, data_dir: str, workspace: str | None, spec: ModelSpec
) -> DataFrame:
    output_col, ensemble_cols = (
        ("prediction", ["prediction"])
        if spec.task == REGRESSION
        else ("score", ["score", "prediction"])
    )
    member_cols = [
        col(f"{output_col}_{index}").alias(f"{column_prefix(name)}_{output_col}")
        for index, name in enumerate(spec.params["members"])
    ]
    return _predict_holdout(spark, data_dir, workspace, spec).select(
        KEY, LABEL, *member_cols, *ensemble_cols
    )
