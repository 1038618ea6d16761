"""Test the pooled jobs: compare linear models with NumPy and evaluate the others on holdout metrics."""

import shutil

import numpy as np
import pytest

from tabloom.models import TrainedModel, trees
from tabloom.plans import pooled
from tabloom.sources.tables import read_observations
from tabloom.sources.workspace import Workspace
from tests.support import (
    auc,
    build_design_matrix,
    read_labelled_rows,
    least_squares,
    logistic,
    r2,
    sample_dir,
    sigmoid,
    split_train_holdout,
)


class HoldoutBaseline:
    """Train/holdout split for a task, with the holdout output of a baseline linear model."""

    def __init__(self, task: str) -> None:
        self.folder = sample_dir("sf0.01")
        self.rows = read_labelled_rows(self.folder, task)
        training, self.holdout = split_train_holdout(self.rows)
        self.x, self.y, self.unseen = (
            build_design_matrix(training, training),
            training.y.to_numpy(),
            build_design_matrix(self.holdout, training),
        )
        intercept, weights = (least_squares if task == "regression" else logistic)(
            self.x, self.y
        )
        self.linear = intercept + self.unseen @ weights

    def run(self, spark, job, **options):
        result = job(spark, self.folder, **options).toPandas().sort_values("row_id")
        assert (
            result[["row_id", "y"]].to_numpy().tolist()
            == self.holdout[["row_id", "y"]].to_numpy().tolist()
        )
        return result


@pytest.fixture(scope="module")
def regression():
    return HoldoutBaseline("regression")


@pytest.fixture(scope="module")
def classification():
    return HoldoutBaseline("classification")


@pytest.mark.parametrize(
    ("job", "alpha"), [(pooled.fit_linear, 0.0), (pooled.fit_ridge, 1.0)]
)
def test_least_squares_and_ridge_match_numpy(spark, regression, job, alpha):
    intercept, weights = least_squares(regression.x, regression.y, alpha)
    np.testing.assert_allclose(
        regression.run(spark, job).prediction,
        intercept + regression.unseen @ weights,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("job", "name", "alpha"),
    [
        (pooled.fit_lasso, "Lasso", 0.001),
        (pooled.fit_linear_nonnegative, "LinearRegression", 0),
    ],
)
def test_saved_sparse_models_satisfy_kkt_conditions(
    spark, regression, workspace, job, name, alpha
):
    result = regression.run(spark, job, workspace=workspace)
    intercept, *weights = TrainedModel.load(
        spark, Workspace(spark, workspace).model_path(name)
    ).predictor.coefficients
    np.testing.assert_allclose(
        result.prediction, intercept + regression.unseen @ weights, atol=1e-9
    )
    residuals = regression.y - intercept - regression.x @ weights
    neg_gradients = regression.x.T @ residuals / len(residuals)
    active = np.array(weights) != 0
    assert (
        abs(residuals.mean()) < 1e-10
        and not active.all()
        and (alpha or min(weights) >= 0)
    )
    np.testing.assert_allclose(
        neg_gradients[active], alpha * np.sign(weights)[active], atol=1e-9
    )
    assert (
        (np.abs(neg_gradients) if alpha else neg_gradients)[~active] <= alpha + 1e-9
    ).all()


def test_logistic_regression_converges(spark, classification):
    np.testing.assert_allclose(
        classification.run(spark, pooled.fit_logistic).score,
        sigmoid(classification.linear),
        atol=1e-8,
    )


@pytest.mark.parametrize(
    ("job", "options", "allowed_loss"),
    [
        (pooled.fit_tree_regressor, {}, 1),
        (pooled.fit_svm_regressor, {}, 1),
        (pooled.fit_forest_regressor, {"params": {"n_estimators": 15}}, 0.05),
        (pooled.fit_gbt_regressor, {"params": {"n_estimators": 15}}, 0.05),
        (
            pooled.fit_boosting_presets,
            {"presets": ["leaves31"], "params": {"n_estimators": 5}},
            1,
        ),
        (
            pooled.train_voting_regressor,
            {"members": ["LinearRegression", "DecisionTree"]},
            0.05,
        ),
        (pooled.train_stacking_regressor, {}, 0.05),
    ],
)
def test_regressors_meet_holdout_thresholds(
    spark, regression, job, options, allowed_loss
):
    result = regression.run(spark, job, **options)
    assert r2(result.y, result.prediction) >= max(
        0.5, r2(result.y, regression.linear) - allowed_loss
    )
    if "linear_prediction" in result:
        np.testing.assert_allclose(
            result.linear_prediction, regression.linear, atol=1e-9
        )
        assert_linear_in(
            result[["linear_prediction", "tree_prediction"]].to_numpy(),
            result.prediction.to_numpy(),
        )


@pytest.mark.parametrize(
    ("job", "options", "allowed_loss"),
    [
        (pooled.fit_tree_classifier, {}, 1),
        (pooled.fit_svm_classifier, {}, 1),
        (pooled.fit_forest_classifier, {"params": {"n_estimators": 15}}, 0.05),
        (pooled.fit_gbt_classifier, {"params": {"n_estimators": 15}}, 0.05),
        (
            pooled.train_voting_classifier,
            {"members": ["LogisticRegression", "DecisionTree"]},
            0.05,
        ),
        (pooled.train_stacking_classifier, {}, 0.05),
    ],
)
def test_classifiers_meet_holdout_thresholds(
    spark, classification, job, options, allowed_loss
):
    result = classification.run(spark, job, **options)
    assert (
        result.score.between(0, 1).all()
        and (result.prediction == (result.score >= 0.5)).all()
    )
    assert (result.prediction == result.y).mean() >= 0.7
    assert auc(result.y, result.score) >= max(
        0.75, auc(result.y, classification.linear) - allowed_loss
    )
    if job is pooled.fit_tree_classifier:
        assert 8 < result.score.nunique() <= 64
    if job is pooled.train_voting_classifier:
        np.testing.assert_allclose(
            result.score,
            (sigmoid(classification.linear) + result.tree_score) / 2,
            atol=1e-8,
        )
    if job is pooled.train_stacking_classifier:
        assert_linear_in(
            result[["logistic_score", "tree_score"]].to_numpy(),
            np.log(result.score / (1 - result.score)).to_numpy(),
        )


@pytest.fixture
def asked_of_mllib(monkeypatch):
    """Record the tree count and depth requested from MLlib, but train only two trees per ensemble."""
    requested_sizes, original_fit = [], trees._fit

    def fit_with_two_trees(estimator_cls, train_df, params, **kwargs):
        overrides = {name: 2 for name in ("numTrees", "maxIter") if name in kwargs}
        requested_sizes.append(
            (max([1, *map(kwargs.get, overrides)]), params["max_depth"])
        )
        return original_fit(estimator_cls, train_df, params, **kwargs | overrides)

    monkeypatch.setattr(trees, "_fit", fit_with_two_trees)
    return requested_sizes


@pytest.mark.parametrize(
    ("job", "sizes", "columns"),
    [
        (pooled.fit_forest_classifier, [(200, 8)], ["score"]),
        (pooled.fit_forest_regressor, [(200, 8)], []),
        (pooled.fit_gbt_classifier, [(150, 3)], ["score"]),
        (pooled.fit_gbt_regressor, [(150, 3)], []),
        (pooled.fit_boosting_presets, [(300, 5), (300, 6)], ["preset"]),
        (
            pooled.train_voting_classifier,
            [(200, 8)],
            ["logistic_score", "forest_score"],
        ),
        (
            pooled.train_voting_regressor,
            [(200, 8)],
            ["linear_prediction", "forest_prediction"],
        ),
        (pooled.compare_classifiers, [(1, 6), (120, 8)], []),
    ],
)
def test_default_ensembles_request_expected_tree_count_and_depth(
    spark, asked_of_mllib, job, sizes, columns
):
    result = job(spark, sample_dir("sf0.001")).toPandas()
    assert sorted(asked_of_mllib) == sizes and set(columns) <= set(result)
    assert "preset" not in result or set(result.preset) == {"depth6", "leaves31"}


def test_hard_voting_requires_strict_majority(spark, classification, asked_of_mllib):
    result = classification.run(spark, pooled.train_hard_voting_classifier)
    votes = result[["logistic_vote", "tree_vote", "forest_vote", "svm_vote"]]
    assert sorted(asked_of_mllib) == [(1, 6), (120, 8)]
    assert (votes.sum(axis=1) == 2).any() and (
        result.prediction == (votes.sum(axis=1) > 2)
    ).all()
    assert (votes.logistic_vote == (classification.linear >= 0)).all()
    assert votes.eq(result.y, axis=0).mean().min() >= 0.7


@pytest.mark.parametrize("job", [pooled.fit_tree_classifier, pooled.fit_svm_classifier])
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, job):
    source_dir = sample_dir("sf0.001")
    before = job(spark, source_dir).toPandas().sort_values("row_id")
    shutil.copy(f"{source_dir}/problems.parquet", tmp_path)
    flip_expr = f"IF(row_id >= {before.row_id.min()} AND y IN (0, 1), 1 - y, y) AS y"
    flipped_df = read_observations(spark, source_dir).selectExpr(
        "* EXCEPT (y)", flip_expr
    )
    flipped_df.write.parquet(f"{tmp_path}/observations.parquet")
    after = job(spark, str(tmp_path)).toPandas().sort_values("row_id")
    np.testing.assert_allclose(
        after[["y", "score"]], np.column_stack([1 - before.y, before.score]), atol=1e-9
    )


def assert_linear_in(inputs, output):
    intercept, weights = least_squares(inputs, output)
    np.testing.assert_allclose(output, intercept + inputs @ weights, atol=1e-9)


def test_cross_validation_metrics_are_close_to_full_data_fit(
    spark, regression, classification
):
    folds = (
        pooled.cross_validate_regression(spark, regression.folder)
        .toPandas()
        .sort_values("fold")
    )
    x, y = (
        build_design_matrix(regression.rows, regression.rows),
        regression.rows.y.to_numpy(),
    )
    intercept, weights = least_squares(x, y)
    assert folds.n_test.tolist() == [len(part) for part in np.array_split(y, 5)]
    assert set(folds.n_train + folds.n_test) == {len(y)}
    np.testing.assert_allclose(
        folds[["mean_r2", "sd_r2"]], [[folds.r2.mean(), folds.r2.std(ddof=0)]] * 5
    )
    assert 0 < r2(y, intercept + x @ weights) - folds.r2.mean() < 0.02

    scores = pooled.cross_validate_classification(
        spark, classification.folder
    ).toPandas()
    x, y = (
        build_design_matrix(classification.rows, classification.rows),
        classification.rows.y.to_numpy(),
    )
    intercept, weights = logistic(x, y)
    predicted = intercept + x @ weights >= 0
    full_data_metrics = {
        "accuracy": (predicted == y).mean(),
        "f1": 2 * y[predicted].sum() / (y.sum() + predicted.sum()),
        "roc_auc": auc(y, x @ weights),
    }
    assert (
        len(scores) == 15
        and np.ptp(scores.n_positive) <= 1
        and np.ptp(scores.n_test - scores.n_positive) <= 1
    )
    np.testing.assert_allclose(
        scores.mean_score, scores.metric.map(full_data_metrics), atol=0.01
    )


def test_compared_classifiers_are_ranked_saved_and_recorded(
    spark, classification, workspace
):
    models = {"LogisticRegression": {}, "DecisionTree": {"max_depth": 2}}
    result = (
        pooled.compare_classifiers(spark, classification.folder, workspace, models)
        .toPandas()
        .set_index("model")
    )
    assert result.auc["LogisticRegression"] == pytest.approx(
        auc(classification.holdout.y, classification.linear)
    )
    assert result.model_rank.tolist() == result.accuracy.rank(ascending=False).tolist()
    assert set(zip(result.n_train, result.n_holdout)) == {
        (len(classification.y), len(classification.holdout))
    }
    store = Workspace(spark, workspace)
    assert (
        dict(store.table("runs").read().select("model", "score").collect())
        == result.accuracy.to_dict()
    )
    assert (
        tuple(TrainedModel.load(spark, store.model_path("DecisionTree")).fills)
        == pooled.MODEL_FEATURES
    )
