import json
import shutil

import numpy as np
import pandas as pd
import pytest

from tabloom.plans import cards, recipes, rollback, training
from tabloom.sources.tables import MEASURES
from tabloom.sources.workspace import Workspace
from tests.step_by_step import processed
from tests.support import (
    assert_same_rows,
    auc,
    build_design_matrix,
    read_labelled_rows,
    least_squares,
    logistic,
    observations,
    r2,
    read_valid_cards,
    collect_rows,
    sigmoid,
)


def test_regression_saves_one_least_squares_model_and_card_per_problem(
    spark, data_dir, workspace
):
    expected = []
    for problem, rows in read_labelled_rows(data_dir, "regression").groupby("problem"):
        x = build_design_matrix(rows, rows)
        y = rows.y.to_numpy()
        n_eval = max(1, len(rows) // 5)
        intercept, weights = least_squares(x, y)
        y_true = y[-n_eval:]
        y_pred = intercept + x[-n_eval:] @ weights
        errors = np.abs(y_true - y_pred)
        score = (
            None
            if n_eval == 1
            else r2(y_true, y_pred) if np.ptp(y_true) else float(errors.max() < 1e-9)
        )
        expected.append(
            (
                problem,
                len(y),
                n_eval,
                score,
                errors.mean(),
                np.sqrt((errors**2).mean()),
                bool(score and score >= 0.5),
            )
        )
    for _ in range(2):
        result = training.train_evaluate_regression(
            spark, data_dir, workspace, run_id="restarted"
        )
        assert_same_rows(collect_rows(result), expected)

    store = Workspace(spark, workspace)
    runs_df = store.table("runs").read().select("problem", "score", "passed")
    assert_same_rows(
        collect_rows(runs_df), [(row[0], row[3], row[6]) for row in expected]
    )
    assert store.table("problem_models").read().count() == len(expected)
    n_unlabelled = observations(data_dir).query("task == 'regression'").y.isna().sum()
    assert (
        store.table("label_report").read().selectExpr("sum(n_left_out)").first()[0]
        == n_unlabelled
    )


def test_classification_converges_for_each_problem_with_both_classes(spark, data_dir):
    expected = []
    for problem, rows in read_labelled_rows(data_dir, "classification").groupby(
        "problem"
    ):
        if rows.y.nunique() < 2:
            continue
        x = build_design_matrix(rows, rows)
        n_eval = max(1, len(rows) // 5)
        intercept, weights = logistic(x, rows.y.to_numpy())
        y, scores = rows.y.to_numpy()[-n_eval:], sigmoid(
            intercept + x[-n_eval:] @ weights
        )
        gain, threshold = max(
            (
                y[scores >= cutoff].sum() * (1 - y).sum()
                - (1 - y)[scores >= cutoff].sum() * y.sum(),
                cutoff,
            )
            for cutoff in scores
        )
        accuracy = ((scores >= (threshold if gain > 0 else 2)) == y).mean()
        roc_auc = auc(y, scores) if np.ptp(y) else None
        expected.append(
            (
                problem,
                len(rows),
                n_eval,
                roc_auc,
                threshold if gain > 0 else None,
                accuracy,
                bool(accuracy >= 0.7),
            )
        )
    assert_same_rows(
        collect_rows(training.train_evaluate_classification(spark, data_dir)), expected
    )


def test_rejects_table_without_label_column(spark, data_dir, tmp_path):
    shutil.copytree(f"{data_dir}/problems.parquet", tmp_path / "problems.parquet")
    observations(data_dir).drop(columns="y").to_parquet(
        tmp_path / "observations.parquet"
    )
    with pytest.raises(ValueError, match="no column 'y'"):
        training.train_evaluate_regression(spark, str(tmp_path))


def test_ridge_cv_scores_match_refitting_each_fold(spark, data_dir):
    expected = []
    for problem, rows in read_labelled_rows(data_dir, "regression").groupby("problem"):
        x = build_design_matrix(rows, rows)
        y = rows.y.to_numpy()
        for alpha in training.RIDGE_ALPHAS if len(y) >= 10 else ():
            scores = []
            for fold in np.array_split(np.arange(len(y)), 5):
                intercept, weights = least_squares(
                    np.delete(x, fold, axis=0), np.delete(y, fold), alpha
                )
                scores.append(
                    r2(y[fold], intercept + x[fold] @ weights)
                    if np.ptp(y[fold])
                    else 0.0
                )
            expected.append((problem, alpha, np.mean(scores), np.std(scores)))
    result = training.select_ridge_by_cv(spark, data_dir)
    assert_same_rows(collect_rows(result.drop("is_best")), expected)
    for _, rows in result.toPandas().groupby("problem"):
        assert rows.mean_r2[rows.is_best].tolist() == [rows.mean_r2.max()]


def test_retraining_restores_each_cards_recipe_features_and_parameters(
    spark, data_dir, workspace
):
    eligible_cards = [
        entry
        for entry in read_valid_cards(data_dir)
        if entry[2].get("model") == "LinearRegression" and "pipeline" in entry[2]
    ]
    latest_cards = {
        problem: (entry_id, card)
        for entry_id, problem, card in sorted(
            eligible_cards, key=lambda entry: (entry[2].get("ts", 0), -entry[0])
        )
    }
    steps = {problem: card["pipeline"] for problem, (_, card) in latest_cards.items()}
    expected = []
    for problem, rows in (
        processed(observations(data_dir), steps).dropna(subset="y").groupby("problem")
    ):
        if problem in latest_cards:
            entry_id, card = latest_cards[problem]
            features_pdf = pd.concat(
                [rows[list(MEASURES)], pd.get_dummies(rows.holiday_indicator)], axis=1
            )
            x, y = (
                features_pdf.reindex(columns=card.get("features", []))
                .astype(float)
                .fillna(0)
                .to_numpy(),
                rows.y.to_numpy(),
            )
            fit_intercept = card.get("params", {}).get("fit_intercept", True)
            intercept, weights = (
                least_squares(x, y) if fit_intercept else (0, np.linalg.lstsq(x, y)[0])
            )
            expected += [
                (row_id, problem, entry_id, *pair)
                for row_id, *pair in zip(rows.row_id, y, intercept + x @ weights)
            ]
    assert_same_rows(
        collect_rows(rollback.retrain_from_card(spark, data_dir, workspace)),
        expected,
        tolerance=1e-7,
    )
    assert (
        recipes.read_recipe_steps(
            spark, data_dir, Workspace(spark, workspace), list(steps)
        )
        == steps
    )
    with pytest.raises(LookupError, match="no card absent"):
        rollback.retrain_from_card(
            spark, data_dir, workspace, problem="lonely", card_id="absent"
        )


def test_saved_model_retains_preprocessing_and_is_reproducible_from_card(
    spark, data_dir, workspace
):
    problem = read_labelled_rows(data_dir, "regression").problem.mode()[0]
    store = Workspace(spark, workspace)
    recipes.save_recipes(
        spark, data_dir, store, {problem: [{"type": "scale", "kind": "standard"}]}
    )
    for _ in range(2):
        metrics = training.train_evaluate_regression(
            spark, data_dir, workspace, [problem]
        ).first()
    first_run, second_run = store.table("runs").read().collect()
    assert (
        first_run.card_id != second_run.card_id
        and json.loads(first_run.card)["score"] == metrics.r2
    )

    def evaluate_saved_model():
        return (
            training.evaluate_model(
                spark, data_dir, workspace, problem, "LinearRegression"
            )
            .first()
            .score
        )

    assert evaluate_saved_model() == pytest.approx(metrics.r2, abs=1e-12)
    rollback.retrain_from_card(spark, data_dir, workspace, problem, first_run.card_id)
    assert evaluate_saved_model() == pytest.approx(metrics.r2, abs=1e-9)
    entry_ids = cards.load_run_cards(spark, data_dir, workspace).toPandas().entry_id
    assert entry_ids.notna().all() and entry_ids.is_unique
