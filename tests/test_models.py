import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.models import TrainedModel, newton, resolve, svm, train, train_all, trees
from tabloom.models.catalogue import (
    ModelRequestError,
    resolve_recorded,
    resolve_user_request,
)
from tabloom.models.least_squares import QRFactor
from tests.support import assert_same_rows, auc, least_squares, r2, collect_rows

FEATURES = ["a", "b", "kind_x"]


@pytest.fixture(scope="module")
def frame():
    rng, n = np.random.default_rng(5), 900
    a, b = rng.normal(size=(2, n))
    pdf = pd.DataFrame(
        {
            "row_id": range(n),
            "a": a,
            "b": 50 + 10 * b,
            "kind": rng.choice(["x", "y", None], n),
        }
    )
    return pdf.assign(
        ring=(a**2 + b**2 > 1.4) * 1.0,
        side=(a + b > rng.normal(0, 0.3, n)) * 1.0,
        wave=np.sin(2 * a) + b,
    )


@pytest.fixture(scope="module")
def table(spark, frame):
    return spark.createDataFrame(frame)


def make_data_and_factor(seed: int, n: int) -> tuple[np.ndarray, np.ndarray, QRFactor]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1, 30, 0.1] + [0, 500, 1]
    x = np.column_stack([x, np.full(n, 0.1), 2 * x[:, 0]])
    y = x[:, :3] @ [1, -0.02, 3] + rng.normal(size=n)
    factors = [
        QRFactor(np.linalg.qr(block, mode="r"))
        for block in np.array_split(np.column_stack([np.ones(n), x, y]), 2)
    ]
    return x, y, factors[0] + factors[1]


@settings(max_examples=50, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    n=st.integers(2, 200),
    alpha=st.sampled_from([0.0, 0.5, 100.0]),
)
def test_merged_qr_factors_give_minimum_norm_least_squares_solution(seed, n, alpha):
    x, y, factor = make_data_and_factor(seed, n)
    intercept, weights = least_squares(x, y, alpha)
    assert factor.n_rows == n
    np.testing.assert_allclose(
        factor.solve(l2=alpha), [intercept, *weights], rtol=1e-6, atol=1e-6
    )


@settings(max_examples=30, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    l1=st.sampled_from([0.0, 1.0, 40.0]),
    positive=st.booleans(),
)
def test_lasso_and_nonnegative_weights_satisfy_kkt_conditions(seed, l1, positive):
    x, y, factor = make_data_and_factor(seed, 120)
    intercept, *weights = factor.solve(l1=l1, positive=positive)
    neg_gradients = (x - x.mean(axis=0)).T @ (y - intercept - x @ weights)
    for weight, neg_gradient in zip(weights, neg_gradients):
        assert weight >= 0 or not positive
        if weight:
            assert neg_gradient == pytest.approx(l1 * np.sign(weight), abs=1e-5)
        else:
            assert (neg_gradient if positive else abs(neg_gradient)) <= l1 + 1e-5


def test_resolves_model_names_by_task_and_rejects_invalid_requests():
    assert (
        resolve("RandomForestRegressor", "regression").family
        == resolve("RandomForest", "classification").family
    )
    assert (
        resolve("KNeighborsClassifier", "classification", {"n_jobs": 4}).params[
            "n_neighbors"
        ]
        == 5
    )
    assert (
        resolve("CatBoost", "regression", {"iterations": 50, "depth": 2}).params[
            "n_estimators"
        ]
        == 50
    )
    assert (
        resolve("Voting", "regression", {"members": ["Ridge", {"model": "SVR"}]}).name
        == "Voting(Ridge-SVR)"
    )
    recorded_spec = resolve_recorded(
        "DecisionTree", "regression", {"max_depth": None, "ccp_alpha": 0}
    )
    assert recorded_spec.params["max_depth"] == trees.MAX_DEPTH
    invalid_requests = [
        ("Ridge", "classification", {}),
        ("SVMClassifier", "regression", {}),
        ("Lasso", "regression", {"C": 1}),
    ]
    for request in [
        *invalid_requests,
        ("Voting", "regression", {}),
        ("Stacking", "classification", {"members": []}),
    ]:
        with pytest.raises(ValueError):
            resolve(*request)


@pytest.mark.parametrize(
    ("name", "params", "outcome"),
    [
        (None, '{"C": 2, "penalty": "l1"}', "LogisticRegression"),
        ("RandomForest", '{"n_estimators": 20.0, "C": -1}', "RandomForestClassifier"),
        ("KNN", '{"n_neighbors": "cut off', "KNeighborsClassifier"),
        ("Voting(SVC-KNN)", '{"method": "hard"}', "VotingClassifier"),
        ("Voting(SVC)", None, "unknown_model"),
        ("VotingClassifier", None, "unknown_model"),
        ("Stacking(Ridge-KNN)", None, "unknown_model"),
        ("SVR", None, "unknown_model"),
        ("knn", None, "unknown_model"),
        ("KNN", '{"n_neighbors": 2.5}', "invalid_params"),
        ("KNN", '{"n_neighbors": true}', "invalid_params"),
        ("SVM", '{"kernel": 1}', "invalid_params"),
        ("SVM", '{"C": 0}', "invalid_params"),
        ("RandomForest", '{"max_depth": 50}', "invalid_params"),
    ],
)
def test_user_requests_are_resolved_or_rejected_with_status(name, params, outcome):
    try:
        actual = resolve_user_request(name, "classification", params).full_name
    except ModelRequestError as error:
        actual = error.status
    assert actual == outcome


def test_num_leaves_is_recorded_as_effective_depth_and_leaf_count():
    params = resolve("LightGBM", "regression", {"num_leaves": 33}).params
    assert (params["max_depth"], params["num_leaves"]) == (5, 32)
    assert resolve_recorded("LightGBM", "regression", params).params == params


def test_boosting_step_shrinks_residual_by_learning_rate(spark):
    df = spark.range(400).selectExpr(
        "id AS row_id", "id % 2 AS a", "id DIV 2 % 2 AS b", "double(10 * a + b) AS y"
    )
    spec = resolve(
        "GradientBoosting",
        "regression",
        {"n_estimators": 2, "max_depth": 1, "learning_rate": 0.1},
    )
    scored = train(df, spec, ["a", "b"]).transform(df).toPandas()
    np.testing.assert_allclose((scored.y - scored.prediction).abs(), 0.5 * (1 - 0.1))


def test_random_forest_is_independent_of_partitioning(table):
    spec = resolve("RandomForest", "regression", {"n_estimators": 3, "max_depth": 3})
    first_df, second_df = (
        train(table.repartition(n_partitions), spec, FEATURES, "wave").transform(table)
        for n_partitions in (9, 13)
    )
    assert_same_rows(collect_rows(first_df), collect_rows(second_df))


def test_every_svm_smoothing_stage_uses_all_rows(table, frame, monkeypatch):
    row_counts = []

    def minimise_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return newton.minimise(df, *args, **kwargs)

    monkeypatch.setattr(svm, "minimise", minimise_spy)
    replicated_df = table.selectExpr(
        "explode(sequence(40 * row_id, 40 * row_id + 39)) AS row_id", "a", "side"
    )
    train(
        replicated_df,
        resolve("SVC", "classification", {"kernel": "linear"}),
        ["a"],
        "side",
    )
    assert row_counts == [40 * len(frame)] * len(svm.SMOOTHING_SCHEDULE)


def test_newton_step_scans_once_when_task_results_are_too_large_to_collect(
    spark, monkeypatch
):
    monkeypatch.setattr("tabloom.operators.blocks.task_count", lambda _: 70)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_and_widen_rows(_, block):
        rows_scanned.add(len(block))
        return np.repeat(block, 257, axis=1)

    df = spark.range(7000, numPartitions=70)
    objectives = {(): newton.Objective(np.zeros(257), 1.0)}
    newton.minimise(
        df,
        "array(double(id % 2))",
        objectives,
        newton.log_loss,
        prepare=count_and_widen_rows,
        max_iter=1,
    )
    assert rows_scanned.value == 7000


def test_training_requires_valid_labels(table):
    with pytest.raises(ValueError, match="no column 'y'"):
        train(table, resolve("Ridge", "regression"), FEATURES)
    with pytest.raises(ValueError, match="no row"):
        train(table, resolve("KNN", "classification"), FEATURES, "wave")


def test_scoring_aligns_input_with_training_schema(spark, table, frame):
    model = train(table, resolve("LinearRegression", "regression"), FEATURES, "wave")
    intercept, _, weight_b, weight_x = model.predictor.coefficients
    input_df = spark.createDataFrame(
        [("x", 7, None, "kept")], "kind STRING, row_id INT, b DOUBLE, features STRING"
    )
    assert_same_rows(
        collect_rows(model.transform(input_df)),
        [("x", 7, None, "kept", intercept + weight_b * frame.b.mean() + weight_x)],
    )


def test_svm_kernels_learn_representable_decision_boundaries(table):
    for label, kernel_configs in (
        ("ring", [{"kernel": "rbf"}, {"kernel": "poly", "degree": 2}]),
        ("side", [{"kernel": "sigmoid"}]),
    ):
        specs = [
            resolve("SVM", "classification", {**config, "n_landmarks": 64})
            for config in kernel_configs
        ]
        for model in train_all(table.where("row_id < 700"), specs, FEATURES, label):
            scored = model.transform(table.where("row_id >= 700")).toPandas()
            assert (scored.prediction == scored[label]).mean() > 0.88


def test_linear_svm_minimises_hinge_objective(table, frame):
    predictor = train(
        table,
        resolve("SVC", "classification", {"kernel": "linear"}),
        ["a", "b"],
        "side",
    ).predictor
    x = ((frame[["a", "b"]] - predictor.centre) / predictor.spread).to_numpy()

    def hinge_objective(coefficients):
        margins = (2 * frame.side.to_numpy() - 1) * (
            coefficients[0] + x @ coefficients[1:]
        )
        return (
            np.maximum(0, 1 - margins).sum() + coefficients[1:] @ coefficients[1:] / 2
        )

    perturbed = predictor.coefficients + np.random.default_rng(0).normal(
        0, 0.1, (2000, 3)
    )
    assert hinge_objective(np.array(predictor.coefficients)) <= 1.001 * min(
        map(hinge_objective, perturbed)
    )


def test_heterogeneous_ensemble_save_load_round_trip(spark, table, frame, workspace):
    boosting_params = {"n_estimators": 3}
    members = [
        "LogisticRegression",
        "KNN",
        {"model": "SVM", "params": {"n_landmarks": 32}},
        {"model": "LightGBM", "params": boosting_params},
    ]
    model = train(
        table.where("row_id < 700"),
        resolve("Voting", "classification", {"members": members, "voting": "hard"}),
        FEATURES,
        "ring",
    )
    with pytest.raises(FileNotFoundError):
        TrainedModel.load(spark, workspace)
    model.save(spark, workspace)
    holdout_df = table.where("row_id >= 700")
    before = (
        model.transform(holdout_df).toPandas().sort_values("row_id", ignore_index=True)
    )
    after = (
        TrainedModel.load(spark, workspace)
        .transform(holdout_df)
        .toPandas()
        .sort_values("row_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(before, after)

    votes = sum(after[f"score_{member}"] >= 0.5 for member in range(4))
    assert (votes == 2).any() and after.prediction.tolist() == (votes > 2).tolist()
    assert auc(after.ring, after.score_3) > 0.9
    points = np.column_stack([frame.a, frame.b, frame.kind == "x"])
    expected_knn_scores = [
        frame.ring[np.argsort(((points[:700] - point) ** 2).sum(axis=1))[:5]].mean()
        for point in points[700:]
    ]
    np.testing.assert_allclose(after.score_1, expected_knn_scores)


def test_stacking_learns_from_out_of_fold_predictions_only(table, frame):
    alphas = (0.0, 3000.0)
    members = [{"model": "Ridge", "params": {"alpha": alpha}} for alpha in alphas]
    model = train(
        table,
        resolve("Stacking", "regression", {"members": members, "folds": 3}),
        FEATURES,
        "wave",
    )
    x = np.column_stack([frame.a, frame.b, frame.kind == "x"])
    y = frame.wave.to_numpy()

    def fit_predict_members(train_idx, predict_idx):
        solutions = [
            least_squares(x[train_idx], y[train_idx], alpha) for alpha in alphas
        ]
        return np.column_stack(
            [intercept + x[predict_idx] @ weights for intercept, weights in solutions]
        )

    all_idx = np.arange(len(y))
    oof_predictions = np.vstack(
        [
            fit_predict_members(np.setdiff1d(all_idx, fold), fold)
            for fold in np.array_split(all_idx, 3)
        ]
    )
    intercept, weights = least_squares(oof_predictions, y)
    predictions = model.transform(table).toPandas().sort_values("row_id").prediction
    np.testing.assert_allclose(
        predictions,
        intercept + fit_predict_members(all_idx, all_idx) @ weights,
        atol=1e-8,
    )
    assert r2(y, predictions.to_numpy()) > 0.6


def test_basis_projection_after_aggregation_matches_per_row_projection(table):
    basis = np.array([[2.0], [0.1]])

    def run_newton_solver(**kwargs):
        objectives = {(): newton.Objective(np.zeros(2), 1.0)}
        return newton.minimise(
            table,
            "array(a, b, side)",
            objectives,
            newton.log_loss,
            max_iter=3,
            **kwargs,
        )[()]

    per_row_solution = run_newton_solver(
        prepare=lambda _, block: np.column_stack([block[:, :-1] @ basis, block[:, -1]])
    )
    np.testing.assert_allclose(
        run_newton_solver(basis=basis), per_row_solution, rtol=1e-9
    )
