import numpy as np
import pandas as pd
import pytest

from tabloom.models import TrainedModel, binned_trees, resolve, train
from tabloom.models.binned_trees import TreeEnsemble

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table(spark):
    rng, n = np.random.default_rng(3), 1500
    a = rng.normal(size=n)
    b = rng.exponential(size=n).round(1)
    c = rng.integers(0, 4, n) * 1.0
    target = np.sin(2 * a) + b * (c > 1) + rng.normal(0, 0.2, n)
    data = {
        "row_id": range(n),
        "a": a,
        "b": b,
        "c": c,
        "regression": target,
        "classification": (target > 0.3) * 1.0,
    }
    return spark.createDataFrame(pd.DataFrame(data))


def collect_predictions(model, df):
    scored_pdf = model.transform(df).toPandas().sort_values("row_id")
    return scored_pdf["score" if "score" in scored_pdf else "prediction"].to_numpy()


@pytest.mark.parametrize("task", ["regression", "classification"])
def test_histogram_boosting_matches_mllib(table, monkeypatch, task):
    monkeypatch.setattr(binned_trees, "CHAIN_ROUNDS", 2)
    spec = resolve("GradientBoosting", task, {"n_estimators": 4, "max_depth": 3})
    binned_model = train(table, spec, FEATURES, task)
    monkeypatch.setattr(binned_trees, "MAX_TREE_CELLS", 0)
    mllib_model = train(table, spec, FEATURES, task)
    assert isinstance(binned_model.predictor, TreeEnsemble) and not isinstance(
        mllib_model.predictor, TreeEnsemble
    )
    np.testing.assert_allclose(
        collect_predictions(binned_model, table),
        collect_predictions(mllib_model, table),
        atol=1e-9,
    )


def test_forest_is_unchanged_by_batching_executor_side_merge_and_reload(
    spark, table, monkeypatch, workspace
):
    spec = resolve("RandomForest", "regression", {"n_estimators": 4, "max_depth": 4})
    baseline = train(table, spec, FEATURES, "regression")
    assert len(np.unique(baseline.predictor.leaves, axis=0)) == 4
    for name, value in {
        "SMALL_TABLE_BYTES": 0,
        "HISTOGRAM_BYTES": 13_000,
        "MIN_TASK_ROWS": 500,
    }.items():
        monkeypatch.setattr(binned_trees, name, value)
    train(table, spec, FEATURES, "regression").save(spark, workspace)
    np.testing.assert_allclose(
        collect_predictions(TrainedModel.load(spark, workspace), table),
        collect_predictions(baseline, table),
        atol=1e-9,
    )


def test_forest_fits_step_function_shallower_than_max_depth(table):
    step_df = table.selectExpr(
        "*", "CASE WHEN c = 0 THEN 0.1D WHEN c = 3 THEN 7D ELSE 2D END AS y"
    )
    model = train(
        step_df,
        resolve("RandomForest", "regression", {"n_estimators": 5, "max_depth": 6}),
        FEATURES,
    )
    np.testing.assert_allclose(
        collect_predictions(model, step_df),
        step_df.toPandas().sort_values("row_id").y,
        atol=1e-9,
    )


@pytest.mark.parametrize("depth", [0, 3, 9])
@pytest.mark.parametrize("width", [1, 4, 5])
@pytest.mark.parametrize("min_paired_rows", [0, 10**9])
def test_bitset_routing_and_paired_counting_match_naive_histogram(
    monkeypatch, depth, width, min_paired_rows
):
    monkeypatch.setattr(binned_trees, "MIN_PAIRED_ROWS", min_paired_rows)
    rng = np.random.default_rng(5)
    rows = np.arange(1003)
    n_nodes = 1 << depth
    bins = rng.integers(0, binned_trees.N_BINS, (width, len(rows)), np.uint8)
    split_features = rng.integers(0, width, n_nodes)
    split_bins = rng.integers(0, binned_trees.N_BINS, n_nodes, np.uint8)
    binned = binned_trees._BinnedRows(bins)
    weights = 1 + 1j * rows
    nodes, node_bitsets = binned.route(split_features, split_bins)
    np.testing.assert_array_equal(
        nodes, binned_trees._descend(bins, rows, split_features, split_bins)
    )
    node_offsets = nodes.astype(int) - n_nodes
    np.testing.assert_array_equal(
        binned.any_of(node_bitsets[::2]), node_offsets % 2 == 0
    )
    actual, expected = np.zeros((2, width, n_nodes, binned_trees.N_BINS), complex)
    binned.count(actual, rows, node_offsets, weights)
    for row in rows:
        expected[range(width), node_offsets[row], bins[:, row]] += weights[row]
    np.testing.assert_array_equal(actual, expected)
