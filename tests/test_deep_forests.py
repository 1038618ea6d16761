"""Tests that deep forests on large datasets grow their lower levels as subtrees of bounded size."""

import numpy as np
import pytest

from tabloom.models import binned_trees, resolve, train
from tabloom.models.binned_trees import TreeEnsemble

FEATURES = [f"x{i}" for i in range(1, 10)]


@pytest.fixture
def rows(spark):
    columns = (f"sin({i} * {i} * id + {i}) AS x{i}" for i in range(1, 10))
    return spark.range(1200, numPartitions=2).selectExpr(
        "id AS row_id", *columns, "x1 + x2 * x3 AS y"
    )


def test_subtree_training_matches_histogram_training(rows, monkeypatch):
    spec = resolve("RandomForest", "regression", {"n_estimators": 3, "max_depth": 11})
    expected = train(rows, spec, FEATURES[:3]).predictor
    roots, original_graft = [], binned_trees._graft
    monkeypatch.setattr(
        binned_trees,
        "_graft",
        lambda tree, root, subtree: (
            roots.append(root),
            original_graft(tree, root, subtree),
        ),
    )
    for name, value in {
        "MIN_TASK_ROWS": 600,
        "BRANCH_ROWS": 300,
        "BRANCHED_TREES": 2,
    }.items():
        monkeypatch.setattr(binned_trees, name, value)
    actual = train(rows, spec, FEATURES[:3]).predictor
    assert len({root.bit_length() for root in roots}) > 1
    np.testing.assert_array_equal(actual.features, expected.features)
    np.testing.assert_array_equal(actual.cuts, expected.cuts)
    np.testing.assert_allclose(actual.leaves, expected.leaves, atol=1e-9)


@pytest.mark.parametrize("label", ["double(y > 0)", "1D"])
def test_deep_classifier_with_many_features_uses_subtree_training(
    rows, monkeypatch, label
):
    monkeypatch.setattr(binned_trees, "MIN_TASK_ROWS", 600)
    spec = resolve(
        "RandomForest", "classification", {"n_estimators": 9, "max_depth": 12}
    )
    labelled_df = rows.selectExpr("*", f"{label} AS side")
    model = train(labelled_df, spec, FEATURES, "side")
    assert isinstance(
        model.predictor, TreeEnsemble
    ) and model.predictor.leaves.shape == (9, 4096)
    assert (
        model.transform(labelled_df)
        .where("prediction = side AND score BETWEEN 0 AND 1")
        .count()
        > 0.97 * 1200
    )
