"""Tests that boosting persists its intermediate predictions only every few rounds."""

import numpy as np

from tabloom.models import binned_trees, resolve, train


def test_persist_interval_does_not_change_trees(spark, monkeypatch):
    persisted = []
    original_persist = binned_trees._kept
    monkeypatch.setattr(
        binned_trees,
        "_kept",
        lambda blocks: persisted.append(blocks) or original_persist(blocks),
    )
    df = spark.range(500).selectExpr(
        "id AS row_id", "sin(id) AS a", "double(sin(id) > cos(7 * id)) AS y"
    )
    spec = resolve(
        "GradientBoosting", "classification", {"n_estimators": 8, "max_depth": 2}
    )
    periodic_ensemble = train(df, spec, ["a"]).predictor
    assert len(persisted) == 3 and not any(blocks.is_cached for blocks in persisted)
    monkeypatch.setattr(binned_trees, "STORED_ROUNDS", 1)
    every_round_ensemble = train(df, spec, ["a"]).predictor
    np.testing.assert_array_equal(periodic_ensemble.cuts, every_round_ensemble.cuts)
    np.testing.assert_allclose(
        periodic_ensemble.leaves, every_round_ensemble.leaves, atol=1e-12
    )
