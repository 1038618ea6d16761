"""Tests for bundling features with few bins into a single histogram update."""

import numpy as np
import pytest

from tabloom.models import binned_trees
from tabloom.models.binned_trees import N_BINS


@pytest.mark.parametrize(
    ("min_paired_rows", "capacity", "n_bundles"),
    [(0, N_BINS**2, 2), (10**9, N_BINS, 3)],
)
@pytest.mark.parametrize("rows", [None, np.arange(0, 999, 2)])
def test_bundled_features_match_per_feature_histograms(
    monkeypatch, min_paired_rows, capacity, n_bundles, rows
):
    monkeypatch.setattr(binned_trees, "MIN_PAIRED_ROWS", min_paired_rows)
    rng = np.random.default_rng(1)
    bins = np.array(
        [rng.integers(0, n_bins, 999) for n_bins in (2, N_BINS, 1, 3, N_BINS, 2)],
        np.uint8,
    )
    row_indices = np.arange(999) if rows is None else rows
    binned = binned_trees._BinnedRows(bins)
    node_offsets = row_indices % 70
    weights = 1 + 1j * row_indices
    actual, expected = np.zeros((2, 6, 70, N_BINS), complex)
    binned.count(actual, rows, node_offsets, weights)
    for row, node_offset, weight in zip(row_indices, node_offsets, weights):
        expected[range(6), node_offset, bins[:, row]] += weight
    np.testing.assert_array_equal(actual, expected)
    assert len(binned._bundles(capacity)) == n_bundles
