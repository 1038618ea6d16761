"""Tests for packing both class counts into one double in random forest classifier histograms."""

import numpy as np

from tabloom.models import binned_trees


def test_packed_class_weights_match_unpacked_histograms():
    rng, n = np.random.default_rng(2), 5000
    bins = rng.integers(0, 32, (3, n), np.uint8)
    labels = 1.0 * (rng.random(n) < 0.7)
    block = bins, labels, rng.integers(0, 1 << 64, n, np.uint64)
    split_features = np.array([0, 1])
    split_bins = np.array([31, 9], np.uint8)
    requests = {
        0: (split_features[:1], split_bins[:1], np.array([1])),
        1: (split_features, split_bins, np.array([2])),
    }
    unpacked_fn, packed_fn = (
        binned_trees._build_bootstrap_batches(np.random.default_rng(0), 2, 2, binary)[
            0
        ][1]
        for binary in (False, True)
    )
    assert packed_fn(block, 0, None)[1].itemsize == 8
    np.testing.assert_equal(
        *(
            binned_trees._count([block, block], fn, 3, requests)
            for fn in (packed_fn, unpacked_fn)
        )
    )


def test_max_task_weight_does_not_overflow_packed_class_counts():
    ((_, targets_fn),) = binned_trees._build_bootstrap_batches(
        np.random.default_rng(0), 1, 1, True
    )
    max_task_weight = (
        int(targets_fn.keywords["poisson"].max()) * binned_trees.MAX_TASK_BYTES // 17
    )
    assert (
        max_task_weight < binned_trees.POSITIVE_UNIT
        and max_task_weight * (binned_trees.POSITIVE_UNIT + 1) < 2**53
    )
