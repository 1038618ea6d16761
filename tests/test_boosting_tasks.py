"""Tests that boosting limits the number of input bytes per task."""

from tabloom.models import binned_trees
from tabloom.models.predictor import Examples


def test_partition_count_scales_with_rows_and_features(spark, monkeypatch):
    monkeypatch.setattr(binned_trees, "MAX_TASK_BYTES", 20_000)
    for n_rows, n_features, expected_partitions in (
        (1000, 4, 1),
        (3000, 4, 3),
        (1000, 64, 4),
    ):
        columns = [
            "id AS key",
            "1D AS label",
            f"array_repeat(sin(id), {n_features}) AS features",
        ]
        examples = Examples(
            spark.range(n_rows, numPartitions=2).selectExpr(*columns),
            "regression",
            n_features,
        )
        with binned_trees._bin_examples(
            examples, 0, binned_trees.MIN_BOOSTING_TASK_ROWS
        ) as (blocks, _):
            assert blocks.getNumPartitions() == expected_partitions
            assert sum(len(labels) for _, labels, _ in blocks.collect()) == n_rows
