"""Sparse logistic regression by FTRL-proximal (McMahan et al., 2013), with parameter mixing across tasks.

Per-coordinate learning rates let rare features adapt quickly while common ones converge, and the L1 penalty leaves
most weights at exactly zero. Partitions are trained in parallel and their states are averaged after each epoch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from tabloom.llm.dataflow import eager_shuffle_cleanup, stored
from tabloom.llm.scoring import sigmoid
from tabloom.llm.words import lengths_to_offsets

SPARSE_ROW_SCHEMA = "features ARRAY<INT>, values ARRAY<FLOAT>"
PART_ROWS = 2_500
BLOCK_COORDINATES = 1 << 14


def with_sparse_rows(
    batch: pa.RecordBatch, rows: np.ndarray, features: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Append the ``SPARSE_ROW_SCHEMA`` columns, built from nonzero entries sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
    batch = batch.append_column(
        "features", pa.ListArray.from_arrays(offsets, features.astype(np.int32))
    )
    return batch.append_column(
        "values", pa.ListArray.from_arrays(offsets, values.astype(np.float32))
    )


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL optimiser. ``alpha`` and ``beta`` set the learning rates; ``l1`` and ``l2`` apply once per epoch.

    The state has one row per coordinate, with the intercept last. Each row holds the adjusted gradient sum z and the
    sum of squared gradients n.
    """

    epochs: int
    alpha: float
    beta: float = 1.0
    l1: float = 0.0
    l2: float = 0.0

    def fit(self, examples: DataFrame, n_features: int) -> tuple[np.ndarray, float]:
        """Fit weights and an intercept on sparse rows with a ``label`` in [0, 1] and a unique, hashed ``order``."""
        examples = stored(examples)
        n_partitions = math.ceil(examples.count() / PART_ROWS)
        if not n_partitions:
            return np.zeros(n_features), 0.0
        partitioned = examples.withColumn("part", pmod("order", n_partitions))
        state = np.zeros((n_features + 1, 2))
        # The averaged state holds one partition's share of the gradients, so scale the penalties to match.
        for epoch in range(1, self.epochs + 1):
            state = self._epoch(partitioned, state, epoch / n_partitions)
        weights = self._weights(state, self.epochs / n_partitions)
        return weights[:-1], float(weights[-1])

    def _weights(self, state: np.ndarray, penalty_scale: float) -> np.ndarray:
        """Solve the proximal step for the given state rows. The last row is the intercept and is not regularised."""
        z, n = state.T
        scales = np.append(np.full(len(z) - 1, penalty_scale), 0.0)
        denominator = (self.beta + np.sqrt(n)) / self.alpha + scales * self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - scales * self.l1, 0) / denominator

    def _learn(
        self, partition: pa.Table, state: np.ndarray, penalty_scale: float
    ) -> np.ndarray:
        """Apply one FTRL update per row, modifying ``state`` in place."""
        for features, values, label in zip(
            partition["features"], partition["values"], partition["label"].to_pylist()
        ):
            coordinates = np.append(features.values, -1)
            values = np.append(values.values, 1.0)
            z, n = (active_state := np.take(state, coordinates, axis=0)).T
            weights = self._weights(active_state, penalty_scale)
            gradient = (sigmoid(np.sum(weights * values)) - label) * values
            updated_n = n + gradient**2
            state[coordinates, 0] = (
                z + gradient - weights * (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
            )
            state[coordinates, 1] = updated_n
        return state

    def _epoch(
        self, partitioned: DataFrame, initial_state: np.ndarray, penalty_scale: float
    ) -> np.ndarray:
        """Train each partition from the same initial state, then average the resulting states block by block."""
        broadcast_state = partitioned.sparkSession.sparkContext.broadcast(initial_state)
        n_blocks = math.ceil(len(initial_state) / BLOCK_COORDINATES)

        def train_partition(partition: pa.Table) -> pa.Table:
            state = self._learn(
                partition.sort_by("order"), broadcast_state.value.copy(), penalty_scale
            )
            blocks = np.array_split(state.astype(np.float32), n_blocks)
            return pa.table(
                {
                    "block": np.arange(n_blocks),
                    "state": [block.tobytes() for block in blocks],
                }
            )

        def average_block(block: pa.Table) -> pa.Table:
            states = [
                np.frombuffer(state, np.float32)
                for state in sorted(block["state"].to_pylist())
            ]
            return pa.table(
                {
                    "block": block["block"][:1],
                    "state": [np.mean(states, axis=0, dtype=float).tobytes()],
                }
            )

        schema = "block BIGINT, state BINARY"
        with eager_shuffle_cleanup(partitioned.sparkSession):
            partition_states = partitioned.groupBy("part").applyInArrow(
                train_partition, schema
            )
            block_means = (
                partition_states.groupBy("block")
                .applyInArrow(average_block, schema)
                .collect()
            )
        broadcast_state.destroy()
        return np.frombuffer(
            b"".join(state for _, state in sorted(block_means))
        ).reshape(-1, 2)
