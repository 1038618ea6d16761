"""Partition feature space into task-sized cells by building the top levels of a k-d tree per dataset."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tabloom.operators.blocks import to_matrix
from tabloom.operators.execution import broadcast_if_small

# Each pass splits a cell into at most this many parts. Sampling is only used to choose the split values.
MAX_PARTS = 512
SAMPLE_ROWS_PER_PART = 256

_SPLIT_SCHEMA = pa.schema(
    [
        ("cell", pa.int64()),
        ("axis", pa.int64()),
        ("wall", pa.float64()),
        ("larger_side", pa.float64()),
    ]
)


@dataclass(frozen=True)
class KDTreeSplits:
    """Internal k-d tree nodes, sorted by cell id, each with its split axis and value. Ties go to the upper child."""

    cells: np.ndarray
    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, splits: pa.Table) -> KDTreeSplits:
        """Build the arrays from a table of ``cell``, ``axis`` and ``wall`` (the split value)."""
        return cls(
            *(
                column.to_numpy()
                for column in splits.sort_by("cell")
                .select(["cell", "axis", "wall"])
                .columns
            )
        )

    def __len__(self) -> int:
        return len(self.cells)

    def within(
        self, roots: np.ndarray, points: np.ndarray, reach: np.ndarray
    ) -> pa.Array:
        """Return the leaf cells within squared distance ``reach`` of each point.

        A negative ``reach`` returns only the cell that contains the point.
        """
        row_indices = np.arange(len(roots))
        cells = roots
        axis_distances = np.zeros_like(points)
        leaf_row_indices, leaf_cells = [], []
        while len(row_indices):
            node_indices = np.searchsorted(self.cells, cells) % len(self.cells)
            is_internal = self.cells[node_indices] == cells
            leaf_row_indices.append(row_indices[~is_internal])
            leaf_cells.append(cells[~is_internal])
            row_indices = row_indices[is_internal]
            cells = cells[is_internal]
            axis_distances = axis_distances[is_internal]
            node_indices = node_indices[is_internal]
            deltas = (
                points[row_indices, self.axes[node_indices]] - self.values[node_indices]
            )
            far_distances = axis_distances.copy()
            far_distances[np.arange(len(node_indices)), self.axes[node_indices]] = (
                deltas**2
            )
            crosses_split = far_distances.sum(axis=1) <= reach[row_indices]
            cells = np.concatenate(
                [
                    hash_child_cells(cells, deltas >= 0),
                    hash_child_cells(cells, deltas < 0)[crosses_split],
                ]
            )
            row_indices = np.concatenate([row_indices, row_indices[crosses_split]])
            axis_distances = np.concatenate(
                [axis_distances, far_distances[crosses_split]]
            )
        row_indices = np.concatenate(leaf_row_indices)
        cells = np.concatenate(leaf_cells)
        order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(row_indices[order], np.arange(len(roots) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, cells[order])


def hash_child_cells(cells: np.ndarray, is_upper: np.ndarray | bool) -> np.ndarray:
    """Derive child cell ids by hashing, so tasks can split different cells without coordinating id assignment."""
    hashes = (cells.view(np.uint64) + np.uint64(1) + is_upper) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return (hashes ^ (hashes >> np.uint64(29))).view(np.int64)


def find_cells_within_distance(
    spark: SparkSession, walls: KDTreeSplits, reach: Column
) -> Column:
    """Return the leaf cells under each row's ``root`` that are within squared distance ``reach`` of ``features``."""
    if not walls:
        return array("root")
    broadcast_splits = spark.sparkContext.broadcast(astuple(walls))

    @arrow_udf("array<bigint>")
    def route(roots: pa.Array, features: pa.Array, squared_radii: pa.Array) -> pa.Array:
        return KDTreeSplits(*broadcast_splits.value).within(
            roots.to_numpy(),
            to_matrix(features),
            squared_radii.to_numpy(zero_copy_only=False),
        )

    return route("root", "features", reach)


def with_home_cell(df: DataFrame, walls: KDTreeSplits) -> DataFrame:
    """Add the id of the leaf ``cell`` that contains each row."""
    return df.withColumn(
        "cell", find_cells_within_distance(df.sparkSession, walls, lit(-1.0))[0]
    )


def build_kd_tree(reference_df: DataFrame, cell_rows: int) -> KDTreeSplits:
    """Iteratively split oversized cells, one task per cell, until each holds at most about ``cell_rows`` rows.

    Only the splits are collected to the driver: about two per ``cell_rows`` reference rows.
    """
    splits = _SPLIT_SCHEMA.empty_table()
    schema = from_arrow_schema(_SPLIT_SCHEMA)
    while True:
        assigned = with_home_cell(reference_df, KDTreeSplits.of(splits))
        oversized_cells = broadcast_if_small(
            assigned.groupBy("cell")
            .agg(expr("count(*) AS size"))
            .where(f"size > {cell_rows}")
        )
        if oversized_cells.isEmpty():
            return KDTreeSplits.of(splits)
        sample_size = (
            f"{SAMPLE_ROWS_PER_PART} * least(2 * size / {cell_rows}, {MAX_PARTS})"
        )
        sample = assigned.join(oversized_cells, "cell").where(
            f"pmod(xxhash64(key, cell), size) < {sample_size}"
        )
        new_splits = (
            sample.groupBy("cell")
            .applyInArrow(lambda rows: _split_cell(rows, cell_rows), schema)
            .toArrow()
        )
        splits = pa.concat_tables([splits, new_splits])
        if (new_splits["larger_side"].to_numpy() <= cell_rows).all():
            return KDTreeSplits.of(splits)


def _split_cell(sample: pa.Table, cell_rows: int) -> pa.Table:
    rows_per_point = sample["size"][0].as_py() / len(sample)
    max_leaf_points = max(cell_rows / rows_per_point, len(sample) / MAX_PARTS)

    def split(cell: np.ndarray, points: np.ndarray) -> Iterator[dict]:
        axis, split_value = _find_best_split(points)
        is_upper = points[:, axis] >= split_value
        if is_upper.all() or not is_upper.any():
            return
        children = [
            (hash_child_cells(cell, side), points[is_upper == side])
            for side in (False, True)
        ]
        largest_leaf_size = max(
            (
                len(child_points)
                for _, child_points in children
                if len(child_points) <= max_leaf_points
            ),
            default=0,
        )
        yield {
            "cell": cell[0],
            "axis": axis,
            "wall": split_value,
            "larger_side": largest_leaf_size * rows_per_point,
        }
        for child_cell, child_points in children:
            if len(child_points) > max_leaf_points:
                yield from split(child_cell, child_points)

    return pa.Table.from_pylist(
        list(split(sample["cell"].to_numpy()[:1], to_matrix(sample["features"]))),
        _SPLIT_SCHEMA,
    )


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return the split axis and value that maximise feature variance weighted by split balance.

    Ties can unbalance a median split, so both the median and the next higher value of each feature are tried.
    """
    medians = np.quantile(points, 0.5, axis=0, method="higher")
    candidates = np.array(
        [medians, np.where(points > medians, points, np.inf).min(axis=0)]
    )
    upper_fractions = np.array(
        [(points >= candidate).mean(axis=0) for candidate in candidates]
    )
    best_index, axis = np.unravel_index(
        np.argmax(
            np.minimum(upper_fractions, 1 - upper_fractions) * points.var(axis=0)
        ),
        candidates.shape,
    )
    return int(axis), float(candidates[best_index, axis])
