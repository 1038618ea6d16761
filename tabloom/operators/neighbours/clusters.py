"""A two-level inverted file (IVF) index for approximate nearest-neighbour search.

Rows are assigned by nearest k-means centroid, first to a cell and then to an inverted list within it. A query probes
a fixed number of the nearest cells, and of the nearest lists in each. Unlike the number of cells within a search
radius, this does not grow with the table. Samples are only used to fit the centroids; every row is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tabloom.operators.blocks import (
    iter_group_indices,
    to_list_column,
    to_matrix,
    with_group_keys,
)
from tabloom.operators.execution import broadcast_if_small
from tabloom.operators.neighbours.search import (
    LEAF_SIZE,
    NeighbourFinder,
    SearchSpec,
    squared_distances,
)

# Cap the cells per dataset to bound the k-means training sample. Larger datasets get larger cells instead.
MAX_CENTROIDS = 4_096
SAMPLE_ROWS_PER_CELL = 64
SAMPLE_ROWS_PER_LIST = 24
MIN_SAMPLE_ROWS = 16_384
KMEANS_ITERATIONS = 6
# Number of cells, and of inverted lists per cell, that a query probes when reach is 0.5.
CELL_PROBES, LIST_PROBES = 6, 16
WORKING_CELLS = 1 << 17


def get_probe_count(base_probes: int, reach: float) -> int:
    """Return the number of clusters to probe: 1 at ``reach`` 0, ``base_probes`` at 0.5, and all as it approaches 1."""
    return max(1, math.ceil(base_probes * reach / (1 - reach)))


def build_cell_router(
    reference_df: DataFrame, cell_rows: int, k: int
) -> Callable[[int], Column]:
    """Fit k-means cells of about ``cell_rows`` rows. Return a function giving each row's ``n_probes`` nearest cells."""

    def fit_cell_centroids(sample: pa.Table) -> pa.Table:
        centres = _fit_centroids(
            to_matrix(sample.sort_by("key")["features"]),
            sample["n_cells"][0].as_py(),
            k,
        )
        return with_group_keys(sample, ["root"], {"centre": to_list_column(centres)})

    sizes = (
        reference_df.groupBy("root")
        .agg(expr("count(*) AS size"))
        .where(f"size > {cell_rows}")
    )
    oversized_roots = broadcast_if_small(
        sizes.withColumn(
            "n_cells", expr(f"least(ceil(size / {cell_rows}), {MAX_CENTROIDS})")
        )
    )
    sample_size = f"greatest({SAMPLE_ROWS_PER_CELL} * n_cells, {MIN_SAMPLE_ROWS})"
    sample = reference_df.join(oversized_roots, "root").where(
        f"pmod(xxhash64(key, root), size) < {sample_size}"
    )
    centroid_table = (
        sample.groupBy("root")
        .applyInArrow(fit_cell_centroids, "root BIGINT, centre ARRAY<DOUBLE>")
        .toArrow()
    )
    broadcast_centroids = reference_df.sparkSession.sparkContext.broadcast(
        {
            root: to_matrix(batch["centre"])[group_indices]
            for batch in filter(len, centroid_table.combine_chunks().to_batches())
            for (root,), group_indices in iter_group_indices(batch, ["root"])
        }
    )

    def find_nearest_cells(n_probes: int) -> Column:
        @arrow_udf("array<bigint>")
        def route(roots: pa.Array, features: pa.Array) -> pa.Array:
            points = to_matrix(features)
            row_indices = []
            cells = []
            for (root,), group_indices in iter_group_indices(
                pa.record_batch({"root": roots}), ["root"]
            ):
                nearest = _find_nearest_centroids(
                    points[group_indices],
                    broadcast_centroids.value.get(root, points[:1]),
                    n_probes,
                )
                row_indices.append(group_indices.repeat(nearest.shape[1]))
                cells.append(nearest.ravel() + root)
            row_indices = np.concatenate(row_indices)
            cells = np.concatenate(cells)
            order = np.argsort(row_indices, kind="stable")
            return pa.ListArray.from_arrays(
                np.searchsorted(row_indices[order], np.arange(len(roots) + 1)),
                cells[order],
            )

        return route("root", "features")

    return find_nearest_cells


@dataclass(frozen=True)
class IVFSearch(SearchSpec):
    """Approximate IVF search within a single cell."""

    def finder(self, points: np.ndarray, keys: np.ndarray) -> NeighbourFinder:
        sample = points[np.argsort(keys)[:: LEAF_SIZE // SAMPLE_ROWS_PER_LIST]]
        centres = _fit_centroids(
            sample, math.ceil(len(points) / max(LEAF_SIZE, 32 * self.k)), self.k
        )
        lists = _invert_probes(
            _find_nearest_centroids(points, centres, 1), len(centres)
        )
        return partial(self._in_lists, points=points, centres=centres, lists=lists)

    def _in_lists(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        points: np.ndarray,
        centres: np.ndarray,
        lists: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bound each query's radius using its nearest list, then collect candidates within it from the probed lists."""
        probes = _find_nearest_centroids(
            queries, centres, get_probe_count(LIST_PROBES, self.reach)
        )
        radii = radii.copy()
        for point_indices, query_indices in zip(
            lists, _invert_probes(probes[:, :1], len(lists))
        ):
            if len(query_indices) and len(point_indices) >= self.k:
                distances, error = squared_distances(
                    queries[query_indices], points[point_indices]
                )
                kth_distances = (
                    np.partition(distances, self.k - 1)[:, self.k - 1] + error
                )
                radii[query_indices] = np.minimum(radii[query_indices], kth_distances)
        radii = radii * (1 + 1e-12) + self.slack
        pairs = [(np.zeros(0, int), np.zeros(0, int))]
        for point_indices, query_indices in zip(
            lists, _invert_probes(probes, len(lists))
        ):
            if len(query_indices) and len(point_indices):
                distances, error = squared_distances(
                    queries[query_indices], points[point_indices]
                )
                query_matches, point_matches = np.divmod(
                    np.flatnonzero(
                        distances <= (radii[query_indices] + error)[:, None]
                    ),
                    len(point_indices),
                )
                pairs.append(
                    (query_indices[query_matches], point_indices[point_matches])
                )
        return tuple(np.concatenate(parts) for parts in zip(*pairs))


def _fit_centroids(sample: np.ndarray, n_clusters: int, k: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids with Lloyd's algorithm. Unless only one remains, each has ``k`` or more rows."""
    centres = np.unique(
        sample[np.random.default_rng(0).permutation(len(sample))[:n_clusters]], axis=0
    )
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(sample, centres, 1)[:, 0]
        sizes = np.bincount(assignments)
        sums = np.column_stack(
            [np.bincount(assignments, column) for column in sample.T]
        )
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    has_min_size = (
        np.bincount(
            _find_nearest_centroids(sample, centres, 1)[:, 0], minlength=len(centres)
        )
        >= k
    )
    return centres[has_min_size] if has_min_size.any() else centres[:1]


def _find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return the indices of up to ``n_nearest`` closest centroids for each point, nearest first."""
    origin = np.median(centres, axis=0)
    n_nearest = min(n_nearest, len(centres))
    batch_size = WORKING_CELLS // len(centres) + 1
    centres = centres - origin
    nearest = np.empty((len(points), n_nearest), np.int64)
    squared_norms = np.einsum("ij,ij->i", centres, centres)
    scaled_centres = -2 * centres.T
    for start in range(0, len(points), batch_size):
        scores = (points[start : start + batch_size] - origin) @ scaled_centres
        scores += squared_norms
        top_indices = (
            scores.argmin(axis=1)[:, None]
            if n_nearest == 1
            else np.argpartition(scores, n_nearest - 1)[:, :n_nearest]
        )
        nearest[start : start + batch_size] = np.take_along_axis(
            top_indices, np.take_along_axis(scores, top_indices, 1).argsort(), 1
        )
    return nearest


def _invert_probes(probes: np.ndarray, n_lists: int) -> list[np.ndarray]:
    """Invert a row-to-lists mapping, returning the row indices for each list."""
    order = np.argsort(
        probes.ravel().astype(np.min_scalar_type(n_lists)), kind="stable"
    )
    return np.split(
        order // probes.shape[1],
        np.bincount(probes.ravel(), minlength=n_lists).cumsum()[:-1],
    )
