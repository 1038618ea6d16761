"""Nearest-neighbour search within one cell. Points are indexed in k-d tree leaves, which are pruned by bounding box."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

LEAF_SIZE = 256
QUERY_BATCH_SIZE = 4_096

# Maps queries and their radii to the query and point indices of all candidate pairs.
NeighbourFinder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SearchSpec:
    """k-NN search settings. Distances are squared and rounded to ``decimals`` if given; ties go to the lower key."""

    k: int
    decimals: int | None
    reach: float

    @property
    def slack(self) -> float:
        """The tolerance within which two distances can tie after rounding."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def run(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        points: np.ndarray,
        keys: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point index and distance of each query's nearest points within its radius."""
        find_candidates = self.finder(points, keys)
        results = []
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            query_idx, point_idx = find_candidates(queries[batch], radii[batch])
            distances = sum((queries[batch][query_idx] - points[point_idx]).T ** 2)
            distances = (
                distances
                if self.decimals is None
                else np.round(distances, self.decimals)
            )
            order = np.lexsort((keys[point_idx], distances, query_idx))
            top_k = order[
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                < self.k
            ]
            results.append(
                (query_idx[top_k] + start, point_idx[top_k], distances[top_k])
            )
        return tuple(np.concatenate(parts) for parts in zip(*results))

    def finder(self, points: np.ndarray, keys: np.ndarray) -> NeighbourFinder:
        """Index a cell's points and return a function that finds candidate neighbours."""
        return partial(
            self._candidates, index=_LeafIndex(points, max(LEAF_SIZE, 2 * self.k))
        )

    def _candidates(
        self, queries: np.ndarray, radii: np.ndarray, index: _LeafIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tighten each query's radius using its nearest leaf, then collect points within it from unpruned leaves."""
        leaf_distances = index.gaps(queries)
        nearest_leaf = leaf_distances.argmin(axis=0)
        radii = radii.copy()
        for leaf_id, leaf in enumerate(index.members):
            leaf_queries = np.flatnonzero(nearest_leaf == leaf_id)
            if len(leaf_queries) and len(leaf) >= self.k:
                distances, error_bound = squared_distances(
                    queries[leaf_queries], index.points[leaf]
                )
                radii[leaf_queries] = np.minimum(
                    radii[leaf_queries],
                    np.partition(distances, self.k - 1)[:, self.k - 1] + error_bound,
                )
        radii = radii * (1 + 1e-12) + self.slack
        (query_factors, leaf_factors), pruning_radii, pairs = (
            index.factors(queries, radii),
            radii * self.reach**2,
            [],
        )
        for leaf_id, (leaf_distance, leaf) in enumerate(
            zip(leaf_distances, index.members)
        ):
            leaf_queries = np.flatnonzero(
                (leaf_distance <= pruning_radii) | (nearest_leaf == leaf_id)
            )
            within_radius = (
                query_factors.take(leaf_queries, axis=0) @ leaf_factors[leaf_id] <= 0
            )
            query_idx, point_idx = np.divmod(np.flatnonzero(within_radius), len(leaf))
            pairs.append((leaf_queries[query_idx], leaf[point_idx]))
        return tuple(np.concatenate(parts) for parts in zip(*pairs))


class _LeafIndex:
    """An index of a cell's points in leaves of at most ``size``, with precomputed values shared across queries."""

    def __init__(self, points: np.ndarray, size: int) -> None:
        self.points = points
        self.members = list(_split_into_leaves(points, np.arange(len(points)), size))
        self._bounds = [
            (points[leaf].min(axis=0)[:, None], points[leaf].max(axis=0)[:, None])
            for leaf in self.members
        ]
        self._origin = np.median(points[:: 1 + len(points) // 512], axis=0)
        self._centred = points - self._origin
        self._norms = np.einsum("ij,ij->i", self._centred, self._centred)
        self._held: dict[type, list[np.ndarray]] = {}

    def gaps(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance from each leaf's bounding box to each query."""
        coords = np.ascontiguousarray(queries.T)
        distances = np.empty((len(self.members), len(queries)))
        deltas = np.empty(coords.shape)
        for leaf_distance, (low, high) in zip(distances, self._bounds):
            np.clip(coords, low, high, out=deltas)
            deltas -= coords
            np.einsum("ij,ij->j", deltas, deltas, out=leaf_distance)
        return distances

    def factors(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return a row per query and a matrix per leaf whose product is at most 0 for every point within the radius.

        The product is the squared distance minus the radius and a margin larger than the rounding error. This allows
        a few false positives but no false negatives. Single precision is used when the radii far exceed that margin.
        """
        centred = queries - self._origin
        norms = np.einsum("ij,ij->i", centred, centred)
        max_norm = max(norms.max(), self._norms.max())
        dtype = (
            np.float32
            if 1e-20 < max_norm < min(1e20, 1e4 * np.median(radii))
            else np.float64
        )
        rtol, atol = (
            4 * (queries.shape[1] + 4) * float(unit)
            for unit in (np.finfo(dtype).eps, np.finfo(dtype).tiny)
        )
        if dtype not in self._held:
            point_factors = np.column_stack(
                [
                    -2 * self._centred,
                    (1 - rtol) * self._norms,
                    np.ones(len(self.points)),
                ]
            )
            self._held[dtype] = [
                np.ascontiguousarray(point_factors[leaf].T, dtype)
                for leaf in self.members
            ]
        offsets = (
            (1 - rtol) * norms - (1 + rtol) * np.minimum(radii, 5 * max_norm) - atol
        )
        return (
            np.column_stack([centred, np.ones(len(queries)), offsets]).astype(dtype),
            self._held[dtype],
        )


def _split_into_leaves(
    points: np.ndarray, indices: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Recursively split at the median of the most dispersed feature until each leaf has at most ``size`` points."""
    if len(indices) <= size:
        yield indices
        return
    mid = len(indices) // 2
    sample = points[indices[:: 1 + len(indices) // 512]]
    axis = np.abs(sample - np.median(sample, axis=0)).sum(axis=0).argmax()
    order = indices[np.argpartition(points[indices, axis], mid)]
    yield from _split_into_leaves(points, order[:mid], size)
    yield from _split_into_leaves(points, order[mid:], size)


def squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances from one matrix product, and a floating-point error bound per query."""
    queries, points = queries - points[0], points - points[0]
    query_norms, point_norms = (
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (queries, points)
    )
    distances = queries @ (-2 * points.T)
    distances += point_norms
    distances += query_norms[:, None]
    return distances, 1e-13 * (query_norms + point_norms.max())
