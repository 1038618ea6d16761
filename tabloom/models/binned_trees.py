"""Histogram-based random forests and gradient-boosted trees, grown level by level on all rows.

Rows are cached with one byte per feature. Each level takes one aggregation, which covers only the smaller child of each
split; its sibling is derived by histogram subtraction. A histogram cell is a complex number holding the total weight in
its real part and the weighted target sum in its imaginary part, so one addition updates both. For 0/1 labels, reducing
variance is equivalent to reducing Gini impurity, and both parts are integers that a task packs into one double.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import islice
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from tabloom.models.predictor import Examples, Predictor, squashed
from tabloom.operators.blocks import to_list_column, to_matrix
from tabloom.operators.execution import SMALL_TABLE_BYTES
from tabloom.operators.ordering import random_sort_key

N_BINS = 32
# Approximate sample size for candidate thresholds, as in MLlib. Splits are then chosen using all rows.
BINNING_SAMPLE_ROWS = 10_000
# Upper bound on features times leaves per tree, which limits its histogram size.
MAX_TREE_CELLS = 1 << 15
# Histogram memory budget per task. Larger forests are grown in several batches of trees.
HISTOGRAM_BYTES = 16 << 20
MIN_TASK_ROWS = 50_000
# Maximum cached bytes that a task reads per pass, regardless of row and feature counts.
MAX_TASK_BYTES = 64 << 20
# A single-tree pass is so short that task startup overhead dominates below this many rows.
MIN_BOOSTING_TASK_ROWS = 250_000
BATCHES_PER_BLOCK = 12
# Minimum rows per node at which a joint histogram of two features saves more than marginalising it costs.
MIN_PAIRED_ROWS = 1_500
# Rounds between caching predictions. Caching copies every block, which costs more than reapplying a few trees per pass.
STORED_ROUNDS = 5
# Cached predictions derive from the previous cache. Recomputing them after this many rounds keeps the lineage short.
CHAIN_ROUNDS = 30
# At these depths, up to the last BRANCH_DEPTH levels grow as local subtrees below nodes with at most BRANCH_ROWS rows.
BRANCHED_DEPTHS = (11, 12)
BRANCH_DEPTH = 8
BRANCH_ROWS = 1_000_000
# Number of trees whose rows are shuffled to subtrees at once, which bounds the size of the shuffle files.
BRANCHED_TREES = 16
# Multiplier for the positive class weight in a packed double. A task's total row weight stays below it.
POSITIVE_UNIT = float(1 << 26)
# Split gain must exceed this fraction of the node's squared mean; anything less is rounding noise.
MIN_GAIN = 1e-20

# A block of rows: bins by feature, labels, and one of random draws, weights or current boosting predictions.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# A full binary tree in heap layout, rooted at 1: each node's split feature, split bin (last to go left) and mean target.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps (block, tree index, mask) to the tree's training rows within the mask and their histogram contributions.
# For both the mask and the returned rows, ``None`` means all rows.
TargetFn = Callable[
    [Block, int, np.ndarray | None], tuple[np.ndarray | None, np.ndarray]
]
# Maps a tree index to its split features and split bins so far, and the frontier nodes that need histograms.
HistogramRequests = Mapping[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TreeEnsemble(Predictor):
    """Trees of equal depth, one per array row, whose leaf values are summed and divided by ``divisor``.

    Node ``n`` routes a row to ``2n + 1`` if feature ``features[n]`` exceeds ``cuts[n]``, and to ``2n`` otherwise.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    divisor: float
    logistic: bool
    compact = False

    def evaluate(self, features: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(features.T)
        rows = np.arange(len(features))
        n_leaves = self.leaves.shape[1]
        total = np.zeros(len(features))
        for split_features, thresholds, leaves in zip(
            self.features, self.cuts, self.leaves
        ):
            total += leaves.take(
                _descend(columns, rows, split_features, thresholds) - n_leaves
            )
        return squashed(total / self.divisor) if self.logistic else total / self.divisor

    def _save_state(self, folder: str) -> dict[str, Any]:
        columns = {
            name: to_list_column(getattr(self, name))
            for name in ("features", "cuts", "leaves")
        }
        trees = SparkSession.active().createDataFrame(
            pa.table({"tree": np.arange(len(self.leaves)), **columns})
        )
        trees.coalesce(1).write.parquet(f"{folder}/trees")
        return {"divisor": self.divisor, "logistic": self.logistic}

    @classmethod
    def _load_state(
        cls, spark: SparkSession, folder: str, state: Mapping[str, Any]
    ) -> Self:
        trees = spark.read.parquet(f"{folder}/trees").toArrow().sort_by("tree")
        return cls(
            *(to_matrix(trees[name]) for name in ("features", "cuts", "leaves")),
            **state,
        )


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters: maximum depth, minimum rows per leaf and random seed."""

    depth: int
    min_leaf_rows: int
    seed: int

    def suits(self, examples: Examples) -> bool:
        """Return whether a full tree of this depth fits within ``MAX_TREE_CELLS``."""
        return examples.width << self.depth <= MAX_TREE_CELLS

    def needs_branches(self, examples: Examples) -> bool:
        """Return whether to use :func:`grow_deep_forest`: the trees are deep and the rows span multiple tasks."""
        is_deep = self.depth in BRANCHED_DEPTHS and replace(
            self, depth=BRANCH_DEPTH
        ).suits(examples)
        return is_deep and examples.rows.count() > MIN_TASK_ROWS


def grow_forest(
    examples: Examples, growth: TreeParams, n_trees: int, n_tried: int
) -> TreeEnsemble:
    """Fit a random forest, sampling ``n_tried`` features per split. Bootstrap counts depend only on the row key."""
    rng = np.random.default_rng(growth.seed % (1 << 64))
    width = examples.width
    batch_size = max(1, HISTOGRAM_BYTES // (4 * N_BINS * width << growth.depth))
    sample_features = partial(_sample_feature_mask, rng, width, n_tried)
    trees = []
    with _bin_examples(examples, growth.seed, MIN_TASK_ROWS) as (blocks, bin_edges):
        for size, targets in _build_bootstrap_batches(
            rng, n_trees, batch_size, examples.classifying
        ):
            trees += _grow_trees(
                partial(_aggregate_histograms, blocks, targets, width),
                size,
                growth,
                sample_features,
            )
    return _build_ensemble(trees, bin_edges, n_trees, logistic=False)


def grow_deep_forest(
    examples: Examples, growth: TreeParams, n_trees: int, n_tried: int
) -> TreeEnsemble:
    """Like :func:`grow_forest`, for trees whose deepest histograms would be far larger than the underlying rows.

    The top levels use distributed histograms. Rows are then grouped by tree and node, and each group grows its subtree
    locally. Nodes with too many rows for one group continue to use distributed histograms.
    """
    rng = np.random.default_rng(growth.seed % (1 << 64))
    width = examples.width
    sample_features, trees = partial(_sample_feature_mask, rng, width, n_tried), []
    roots: dict[int, list[int]] = {}
    n_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        n_cores, math.ceil(examples.rows.count() * BRANCHED_TREES / BRANCH_ROWS)
    )

    def defer_nodes(tree_id: int, nodes: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        children = 2 * nodes
        deferred = (n_rows <= BRANCH_ROWS) & (
            children >= 1 << growth.depth - BRANCH_DEPTH
        )
        deferred &= children < 1 << growth.depth
        if deferred.any():
            roots.setdefault(len(trees) + tree_id, []).extend(
                np.append(children[deferred], children[deferred] + 1).tolist()
            )
        return deferred

    with _bin_examples(examples, growth.seed, MIN_TASK_ROWS) as (blocks, bin_edges):
        for size, targets in _build_bootstrap_batches(rng, n_trees, BRANCHED_TREES):
            offset = len(trees)
            trees += _grow_trees(
                partial(_aggregate_histograms, blocks, targets, width),
                size,
                growth,
                sample_features,
                defer_nodes,
            )
            top_levels = {
                tree_id: (*trees[tree_id][:2], roots.pop(tree_id))
                for tree_id in list(roots)
            }
            groups = blocks.flatMap(
                partial(
                    _partition_by_subtree,
                    targets=targets,
                    first=offset,
                    tops=top_levels,
                )
            ).groupByKey(n_tasks)
            subtrees = groups.map(
                partial(_grow_subtree, growth=growth, n_tried=n_tried)
            )
            for (tree_id, root), subtree in subtrees.collect():
                _graft(trees[tree_id], root, subtree)
            subtrees.cleanShuffleDependencies()
    return _build_ensemble(trees, bin_edges, n_trees, logistic=False)


def fit_boosted_trees(
    examples: Examples, growth: TreeParams, n_rounds: int, learning_rate: float
) -> TreeEnsemble:
    """Fit the first tree to the labels and later trees, scaled by ``learning_rate``, to the negative loss gradient.

    The losses match MLlib: squared error, or twice the log loss for labels -1 and 1 at twice the raw prediction.
    """
    trees: list[Tree] = []
    with _bin_examples(examples, growth.seed, MIN_BOOSTING_TASK_ROWS) as (
        blocks,
        bin_edges,
    ):
        cached_rdds: list[RDD] = []
        n_cached_trees = 0
        try:
            for tree_id in range(n_rounds):
                reset_lineage = tree_id % CHAIN_ROUNDS == 0
                if reset_lineage or tree_id - n_cached_trees == STORED_ROUNDS:
                    source, new_trees = (
                        (blocks, trees[:])
                        if reset_lineage
                        else (cached_rdds[-1], trees[n_cached_trees:])
                    )
                    cached_rdds.append(
                        _kept(
                            source.map(
                                partial(
                                    _update_predictions,
                                    trees=new_trees,
                                    afresh=reset_lineage,
                                )
                            )
                        )
                    )
                    n_cached_trees = tree_id
                scored = cached_rdds[-1].map(
                    partial(
                        _update_predictions, trees=trees[n_cached_trees:], afresh=False
                    )
                )
                targets = partial(
                    _gradient_targets,
                    classifying=examples.classifying,
                    first=not tree_id,
                )
                ((split_features, split_bins, means),) = _grow_trees(
                    partial(_aggregate_histograms, scored, targets, examples.width),
                    1,
                    growth,
                )
                trees.append(
                    (
                        split_features,
                        split_bins,
                        means * (learning_rate if tree_id else 1),
                    )
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
    return _build_ensemble(
        trees, bin_edges, 0.5 if examples.classifying else 1, examples.classifying
    )


def _build_ensemble(
    trees: Sequence[Tree], bin_edges: np.ndarray, divisor: float, logistic: bool
) -> TreeEnsemble:
    features, split_bins, means = map(np.array, zip(*trees))
    return TreeEnsemble(
        features,
        bin_edges[features, split_bins],
        means[:, features.shape[1] :].copy(),
        divisor,
        logistic,
    )


def _kept(blocks: RDD) -> RDD:
    """Persist blocks deserialised. An RDD avoids query planning overhead across hundreds of short passes."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


@contextmanager
def _bin_examples(
    examples: Examples, seed: int, min_task_rows: int
) -> Iterator[tuple[RDD, np.ndarray]]:
    """Yield the binned rows as cached blocks in balanced, size-bounded partitions, along with the upper bin edges."""
    n_rows = examples.rows.count()
    width = examples.width
    random_key = random_sort_key("key", seed)
    bin_edges = _compute_bin_edges(examples, n_rows, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.array(
                list(
                    map(
                        np.searchsorted,
                        bin_edges[:, :-1],
                        to_matrix(batch["features"]).T,
                    )
                ),
                np.uint8,
            )
            arrays = (bins, batch["label"].to_numpy(), batch["draw"].to_numpy())
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["bins", "labels", "draws"]
            )

    def decode(rows: Iterator[tuple[bytes, bytes, bytes]]) -> Iterator[Block]:
        while batches := list(islice(rows, BATCHES_PER_BLOCK)):
            bins, labels, draws = zip(*batches)
            columns = np.hstack(
                [np.frombuffer(buffer, np.uint8).reshape(width, -1) for buffer in bins]
            )
            yield columns, np.frombuffer(b"".join(labels)), np.frombuffer(
                b"".join(draws), np.uint64
            )

    n_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(n_rows * (width + 16) / MAX_TASK_BYTES)
    n_tasks = max(
        1,
        min_tasks,
        min(
            math.ceil(n_rows / min_task_rows), n_cores * math.ceil(min_tasks / n_cores)
        ),
    )
    rows = examples.rows.selectExpr(
        "features", "double(label) AS label", f"{random_key} AS draw"
    )
    encoded = rows.mapInArrow(encode, "bins BINARY, labels BINARY, draws BINARY")
    blocks = _kept(encoded.repartition(n_tasks).rdd.mapPartitions(decode))
    try:
        yield blocks, bin_edges
    finally:
        blocks.unpersist()


def _compute_bin_edges(examples: Examples, n_rows: int, seed: int) -> np.ndarray:
    """Return the upper bin edges for each feature. The last edge and any unused edges are infinite."""
    random_key = random_sort_key("key", seed, "'cuts'")
    sampled_rows = examples.rows.where(
        f"pmod({random_key}, {max(n_rows, 1)}) < {BINNING_SAMPLE_ROWS}"
    )
    sample = sampled_rows.select("features").limit(2 * BINNING_SAMPLE_ROWS).toArrow()
    if 2 * len(sample) < min(n_rows, BINNING_SAMPLE_ROWS):
        # Rows with the same key are sampled together, so low key cardinality can leave the sample too small.
        sample = (
            examples.rows.select("features")
            .sample(min(1.0, BINNING_SAMPLE_ROWS / n_rows), seed)
            .toArrow()
        )
    bin_edges = np.full((examples.width, N_BINS), np.inf)
    for feature_edges, column in zip(
        bin_edges, to_matrix(sample["features"]).T if len(sample) else ()
    ):
        values, counts = np.unique(column, return_counts=True)
        split_idx = np.arange(len(values) - 1)
        if len(values) > N_BINS:
            # Split where the cumulative count is closest to each quantile, without duplicating an edge.
            steps = np.arange(1, N_BINS)
            cum_counts = counts.cumsum()
            nearest = np.searchsorted(
                cum_counts[:-1] + cum_counts[1:],
                2 * steps * len(column) / N_BINS,
                side="right",
            )
            split_idx = np.intersect1d(
                split_idx, np.maximum.accumulate(nearest - steps) + steps
            )
        midpoints = values[split_idx] / 2 + values[split_idx + 1] / 2
        feature_edges[: len(split_idx)] = np.where(
            midpoints < values[split_idx + 1], midpoints, values[split_idx]
        )
    return bin_edges


def _sample_feature_mask(
    random: np.random.Generator, width: int, n_tried: int, n_nodes: int
) -> np.ndarray:
    return random.random((n_nodes, width)).argsort(axis=1) < n_tried


def _build_bootstrap_batches(
    random: np.random.Generator, n_trees: int, batch_size: int, binary: bool = False
) -> list[tuple[int, TargetFn]]:
    """Return the tree count and Poisson bootstrap target function for each batch of trees."""
    multipliers = random.integers(0, 1 << 64, n_trees, np.uint64) | np.uint64(1)
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    poisson = np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        np.uint8
    )
    batches = np.split(multipliers, range(batch_size, n_trees, batch_size))
    return [
        (
            len(batch),
            partial(
                _bootstrap_targets, multipliers=batch, poisson=poisson, binary=binary
            ),
        )
        for batch in batches
    ]


def _partition_by_subtree(
    block: Block,
    targets: TargetFn,
    first: int,
    tops: Mapping[int, tuple[np.ndarray, np.ndarray, list[int]]],
) -> Iterator[tuple[tuple[int, int], Block]]:
    """Yield in-bag rows and weights, keyed by (tree index, subtree root). ``targets`` starts at tree ``first``."""
    bins, labels, _ = block
    binned = _BinnedRows(bins)
    for tree_id, (split_features, split_bins, roots) in tops.items():
        depth = max(roots).bit_length() - 1
        rows, stats = targets(block, tree_id - first, np.ones(len(labels), bool))
        row_nodes = _take_rows(
            binned.route(split_features[: 1 << depth], split_bins[: 1 << depth])[0],
            rows,
        )
        for root in roots:
            if len(
                positions := np.flatnonzero(
                    row_nodes == root << depth + 1 - root.bit_length()
                )
            ):
                subtree_rows = _take_rows(rows, positions)
                weights = _take_rows(stats, positions).real.astype(np.uint8)
                yield (tree_id, root), (
                    bins.take(subtree_rows, axis=1),
                    _take_rows(labels, subtree_rows),
                    weights,
                )


def _grow_subtree(
    group: tuple[tuple[int, int], Iterable[Block]], growth: TreeParams, n_tried: int
) -> tuple[tuple[int, int], Tree]:
    (tree_id, root), blocks = group
    block = tuple(map(np.hstack, zip(*blocks)))
    width = len(block[0])
    subtree_params = replace(growth, depth=growth.depth + 1 - root.bit_length())
    sample_features = partial(
        _sample_feature_mask,
        np.random.default_rng([growth.seed % (1 << 64), tree_id, root]),
        width,
        n_tried,
    )

    def compute_histograms(wanted: HistogramRequests) -> dict[int, np.ndarray]:
        return dict(_count([block], _weighted_targets, width, wanted))

    return (tree_id, root), _grow_trees(
        compute_histograms, 1, subtree_params, sample_features
    )[0]


def _graft(tree: Tree, root: int, branch: Tree) -> None:
    for tree_array, subtree_array in zip(tree, branch):
        for level in (
            1 << depth for depth in range(len(subtree_array).bit_length() - 1)
        ):
            tree_array[root * level : (root + 1) * level] = subtree_array[
                level : 2 * level
            ]


def _weighted_targets(
    block: Block, _: int, mask: np.ndarray | None
) -> tuple[np.ndarray | None, np.ndarray]:
    rows = None if mask is None else np.flatnonzero(mask)
    weights = _take_rows(block[2], rows).astype(float)
    return rows, _pack_target_stats(weights, weights * _take_rows(block[1], rows))


def _take_rows(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    return values if rows is None else values.take(rows, mode="wrap")


def _bootstrap_targets(
    block: Block,
    no: int,
    mask: np.ndarray | None,
    multipliers: np.ndarray,
    poisson: np.ndarray,
    binary: bool,
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return bootstrap rows and target stats. At the root, zero-weighting out-of-bag rows is cheaper than filtering."""
    _, labels, draws = block
    hashes = draws * multipliers[no]
    min_in_bag_hash = np.uint64(poisson.searchsorted(np.uint8(1))) << np.uint64(48)
    rows = None if mask is None else np.flatnonzero(mask & (hashes >= min_in_bag_hash))
    hashes = _take_rows(hashes, rows)
    hashes >>= np.uint64(48)
    weights = _take_rows(poisson, hashes.view(np.int64)).astype(float)
    labels = _take_rows(labels, rows)
    if binary:
        weights *= labels * POSITIVE_UNIT + 1
    return rows, weights if binary else _pack_target_stats(weights, weights * labels)


def _gradient_targets(
    block: Block, _: int, mask: np.ndarray | None, classifying: bool, first: bool
) -> tuple[np.ndarray | None, np.ndarray]:
    rows = None if mask is None else np.flatnonzero(mask)
    labels = _take_rows(block[1], rows)
    predictions = _take_rows(block[2], rows)
    if classifying:
        signed_labels = 2 * labels - 1
        targets = signed_labels if first else 2 * (signed_labels - np.tanh(predictions))
    else:
        targets = labels if first else 2 * (labels - predictions)
    return rows, _pack_target_stats(1, targets)


def _pack_target_stats(weights: np.ndarray | int, sums: np.ndarray) -> np.ndarray:
    stats = np.empty(len(sums), complex)
    stats.real, stats.imag = weights, sums
    return stats


def _update_predictions(block: Block, trees: Sequence[Tree], afresh: bool) -> Block:
    bins, labels, predictions = block
    binned = _BinnedRows(bins)
    predictions = np.zeros(len(labels)) if afresh else predictions
    for split_features, split_bins, means in trees:
        predictions = predictions + _take_rows(
            means, binned.route(split_features, split_bins)[0]
        )
    return bins, labels, predictions


class _BinnedRows:
    """A block's binned features, with cached split bitmaps and feature bundles shared by all trees in a pass."""

    def __init__(self, bins: np.ndarray) -> None:
        self.bins, (self.width, self.n_rows) = bins, bins.shape
        self._above = np.empty((self.width * N_BINS, -(-self.n_rows // 8)), np.uint8)
        self._compared = np.zeros(len(self._above), bool)
        self._bundled: dict[int, list[tuple[list[int], np.ndarray]]] = {}

    def route(
        self, split_features: np.ndarray, split_bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route rows through the given levels, returning each row's node and a row bitmap for each frontier node.

        Each split is evaluated only once across all trees, and bitmaps route eight rows per byte.
        """
        splits = split_features * N_BINS + split_bins
        for split in set(splits[~self._compared[splits]].tolist()):
            self._above[split] = np.packbits(
                self.bins[split // N_BINS] > split % N_BINS
            )
        self._compared[splits] = True
        nodes = np.ones(self.n_rows, np.min_scalar_type(2 * len(split_features) - 1))
        bitmaps = np.full((1, self._above.shape[1]), 255, np.uint8)
        while (level := len(bitmaps)) < len(split_features):
            children = np.empty((2 * level, bitmaps.shape[1]), np.uint8)
            right = np.bitwise_and(
                bitmaps, self._above[splits[level : 2 * level]], out=children[1::2]
            )
            np.bitwise_xor(bitmaps, right, out=children[::2])
            nodes += nodes
            nodes += self.any_of(right).view(np.uint8)
            bitmaps = children
        return nodes, bitmaps

    def any_of(self, members: np.ndarray) -> np.ndarray:
        """Return the union of the given row bitmaps as a boolean mask."""
        return np.unpackbits(np.bitwise_or.reduce(members), count=self.n_rows).view(
            bool
        )

    def count(
        self,
        totals: np.ndarray,
        rows: np.ndarray | None,
        row_slots: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Accumulate the rows' target stats into ``totals``, indexed by feature, node slot and bin."""
        n_nodes = totals.shape[1]
        capacity = N_BINS**2 if len(stats) >= MIN_PAIRED_ROWS * n_nodes else N_BINS
        offsets = row_slots.astype(np.min_scalar_type(n_nodes * capacity)) * capacity
        cell_ids = np.empty(len(stats), np.intp)
        for features, codes in self._bundles(capacity):
            joint = np.zeros((n_nodes, capacity), stats.dtype)
            sizes = [self._sizes[feature] for feature in features]
            cell_ids[:] = offsets + _take_rows(codes, rows)
            np.add.at(joint.ravel(), cell_ids, stats)
            joint = joint[:, : math.prod(sizes)]
            for feature, size in zip(features[:-1], sizes):
                joint = joint.reshape(n_nodes, size, -1)
                totals[feature, :, :size] += joint.sum(axis=2)
                joint = joint.sum(axis=1)
            totals[features[-1], :, : sizes[-1]] += joint

    def _bundles(self, capacity: int) -> list[tuple[list[int], np.ndarray]]:
        """Return feature bundles of at most ``capacity`` bin combinations, each with its per-row joint bin codes."""
        if capacity not in self._bundled:
            bundles, n_combinations = [], math.inf
            for feature in np.argsort(self._sizes, kind="stable")[::-1].tolist():
                size = self._sizes[feature]
                column = self.bins[feature]
                n_combinations *= size
                if n_combinations > capacity:
                    bundles.append(([feature], column))
                    n_combinations = size
                else:
                    features, codes = bundles.pop()
                    bundles.append(
                        ([*features, feature], codes * np.uint16(size) + column)
                    )
            self._bundled[capacity] = bundles
        return self._bundled[capacity]

    @cached_property
    def _sizes(self) -> list[int]:
        return (self.bins.max(axis=1) + 1).tolist()


def _descend(
    columns: np.ndarray,
    rows: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Traverse the given levels of a tree in heap layout and return the node that each row reaches."""
    if len(split_features) == 1:
        return np.ones(len(rows), np.intp)
    values = columns.ravel()
    offsets = split_features * columns.shape[1]
    nodes = 2 + (columns[split_features[1]].take(rows) > thresholds[1])
    for _ in range(len(split_features).bit_length() - 2):
        positions = offsets.take(nodes)
        positions += rows
        goes_right = values.take(positions) > thresholds.take(nodes)
        nodes += nodes
        nodes += goes_right
    return nodes


def _grow_trees(
    compute_histograms: Callable[[HistogramRequests], dict[int, np.ndarray]],
    n_trees: int,
    growth: TreeParams,
    sample_features: Callable[[int], np.ndarray] | None = None,
    defer_nodes: Callable[[int, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> list[Tree]:
    """Grow trees together, one pass per level. An unsplit node passes all its rows and its mean to its left child.

    ``defer_nodes`` receives a tree's newly split nodes and their sizes, and flags those whose subtrees grow separately.
    """
    size = 1 << growth.depth
    trees = [
        (
            np.zeros(size, np.intp),
            np.full(size, N_BINS - 1, np.uint8),
            np.zeros(2 * size),
        )
        for _ in range(n_trees)
    ]
    frontier = {tree_id: np.array([1]) for tree_id in range(n_trees)}
    parent_cells = {}
    for level in (1 << depth for depth in range(growth.depth)):
        requests = {
            i: (trees[i][0][:level], trees[i][1][:level], nodes)
            for i, nodes in frontier.items()
        }
        for _, _, means in trees:
            means[2 * level : 4 * level] = means[level : 2 * level].repeat(2)
        for tree_id, cells in sorted(compute_histograms(requests).items()):
            (split_features, split_bins, means), nodes = trees[tree_id], frontier.pop(
                tree_id
            )
            if level > 1:
                nodes, cells = np.concatenate([nodes, nodes ^ 1]), np.concatenate(
                    [cells, parent_cells.pop(tree_id) - cells]
                )
            else:
                means[1:4] = _mean(cells[0, 0].sum())
            split_idx, features, bins, child_stats = _find_best_splits(
                cells,
                growth.min_leaf_rows,
                sample_features and sample_features(len(nodes)),
            )
            nodes = nodes[split_idx]
            split_features[nodes], split_bins[nodes] = features, bins
            means[2 * nodes], means[2 * nodes + 1] = map(_mean, child_stats)
            active = (
                ~defer_nodes(tree_id, nodes, sum(child_stats).real)
                if defer_nodes
                else np.ones(len(nodes), bool)
            )
            if active.any():
                frontier[tree_id], parent_cells[tree_id] = (
                    2 * nodes + (child_stats[1].real < child_stats[0].real)
                )[active], cells[split_idx[active]]
    return trees


def _count(
    blocks: Iterable[Block], targets: TargetFn, width: int, wanted: HistogramRequests
) -> list[tuple[int, np.ndarray]]:
    """Compute each tree's histograms over the given blocks, indexed by node, feature and bin."""
    totals = {
        tree_id: np.zeros((width, len(nodes), N_BINS), complex)
        for tree_id, (_, _, nodes) in wanted.items()
    }
    is_packed = False
    for block in blocks:
        binned = _BinnedRows(block[0])
        for tree_id, (split_features, split_bins, nodes) in wanted.items():
            row_nodes, bitmaps = binned.route(split_features, split_bins)
            mask = (
                binned.any_of(bitmaps[nodes - len(split_features)])
                if len(split_features) > 1
                else None
            )
            rows, stats = targets(block, tree_id, mask)
            node_slots = np.zeros(2 * len(split_features), row_nodes.dtype)
            node_slots[nodes] = np.arange(len(nodes))
            row_slots = (
                node_slots[1:]
                if rows is None
                else _take_rows(node_slots, _take_rows(row_nodes, rows))
            )
            binned.count(totals[tree_id], rows, row_slots, stats)
            is_packed = np.isrealobj(stats)
    for cells in totals.values() if is_packed else ():
        cells.imag = np.floor(cells.real / POSITIVE_UNIT)
        cells.real -= cells.imag * POSITIVE_UNIT
    return [(tree_id, cells.swapaxes(0, 1)) for tree_id, cells in totals.items()]


def _aggregate_histograms(
    blocks: RDD, targets: TargetFn, width: int, wanted: HistogramRequests
) -> dict[int, np.ndarray]:
    """Sum the partial histograms from :func:`_count` across all partitions."""
    if not wanted:
        return {}
    partials = blocks.mapPartitions(
        partial(_count, targets=targets, width=width, wanted=wanted)
    )
    n_tasks = blocks.getNumPartitions()
    if (
        16
        * N_BINS
        * width
        * sum(len(nodes) for _, _, nodes in wanted.values())
        * n_tasks
        <= SMALL_TABLE_BYTES
    ):
        histograms = partials.collect()
    else:
        merged = partials.reduceByKey(
            np.add, min(n_tasks, len(wanted), blocks.context.defaultParallelism)
        )
        histograms = merged.collect()
        merged.cleanShuffleDependencies()
    return {
        tree_id: reduce(np.add, (cells for key, cells in histograms if key == tree_id))
        for tree_id in wanted
    }


def _mean(cells: np.ndarray) -> np.ndarray:
    return cells.imag / np.maximum(cells.real, 1)


def _find_best_splits(
    cells: np.ndarray, min_leaf_rows: int, feature_mask: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return the indices of splittable nodes, their best split features and bins, and their left and right totals."""
    left = cells.cumsum(axis=2)
    total = left[..., -1:]
    right = total - left
    gains = (
        left.real
        * right.real
        * ((_mean(left) - _mean(right)) / np.maximum(total.real, 1)) ** 2
    )
    valid = (np.minimum(left.real, right.real) >= min_leaf_rows) & (cells.real > 0)
    valid &= gains > MIN_GAIN * _mean(total) ** 2
    gains = np.where(
        valid if feature_mask is None else valid & feature_mask[..., None], gains, 0
    ).reshape(len(cells), -1)
    best_gains = gains.max(axis=1, keepdims=True)
    split_idx = np.flatnonzero(best_gains)
    # Break near-ties by taking the first candidate, so the result does not depend on summation order.
    features, bins = np.divmod(
        (gains >= best_gains * (1 - 1e-9)).argmax(axis=1)[split_idx], N_BINS
    )
    return (
        split_idx,
        features,
        bins,
        (left[split_idx, features, bins], right[split_idx, features, bins]),
    )
