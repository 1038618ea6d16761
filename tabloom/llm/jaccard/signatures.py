"""Prefix-filtering signatures used as join keys: individual rare shingles and combinations of frequent ones.

All sets use the same ordering, by frequency class and then by hash. In the class indexed by k-combinations, two sets
with no common signature share at most k - 1 shingles per cell, so each additional shingle in that cell is a mismatch.
The prefix is extended until the mismatches rule out meeting the threshold. Cells are hash partitions of a class, each
holding only a few shingles of a prefix, which keeps the number of combinations linear in the size of the set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tabloom.llm.words import enumerate_lists, splitmix64

# Maximum document frequencies for indexing shingles individually and in pairs. More frequent ones use triples.
FREQUENCY_CLASS_LIMITS = (32, 2048)
ENTRY_SCHEMA = (
    "signature BIGINT, node BIGINT, size BIGINT, largest BIGINT, oddness BIGINT"
)

_ARITIES = range(2, len(FREQUENCY_CLASS_LIMITS) + 2)
# Maximum number of shingles two sets can share per cell without sharing a signature, summed over all classes.
_SLACK = sum(arity - 1 for arity in _ARITIES)
_BATCH_ENTRIES = 1 << 16


def index_entries(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Expand shingle sets (node, n_private, shingles, frequent) into one index entry per signature.

    ``largest`` is the maximum size of a set that could still meet the threshold if this is the first shared signature.
    ``oddness`` counts the shingles that distinguish the node from others with that signature.
    """
    pending, n_pending = [], 0
    for batch in batches:
        for node, n_unique, shingles, frequent in zip(
            *(batch[name] for name in batch.schema.names)
        ):
            hashes = shingles.values.to_numpy().view(np.uint64)
            arities = np.ones(len(hashes), np.int8)
            if frequent.is_valid:
                positions, frequencies = (
                    column.to_numpy() for column in frequent.values.flatten()
                )
                arities[positions] += np.searchsorted(
                    FREQUENCY_CLASS_LIMITS, frequencies
                ).astype(np.int8)
            pending.append(
                _build_index_entries(
                    node.as_py(), n_unique.as_py(), hashes, arities, threshold
                )
            )
            n_pending += pending[-1].shape[1]
            if n_pending >= _BATCH_ENTRIES:
                yield _to_record_batch(pending)
                pending, n_pending = [], 0
    if pending:
        yield _to_record_batch(pending)


def _to_record_batch(entries: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.hstack(entries)), ["signature", "node", "size", "largest", "oddness"]
    )


def _build_index_entries(
    node: int,
    n_unique: int,
    hashes: np.ndarray,
    arities: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    size = len(hashes)
    n_rare = np.count_nonzero(arities == 1)
    keys, mismatches = compute_signatures(hashes, arities, threshold)
    max_overlap = size - np.maximum(mismatches, n_unique)
    max_match_size = (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - size
    )
    outlier_score = np.where(mismatches < n_rare, n_unique, n_rare)
    return np.stack(
        np.broadcast_arrays(
            keys.view(np.int64), node, size, max_match_size, outlier_score
        )
    )


def compute_signatures(
    hashes: np.ndarray, arities: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted set's signatures, each with the minimum mismatch count if it is the first shared signature.

    A pair uses the cell count of its smaller set, so each set is partitioned for every size a smaller match could have.
    """
    size = len(hashes)
    min_match_size = math.ceil(threshold * size)
    max_mismatches = size - min_match_size
    rare_prefix = hashes[arities == 1][: max_mismatches + 1]
    keys = [rare_prefix]
    mismatches = [np.arange(len(rare_prefix))]
    if len(rare_prefix) > max_mismatches:
        return rare_prefix, mismatches[0]
    for n_cells in {
        _cell_count(bits, threshold)
        for bits in range(min_match_size.bit_length(), size.bit_length() + 1)
    }:
        n_mismatches = len(rare_prefix)
        for arity in _ARITIES:
            class_keys, class_mismatches = _prefix_combinations(
                hashes[arities == arity],
                arity,
                n_cells,
                max_mismatches + 1 - n_mismatches,
            )
            keys.append(class_keys)
            mismatches.append(n_mismatches + class_mismatches)
            n_mismatches += class_mismatches.max(initial=-1) + 1
    keys = np.concatenate(keys)
    mismatches = np.concatenate(mismatches)
    order = np.argsort(mismatches)
    keys, first_indices = np.unique(keys[order], return_index=True)
    return keys, mismatches[order][first_indices]


def _cell_count(size_bits: int, threshold: Fraction) -> int:
    """Return a cell count low enough that similar sets with sizes of this bit length must share a signature."""
    return math.floor(threshold * (1 << size_bits - 1) / (_SLACK + 1))


def _prefix_combinations(
    hashes: np.ndarray, arity: int, n_cells: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the prefix through one class until ``wanted`` shingles have completed a combination within their cell.

    Return each combination's hash and mismatch count: the number of earlier shingles that completed a combination.
    Sets too small for even one cell are indexed by individual shingles in every class.
    """
    if n_cells == 0:
        arity, n_cells = 1, 1
    cells = hashes % n_cells
    cell_order = np.argsort(cells, kind="stable")
    rank = np.arange(len(hashes)) - np.searchsorted(
        cells[cell_order], cells[cell_order]
    )
    eligible_indices = np.flatnonzero(rank >= arity - 1)
    indices = eligible_indices[np.argsort(cell_order[eligible_indices])[:wanted]]
    keys = hashes[cell_order[indices]]
    mismatches = np.arange(len(indices))
    for _ in range(arity - 1):
        parent_indices, offsets = enumerate_lists(rank[indices])
        indices = indices[parent_indices] - 1 - offsets
        keys = splitmix64(keys[parent_indices]) + hashes[cell_order[indices]]
        mismatches = mismatches[parent_indices]
    return keys, mismatches
