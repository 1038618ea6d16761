"""Block-based verification of candidate pairs, without materialising the pairs.

Variants of one template share signatures whether or not they meet the similarity threshold, so the number of candidate
pairs can be quadratic. Related nodes are therefore grouped into blocks of bounded size. Each node is matched to
candidate blocks by signature, and a task computes all intersections for a pair of blocks (a tile) at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    shiftleft,
    xxhash64,
)

from tabloom.llm.dataflow import flag_candidate_rows, stored
from tabloom.llm.words import enumerate_lists, lengths_to_offsets
from tabloom.operators.skew import join_salted, join_skewed
from tabloom.session import task_count

BLOCK_NODES = 1024
MIN_BLOCK_NODES = 64
BLOCK_SHINGLES = 1 << 18
# A matrix product handles about this many pairs in the time that it takes to count one pair directly.
DENSE_SPEEDUP_FACTOR = 512
WORKING_CELLS = 1 << 19
# In a cluster of near-duplicates every pair is an edge, so a tile materialises only this many pairs at a time.
PAIRS_PER_BATCH = 1 << 15

EDGE_SCHEMA = "a BIGINT, b BIGINT, jaccard DOUBLE"


def find_all_edges(
    entries: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return every similar pair of nodes once."""
    tiles = _group_by_block_pair(
        entries.withColumn("component", col("node")), shingle_sets
    )
    return tiles.applyInArrow(
        lambda tile: pa.concat_tables(_iter_tile_edges(tile, threshold)), EDGE_SCHEMA
    )


def find_component_edges(
    entries: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges that connect components containing similar nodes, reduced to a spanning forest per tile."""
    return _group_by_block_pair(entries, shingle_sets).applyInArrow(
        lambda tile: _tile_spanning_edges(tile, threshold), "a BIGINT, b BIGINT"
    )


def _group_by_block_pair(entries: DataFrame, shingle_sets: DataFrame) -> GroupedData:
    """Group shingle sets by block pair, keeping those that may match a different component in the other block."""
    shared_entries = stored(_filter_shared_signatures(entries))
    nodes = stored(_assign_blocks(shared_entries))
    candidates = stored(
        _find_candidate_blocks(
            stored(join_skewed(shared_entries, nodes, ["node"], "count", "signature"))
        )
    )
    degrees = candidates.groupBy("node").count()
    candidate_sets = (
        flag_candidate_rows(shingle_sets, col("node"), degrees.select("node"), "wanted")
        .where("wanted")
        .select("node", "shingles")
    )
    joined = join_salted(
        candidates, candidate_sets, ["node"], "count", "first, second", "inner", degrees
    )
    return joined.repartition(
        task_count(shingle_sets.sparkSession), "first", "second"
    ).groupBy("first", "second")


def _filter_shared_signatures(entries: DataFrame) -> DataFrame:
    """Keep entries whose signature spans multiple components, and add its most frequent component as ``main``."""
    sort_key = shiftleft("count", 24) + pmod(xxhash64("component"), 1 << 24)
    signatures = (
        entries.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.sum("count").alias("n_entries"),
            max_by("component", sort_key).alias("main"),
            F.max("count"),
        )
        .where("n_entries > `max(count)`")
        .select("signature", "n_entries", "main")
    )
    return join_skewed(
        entries, stored(signatures), ["signature"], "n_entries", "node", "inner"
    )


def _assign_blocks(shared_entries: DataFrame) -> DataFrame:
    """Assign nodes to blocks by their most frequent signature's ``main`` component and whether they belong to it."""
    nodes = shared_entries.groupBy("node", "component", "size").agg(
        max_by("main", "n_entries").alias("main"), count("*").alias("count")
    )
    nodes = stored(
        nodes.withColumn("crowd", xxhash64("main", col("main") == col("component")))
    )
    # Split sufficiently large clusters into enough blocks for the block pairs to occupy every task.
    blocks_for_parallelism = least(
        count("*") / MIN_BLOCK_NODES, lit(math.sqrt(task_count(nodes.sparkSession)))
    )
    n_blocks = ceil(
        greatest(
            blocks_for_parallelism,
            count("*") / BLOCK_NODES,
            F.sum("size") / BLOCK_SHINGLES,
        )
    )
    clusters = stored(
        nodes.groupBy("crowd").agg(
            count("*").alias("n_nodes"), n_blocks.alias("n_blocks")
        )
    )
    block = xxhash64("crowd", pmod(xxhash64("node"), col("n_blocks")))
    return join_skewed(nodes, clusters, ["crowd"], "n_nodes", "node").select(
        "node", "count", block.alias("block")
    )


def _find_candidate_blocks(entries: DataFrame) -> DataFrame:
    """Match each node to the blocks that share one of its signatures and satisfy that signature's size bounds.

    A node outside the signature's ``main`` component is flagged as ``stray`` and matched to all such blocks. Other
    nodes are matched only to blocks that contain a flagged node.
    """
    entries = entries.withColumn("stray", col("component") != col("main"))
    join_flags = array_distinct(array(lit(True), ~bool_or("stray")))
    blocks = entries.groupBy("signature", col("block").alias("other")).agg(
        F.min("size").alias("other_size"),
        F.max("largest").alias("other_largest"),
        explode(join_flags).alias("stray"),
    )
    join_keys = ["signature", "stray"]
    return (
        join_skewed(
            entries,
            stored(blocks),
            join_keys,
            "count",
            "node",
            "inner",
            entries.groupBy(*join_keys).count(),
        )
        .where("size <= other_largest AND other_size <= largest")
        .selectExpr(
            "node",
            "component",
            "block",
            "least(block, other) AS first",
            "greatest(block, other) AS second",
        )
        .distinct()
    )


def _iter_tile_edges(tile: pa.Table, threshold: Fraction) -> Iterator[pa.Table]:
    """Yield batches of component IDs and Jaccard similarities for all similar pairs across a tile's two blocks."""
    sides = [
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("first", "second")
    ]
    left, right = (side["shingles"].combine_chunks() for side in sides)
    intersections = intersection_sizes(left, right)
    batch_size = max(1, PAIRS_PER_BATCH // max(len(right), 1))
    for start in range(0, max(len(left), 1), batch_size):
        intersection = intersections[start : start + batch_size]
        union = (
            np.add.outer(
                left[start : start + batch_size].value_lengths(), right.value_lengths()
            )
            - intersection
        )
        rows, columns = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        a = sides[0]["component"].to_numpy()[start + rows]
        b = sides[1]["component"].to_numpy()[columns]
        edges = pa.table(
            {
                "a": a,
                "b": b,
                "jaccard": intersection[rows, columns] / union[rows, columns],
            }
        )
        yield edges.filter(a < b if tile["first"][0] == tile["second"][0] else a != b)


def _tile_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of a tile's edges, with at most one edge per component."""
    forests = map(_spanning_forest, _iter_tile_edges(tile, threshold))
    return reduce(
        lambda acc, forest: _spanning_forest(pa.concat_tables([acc, forest])), forests
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets.

    Shingles shared by many pairs are counted by dense matrix multiplication. The rest are counted pair by pair.
    """
    vocabulary, inverse = np.unique(
        np.concatenate([left.flatten(), right.flatten()]), return_inverse=True
    )
    shingle_ids = np.split(inverse, [len(left.flatten())])
    set_indices = [sets.value_parent_indices().to_numpy() for sets in (left, right)]
    n_left, n_right = (
        np.bincount(ids, minlength=len(vocabulary)) for ids in shingle_ids
    )
    intersections = np.zeros((len(left), len(right)), np.int64)

    is_dense = n_left * n_right * DENSE_SPEEDUP_FACTOR > intersections.size
    width = (
        min(WORKING_CELLS // max(intersections.shape), np.count_nonzero(is_dense)) + 1
    )
    chunk_ids, columns = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), width
    )
    for chunk_id in range(chunk_ids.max() + 1):
        matrices = [
            np.zeros((n_sets, width), np.float32) for n_sets in intersections.shape
        ]
        for matrix, ids, rows in zip(matrices, shingle_ids, set_indices):
            in_chunk = chunk_ids[ids] == chunk_id
            matrix[rows[in_chunk], columns[ids[in_chunk]]] = 1
        intersections += (matrices[0] @ matrices[1].T).astype(np.int32)

    n_matches = np.where(is_dense, 0, n_right)[shingle_ids[0]]
    postings = set_indices[1][np.argsort(shingle_ids[1])]
    offsets = lengths_to_offsets(n_right)
    for batch in np.array_split(
        np.flatnonzero(n_matches), n_matches.sum() // WORKING_CELLS + 1
    ):
        parent_indices, positions = enumerate_lists(n_matches[batch])
        np.add.at(
            intersections,
            (
                set_indices[0][batch][parent_indices],
                postings[offsets[shingle_ids[0][batch]][parent_indices] + positions],
            ),
            1,
        )
    return intersections


def _spanning_forest(links: pa.Table) -> pa.Table:
    """Replace the edges with one edge from each non-root node to its root, preserving connectivity."""
    nodes, inverse = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    pairs = inverse.reshape(2, -1)
    roots = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])
