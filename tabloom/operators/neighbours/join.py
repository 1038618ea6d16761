"""Distributed k-nearest-neighbour join.

Both tables are partitioned by k-d tree cell. Each query first searches its own cell, which gives an upper bound on
the distance to its neighbours. Only queries whose search radius crosses a cell boundary are then routed to the other
cells within that radius. Neither table is broadcast.

In high dimensions, the number of cells within the radius grows with the table. The approximate search therefore uses
k-means cells instead, and probes a fixed number of them per query.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, expr

from tabloom.functions.sql import literal, names
from tabloom.operators.blocks import keyed_schema, to_matrix
from tabloom.operators.execution import checkpoint, broadcast_if_small
from tabloom.operators.neighbours.cells import (
    KDTreeSplits,
    build_kd_tree,
    find_cells_within_distance,
    with_home_cell,
)
from tabloom.operators.neighbours.clusters import (
    CELL_PROBES,
    IVFSearch,
    build_cell_router,
    get_probe_count,
)
from tabloom.operators.neighbours.search import SearchSpec
from tabloom.operators.ordering import top_n_per_group
from tabloom.session import task_count

CELL_ROWS = 32_768
# Cap the number of full cells to keep the broadcast splits to tens of megabytes. Larger tables get larger cells.
MAX_CELLS = 1_000_000
# Each task reads about this many salt buckets, each with a copy of its cell, regardless of the number of queries.
BUCKETS_PER_TASK = 8
# Cell size and bucket size multipliers for the approximate search, which scans only a fraction of a cell per query.
APPROXIMATE_CELLS, APPROXIMATE_LANES = 3, 6

# Gives high recall on high-dimensional data at a fraction of the cost of an exact search.
APPROXIMATE_REACH = 0.45

_NEIGHBOURS_SCHEMA = (
    "neighbours ARRAY<STRUCT<distance: DOUBLE, key: BIGINT, label: DOUBLE>>"
)


def nearest_neighbours(
    queries: DataFrame,
    known: DataFrame,
    k: int = 5,
    by: Sequence[str] = (),
    decimals: int | None = None,
    reach: float = 1.0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Add each query's ``k`` nearest ``known`` rows from the same dataset, by Euclidean distance.

    Both tables need a unique bigint ``key`` and ``features``, an array of doubles with no missing values; ``known``
    also needs a ``label``. ``neighbours`` lists squared ``distance``, ``key`` and ``label``, sorted by distance and
    then key. Distances are compared to ``decimals`` places if given. The search is exact when ``reach`` is 1.
    """
    root_expr = f"xxhash64(to_json(struct({', '.join(names(by))}))) AS root"
    points = checkpoint(
        _limit_duplicate_points(
            known.selectExpr(root_expr, "key", "double(label) AS label", "features"), k
        )
    )
    query_points = queries.selectExpr(
        root_expr, "key", "features", "double('inf') AS radius"
    )
    if reach < 1:
        neighbours = _search_nearest_cells(
            query_points, points, IVFSearch(int(k), decimals, reach), int(cell_rows)
        )
    else:
        neighbours = _search_exact(
            query_points, points, SearchSpec(int(k), decimals, reach), int(cell_rows)
        )
    return queries.join(neighbours, "key", "left").withColumn(
        "neighbours", expr("coalesce(neighbours, array())")
    )


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest keys per distinct point so duplicates cannot skew a cell. The rest cannot be neighbours."""
    # Identify each point by a 128-bit hash, which sorts much faster than the feature array.
    hash_columns = {
        f"_hash_{seed}": expr(f"xxhash64({seed}, root, features)") for seed in range(2)
    }
    return top_n_per_group(
        points.withColumns(hash_columns), "key", k, list(hash_columns), "_copy"
    ).select(*points.columns)


def _search_nearest_cells(
    queries: DataFrame, points: DataFrame, search: SearchSpec, cell_rows: int
) -> DataFrame:
    """Probe each query's nearest k-means cells in one shuffle, and keep the ``k`` nearest candidates."""
    find_nearest_cells = build_cell_router(
        points, APPROXIMATE_CELLS * cell_rows, search.k
    )
    routed = checkpoint(
        queries.withColumn(
            "cells", find_nearest_cells(get_probe_count(CELL_PROBES, search.reach))
        )
    )
    probes = routed.selectExpr("key", "features", "radius", "explode(cells) AS cell")
    assigned_points = points.withColumn("cell", explode_outer(find_nearest_cells(1)))
    cell_results = _search_cells(
        probes, assigned_points, ["key"], search, APPROXIMATE_LANES * cell_rows
    )
    top_k_expr = f"slice(array_distinct(sort_array(flatten(collect_list(neighbours)))), 1, {search.k}) AS neighbours"
    return cell_results.repartition("key").groupBy("key").agg(expr(top_k_expr))


def _search_exact(
    queries: DataFrame, points: DataFrame, search: SearchSpec, cell_rows: int
) -> DataFrame:
    cell_rows = max(cell_rows, points.count() // MAX_CELLS)
    splits = build_kd_tree(points, cell_rows)
    lane_size = cell_rows
    queries = with_home_cell(queries, splits)
    points = with_home_cell(points, splits)
    if splits:
        return _search_kd_tree(queries, checkpoint(points), splits, search, lane_size)
    return _search_cells(checkpoint(queries), points, ["key"], search, lane_size)


def _search_kd_tree(
    queries: DataFrame,
    points: DataFrame,
    splits: KDTreeSplits,
    search: SearchSpec,
    lane_size: int,
) -> DataFrame:
    """Search each query's own cell, then other cells within its k-th neighbour distance, and keep the ``k`` nearest."""
    passthrough_columns = ["key", "root", "cell", "features"]
    home_results = checkpoint(
        _search_cells(
            checkpoint(queries), points, passthrough_columns, search, lane_size
        )
    )
    kth_distance = f"coalesce(get(neighbours, {search.k - 1}).distance, double('inf'))"
    search_radius = expr(
        f"(radius * (1 + 1e-12) + {literal(search.slack)}) * {literal(search.reach**2)}"
    )
    bounded_queries = home_results.selectExpr(
        "key", "root", "cell AS home", "features", f"{kth_distance} AS radius"
    )
    routed = checkpoint(
        bounded_queries.withColumn(
            "cells",
            find_cells_within_distance(queries.sparkSession, splits, search_radius),
        )
    )
    boundary_probes = routed.selectExpr(
        "key", "features", "radius", "explode(array_remove(cells, home)) AS cell"
    )
    cell_results = home_results.select("key", "neighbours").unionByName(
        _search_cells(boundary_probes, points, ["key"], search, lane_size)
    )
    candidates = cell_results.selectExpr("key", "explode(neighbours) AS near")
    top_k = top_n_per_group(
        candidates, "near.distance, near.key", search.k, ["key"], "place"
    )
    return top_k.groupBy("key").agg(
        expr("sort_array(collect_list(near)) AS neighbours")
    )


def _search_cells(
    queries: DataFrame,
    points: DataFrame,
    keep: Sequence[str],
    search: SearchSpec,
    lane_size: int,
) -> DataFrame:
    """Find each query's neighbours within its assigned ``cell``. ``queries`` should already be materialised.

    To handle skew, queries are salted into buckets (``lane``) of about ``lane_size`` rows, and each cell's points
    are replicated to all of its buckets.
    """

    def search_bucket(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        query_indices = np.zeros(0, int)
        point_indices = np.zeros(0, int)
        distances = np.zeros(0)
        keys = point_table["known_key"].to_numpy()
        labels = point_table["label"].to_numpy()
        if len(query_table) and len(point_table):
            query_indices, point_indices, distances = search.run(
                to_matrix(query_table["features"]),
                query_table["radius"].to_numpy(),
                to_matrix(point_table["point"]),
                keys,
            )
        neighbours = pa.StructArray.from_arrays(
            [distances, keys[point_indices], labels[point_indices]],
            ["distance", "key", "label"],
        )
        offsets = np.searchsorted(
            query_indices, np.arange(len(query_table) + 1)
        ).astype(np.int32)
        return query_table.select(keep).append_column(
            "neighbours", pa.ListArray.from_arrays(offsets, neighbours)
        )

    bucket_counts = broadcast_if_small(
        queries.groupBy("cell").agg(expr(f"ceil(count(*) / {lane_size}) AS lanes"))
    )
    salted_queries = queries.join(bucket_counts, "cell").withColumn(
        "lane", expr("pmod(xxhash64(key), lanes)")
    )
    replicated_points = points.join(bucket_counts, "cell").selectExpr(
        "cell AS known_cell",
        "explode(sequence(0L, lanes - 1)) AS known_lane",
        "key AS known_key",
        "label",
        "features AS point",
    )
    n_partitions = max(
        task_count(queries.sparkSession),
        (bucket_counts.agg(F.sum("lanes")).first()[0] or 0) // BUCKETS_PER_TASK,
    )
    return (
        salted_queries.repartition(n_partitions, "cell", "lane")
        .groupBy("cell", "lane")
        .cogroup(
            replicated_points.repartition(
                n_partitions, "known_cell", "known_lane"
            ).groupBy("known_cell", "known_lane")
        )
        .applyInArrow(search_bucket, keyed_schema(queries, keep, _NEIGHBOURS_SCHEMA))
    )
