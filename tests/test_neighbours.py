from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.operators.execution import local_table
from tabloom.operators.neighbours import cells, join, nearest_neighbours
from tabloom.operators.neighbours.search import SearchSpec
from tabloom.plans.neighbours import approx_neighbours
from tests.support import (
    build_design_matrix,
    read_labelled_rows,
    collect_rows,
    sample_dir,
    split_train_holdout,
)

SCHEMA = "key BIGINT, g STRING, label DOUBLE, features ARRAY<DOUBLE>"


def brute_force(query, points, keys, k):
    return keys[
        np.lexsort((keys, ((points - query) ** 2).sum(axis=1).round(6)))[:k]
    ].tolist()


@settings(max_examples=40, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    n=st.integers(1, 1500),
    width=st.integers(1, 6),
    k=st.integers(1, 8),
)
def test_cell_search_is_exact_and_breaks_ties_by_key(seed, n, width, k):
    rng = np.random.default_rng(seed)
    points, queries = (
        1000 + rng.normal(size=(size, width)).round(1) for size in (n, 20)
    )
    keys = rng.permutation(n)
    query_idx, point_idx, _ = SearchSpec(k, 6, 1.0).run(
        queries, np.full(20, np.inf), points, keys
    )
    assert [keys[point_idx[query_idx == i]].tolist() for i in range(20)] == [
        brute_force(query, points, keys, k) for query in queries
    ]


def test_join_is_exact_across_cells_with_skew_outliers_and_small_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_PARTS", 4)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3500, 3)).round(1)
    points[::3] = 0.5
    points[rng.random(3500) < 0.8, 2] = 0.0
    points[-20:] *= 40
    groups = np.array(["few"] * 2 + ["hot"] * 3494 + ["few", "none", "hot", "hot"])
    keys = np.arange(3500)
    df = local_table(
        spark, zip(keys.tolist(), groups.tolist(), keys / 10, points.tolist()), SCHEMA
    )

    result = nearest_neighbours(
        df.where("key >= 3000"),
        df.where("key < 3000"),
        5,
        ["g"],
        decimals=6,
        cell_rows=60,
    )
    masks = {group: (keys < 3000) & (groups == group) for group in set(groups)}
    expected = {
        key: brute_force(
            points[key], points[masks[groups[key]]], keys[masks[groups[key]]], 5
        )
        for key in keys[3000:]
    }
    assert (
        dict(collect_rows(result.selectExpr("key", "neighbours.key AS found")))
        == expected
    )


def test_approximate_neighbours_have_high_recall_across_small_cells(spark, monkeypatch):
    monkeypatch.setattr(
        "tabloom.plans.neighbours.nearest_neighbours",
        partial(nearest_neighbours, cell_rows=700),
    )
    training, holdout = split_train_holdout(
        read_labelled_rows(sample_dir("sf0.01"), "regression")
    )
    x_train = build_design_matrix(training, training)
    x_holdout = build_design_matrix(holdout, training) / x_train.std(axis=0)
    x_train = x_train / x_train.std(axis=0)
    result = (
        approx_neighbours(spark, sample_dir("sf0.01")).toPandas().sort_values("row_id")
    )
    assert result.row_id.tolist() == holdout.row_id.tolist()
    hits = 0
    for query, ids, prediction in zip(
        x_holdout, result.neighbour_ids, result.prediction
    ):
        distances = ((x_train - query) ** 2).sum(axis=1)
        neighbour_idx = np.searchsorted(training.row_id, ids)
        assert len(set(ids)) == 5 and (np.diff(distances[neighbour_idx]) >= -1e-9).all()
        assert prediction == pytest.approx(training.y.to_numpy()[neighbour_idx].mean())
        hits += (distances[neighbour_idx] <= np.partition(distances, 4)[4] + 1e-9).sum()
    assert hits / (5 * len(result)) >= 0.85


def test_approximate_search_limits_cells_probed_per_query(spark, monkeypatch):
    probe_counts = []
    original_search_cells = join._search_cells

    def search_cells_spy(queries_df, *args):
        probe_counts.append(queries_df.count())
        return original_search_cells(queries_df, *args)

    monkeypatch.setattr(join, "_search_cells", search_cells_spy)
    points = np.random.default_rng(7).normal(size=(6203, 6))
    keys = np.arange(6203)
    groups = ["few"] * 2 + ["many"] * 6199 + ["few", "none"]
    df = local_table(
        spark, zip(keys.tolist(), groups, keys / 10, points.tolist()), SCHEMA
    )
    result = nearest_neighbours(
        df.where("key > 6000"),
        df.where("key <= 6000"),
        5,
        ["g"],
        reach=join.APPROXIMATE_REACH,
        cell_rows=60,
    )
    actual = dict(collect_rows(result.selectExpr("key", "neighbours.key AS found")))
    assert sorted(actual.pop(6201)) == [0, 1] and actual.pop(6202) == []
    expected = {
        key: brute_force(points[key], points[2:6001], keys[2:6001], 5) for key in actual
    }
    hits = sum(len(set(ids) & set(expected[key])) for key, ids in actual.items())
    assert probe_counts == [5 * 200 + 2] and hits >= 0.9 * 5 * 200


@pytest.mark.parametrize(
    ("scale", "apart"),
    [(1.0, 0.0), (1.0, 30.0), (1.0, 1e7), (1e-25, 0.0), (1e25, 0.0), (0, 0)],
)
def test_cell_search_is_robust_to_rounding_error(scale, apart):
    rng = np.random.default_rng(8)
    keys = np.arange(1500)
    points = scale * rng.normal(size=(1500, 8)).round(1) + apart * (keys[:, None] % 2)
    query_idx, point_idx, _ = SearchSpec(5, None, 1.0).run(
        points[:50], np.full(50, np.inf), points, keys
    )
    expected = [
        np.lexsort((keys, sum((query - points).T ** 2)))[:5] for query in points[:50]
    ]
    np.testing.assert_array_equal(
        [point_idx[query_idx == i] for i in range(50)], expected
    )


def test_partition_count_scales_with_query_count(spark):
    n = 3 * join.BUCKETS_PER_TASK * join.task_count(spark)
    queries_df = spark.range(n).selectExpr(
        "0L AS cell", "id AS key", "array(double(id)) AS features", "1e9D AS radius"
    )
    points_df = queries_df.where("key < 3").selectExpr(
        "cell", "key", "0D AS label", "features"
    )
    result = join._search_cells(
        queries_df, points_df, ["key"], SearchSpec(1, None, 1.0), lane_size=1
    )
    assert result.rdd.getNumPartitions() == n // join.BUCKETS_PER_TASK
    assert dict(collect_rows(result.selectExpr("key", "neighbours[0].key"))) == {
        key: min(key, 2) for key in range(n)
    }
