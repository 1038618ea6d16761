"""Test that iterative models read cached matrix blocks instead of rescanning individual rows on each pass."""

import numpy as np
import pytest

from tabloom.models import newton, resolve, train
from tabloom.operators.blocks import BLOCK_COLUMN, collect_summaries, pack_blocks


@pytest.fixture
def rows(spark):
    columns = [
        "'p' AS problem",
        "int(id % 2) AS fold",
        "sin(id) AS a",
        "double(sin(id) > cos(7 * id)) AS y",
    ]
    return spark.range(600, numPartitions=2).selectExpr("id AS row_id", *columns)


@pytest.fixture
def rows_per_pass(monkeypatch):
    row_counts = []

    def collect_summaries_spy(df, *args):
        row_counts.append(df.count())
        return collect_summaries(df, *args)

    monkeypatch.setattr(newton, "collect_summaries", collect_summaries_spy)
    return row_counts


def test_packing_preserves_summaries_with_null_keys_and_values(spark):
    def sum_by_key(df, values_column):
        summaries = collect_summaries(
            df,
            values_column,
            ["part"],
            lambda _, block: np.nansum(block, axis=0),
            np.add,
            6,
        )
        return {key: total.tolist() for key, total in summaries.items()}

    raw_df = spark.range(9, numPartitions=12).selectExpr(
        "nullif(id % 3, 0) AS part", "array(1D, nullif(id, 4)) AS v"
    )
    expected = {(None,): [3, 9], (1,): [3, 8], (2,): [3, 15]}
    assert (
        sum_by_key(pack_blocks(raw_df, "v", ["part"]), BLOCK_COLUMN)
        == sum_by_key(raw_df, "v")
        == expected
    )


def test_logistic_regression_iterates_over_packed_blocks(rows, rows_per_pass):
    train(rows, resolve("LogisticRegression", "classification"), ["a"])
    assert max(rows_per_pass) <= 2
