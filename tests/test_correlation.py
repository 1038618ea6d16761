from itertools import product

import numpy as np
import pandas as pd
import pytest
from tabloom.operators.correlation import approx_kendall_matrix
from tests.support import assert_same_rows, kendall, collect_rows

COLUMNS = [
    "wide",
    "near",
    "mostly_zero",
    "flat",
    "empty",
    "sparse",
    "flat_where_sparse",
]


@pytest.fixture(scope="module")
def frame():
    rng, n = np.random.default_rng(3), 2200
    signal = rng.normal(size=n)
    sparse = np.where(rng.random(n) < 0.01, rng.random(n), np.nan)
    return pd.DataFrame(
        {
            "id": np.arange(n),
            "g": rng.choice(["hot", "small", None], n, p=[0.9, 0.09, 0.01]),
            "wide": np.where(rng.random(n) < 0.1, np.nan, 1e6 + signal),
            "near": np.where(rng.random(n) < 0.2, np.nan, rng.normal(size=n) - signal),
            "mostly_zero": np.where(signal > 1, signal.round(1), 0.0),
            "flat": 0.1,
            "empty": np.nan,
            "sparse": sparse,
            "flat_where_sparse": np.where(np.isnan(sparse), signal.round(), 0.3),
        }
    )


def pearson(x, y):
    return np.corrcoef(x, y)[0, 1] if len(set(x)) > 1 and len(set(y)) > 1 else None


def spearman(x, y):
    return pearson(pd.Series(x).rank(), pd.Series(y).rank())


def expected_correlations(frame, group_by, columns, corr_fn):
    for key, group in frame.groupby(group_by, dropna=False):
        values = {column: group[column].to_numpy() for column in columns}
        for a, b in product(columns, columns):
            is_complete = ~np.isnan(values[a] + values[b])
            yield None if pd.isna(key) else key, a, b, int(is_complete.sum()), corr_fn(
                values[a][is_complete], values[b][is_complete]
            )


@pytest.fixture(scope="module")
def exact_kendall(frame):
    return list(expected_correlations(frame, "g", COLUMNS, kendall))


def test_approx_kendall_is_within_tolerance_including_sparse_pairs(
    spark, frame, exact_kendall
):
    result_df = approx_kendall_matrix(
        spark.createDataFrame(frame), COLUMNS, "id", ["g"], chunk_rows=500
    )
    assert_same_rows(collect_rows(result_df), exact_kendall, tolerance=0.02)
