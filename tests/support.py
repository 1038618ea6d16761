"""Shared test helpers: sample data readers, reference models, and order-insensitive approximate row comparison."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tabloom.operators.recipes import parse_steps
from tabloom.sources.tables import MEASURES, NUMERIC_COLUMNS

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition shuffles.
# A single-partition shuffle is allowed if its input is a partial aggregate, a limit or one row per range.
_UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Exchange SinglePartition.*\n(?!.*(?:partial_|Limit|keys=\[_range#\d+\])).*"
)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame that is written, checkpointed or collected.

    These intermediate plans do not appear in the plan of the final result.
    """
    plans = []

    def record_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow", "toPandas"):
            patch.setattr(
                ClassicDataFrame, name, record_plan(getattr(ClassicDataFrame, name))
            )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(record_plan(ClassicDataFrame.write.fget)),
        )
        yield plans


def find_unscalable_operators(plans: Iterable[str]) -> list[str]:
    """Return the physical plan operators that would not scale to large tables."""
    return [
        operator
        for plan in plans
        for operator in _UNSCALABLE_OPERATOR_PATTERN.findall(plan)
    ]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that two collections hold the same rows in any order, comparing floats within ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert _is_close(
            list(left), list(right), tolerance
        ), f"{left} instead of {right}"


def pandas_to_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Convert a pandas DataFrame to tuples, with None for missing values."""
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_valid_cards(data_dir: str) -> list[tuple[int, str, dict]]:
    """Return the entry ID, problem and parsed content of each card that is a valid JSON object."""
    cards = []
    for entry in records(data_dir, "run_cards"):
        with suppress(ValueError):
            cards.append(
                (entry["entry_id"], entry["problem"], json.loads(entry["card"]))
            )
    return [card for card in cards if isinstance(card[2], dict)]


def read_stored_recipes(data_dir: str) -> dict[str, list[dict]]:
    """Return the parsed recipe steps, keyed by problem."""
    return {
        row["problem"]: parse_steps(row["steps_json"])
        for row in records(data_dir, "recipes")
    }


def feature_matrix(
    pdf: pd.DataFrame, feature_names: Sequence[str] | None = None
) -> pd.DataFrame:
    """Return the measures and one-hot indicators of preprocessed rows, aligned to ``feature_names`` if given.

    Missing values and columns are filled with 0.
    """
    features = pd.concat(
        [pdf[list(MEASURES)], pd.get_dummies(pdf.holiday_indicator)], axis=1
    )
    return (
        (features if feature_names is None else features.reindex(columns=feature_names))
        .astype(float)
        .fillna(0)
    )


def fit_predict_linear(
    task: str, x: np.ndarray, y: np.ndarray, x_test: np.ndarray, **penalty: float
) -> np.ndarray:
    """Fit the task's reference linear model and return predictions or probabilities for ``x_test``."""
    intercept, weights = (least_squares if task == "regression" else logistic)(
        np.asarray(x), np.asarray(y), **penalty
    )
    raw_predictions = intercept + np.asarray(x_test) @ weights
    return raw_predictions if task == "regression" else sigmoid(raw_predictions)


def filter_valid_labels(pdf: pd.DataFrame, task: str) -> pd.DataFrame:
    """Keep rows with a valid label: non-null for regression, 0 or 1 for classification."""
    return pdf[pdf.y.notna() if task == "regression" else pdf.y.isin([0, 1])]


def observations(data_dir: str) -> pd.DataFrame:
    """Read the observations sorted by ``row_id`` and add a ``task`` column."""
    pdf = pd.read_parquet(f"{data_dir}/observations.parquet").sort_values(
        "row_id", ignore_index=True
    )
    regression_problems = [
        row["problem"]
        for row in records(data_dir, "problems")
        if (row["target"] or {}).get("type") == "regression"
    ]
    task = np.where(
        pdf.problem.isin(regression_problems), "regression", "classification"
    )
    return pdf.astype(dict.fromkeys(NUMERIC_COLUMNS, float)).assign(task=task)


def read_labelled_rows(data_dir: str, task: str) -> pd.DataFrame:
    """Read the task's observations that have a valid label."""
    pdf = observations(data_dir)
    return filter_valid_labels(pdf[pdf.task == task], task)


def split_train_holdout(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split ordered rows into a training set (the first 80%) and a holdout set."""
    holdout_size = max(1, len(pdf) // 5)
    return pdf.iloc[:-holdout_size], pdf.iloc[-holdout_size:]


def build_design_matrix(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    """Return the standard features: the measures imputed with their training means, and the holiday flag."""
    measures = pdf[list(MEASURES)].fillna(train_pdf[list(MEASURES)].mean().fillna(0))
    return np.column_stack([measures, pdf.holiday == "holiday"]).astype(float)


def least_squares(
    x: np.ndarray, y: np.ndarray, alpha: float = 0.0
) -> tuple[float, np.ndarray]:
    """Return the intercept and the minimum-norm weights that minimise the squared error plus a ridge penalty."""
    centred = np.where(np.ptp(x, axis=0) > 1e-12, x - x.mean(axis=0), 0)
    augmented = np.vstack([centred, math.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.concatenate([y - y.mean(), np.zeros(x.shape[1])]), rcond=1e-11
    )[0]
    return y.mean() - x.mean(axis=0) @ weights, weights


def logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> tuple[float, np.ndarray]:
    """Return the intercept and weights of an L2-penalised logistic regression."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1 / c] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = sigmoid(design @ weights)
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            design.T @ (p - y) + penalty @ weights,
        )
    return weights[0], weights[1:]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Map margins to probabilities."""
    return 1 / (1 + np.exp(-margins))


def r2(y: np.ndarray, prediction: np.ndarray) -> float:
    """Return the coefficient of determination."""
    return 1 - ((y - prediction) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def auc(y: Sequence[float], score: Sequence[float]) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    is_positive = np.asarray(y) == 1
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def kendall(x: np.ndarray, y: np.ndarray) -> float | None:
    """Compute Kendall's tau-b by comparing all pairs of rows without missing values."""
    is_complete = ~np.isnan(x) & ~np.isnan(y)
    x_signs, y_signs = (
        np.sign(values[is_complete][:, None] - values[is_complete]) for values in (x, y)
    )
    denominator = math.sqrt(np.abs(x_signs).sum() * np.abs(y_signs).sum())
    return float((x_signs * y_signs).sum() / denominator) if denominator else None


def _sort_key(row: Sequence) -> tuple:
    exact = [
        repr(value)
        for value in row
        if not isinstance(value, (float, list)) and value is not None
    ]
    return (
        exact,
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
