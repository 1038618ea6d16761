"""Standard and min-max scaling of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabloom.operators.columns import CATEGORY, coerce_numeric, columns_of_kind
from tabloom.operators.recipes import apply_recipe
from tabloom.operators.transforms import SCALING_METHODS


def scale(
    df: DataFrame,
    columns: Sequence[str],
    kind: str = "standard",
    by: Sequence[str] = (),
) -> DataFrame:
    """Scale each column to ``(x - mean) / sd`` (``standard``) or to [0, 1] (``minmax``) within its dataset.

    Uses the population standard deviation. Constant columns scale to 0, and missing values are preserved.
    """
    if kind not in SCALING_METHODS:
        raise ValueError(
            f"unknown scaling {kind!r}: expected one of {', '.join(SCALING_METHODS)}"
        )
    existing_columns = [column for column in columns if column in df.columns]
    return apply_recipe(
        coerce_numeric(df, columns_of_kind(df, CATEGORY, existing_columns)),
        [{"type": "scale", "kind": kind}],
        existing_columns,
        by,
    )
