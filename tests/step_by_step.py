"""Naive pandas reference implementation of recipes, applied one step and one dataset at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd

from tabloom.sources.tables import MEASURES


def processed(pdf: pd.DataFrame, recipes: Mapping[str, Sequence[dict]]) -> pd.DataFrame:
    """Apply each problem's recipe to its observations, which must already be in row order."""
    pdf = pdf.assign(holiday=pdf.holiday.mask(pdf.holiday == ""))
    return pd.concat(
        apply_reference_recipe(group, recipes.get(problem, []), MEASURES)
        for problem, group in pdf.groupby("problem")
    )


def apply_reference_recipe(
    pdf: pd.DataFrame,
    steps: Sequence[dict],
    measures: Sequence[str],
    source_files: pd.Series | None = None,
) -> pd.DataFrame:
    """Apply one recipe to the measures and the ``holiday`` column of one dataset.

    Rows with a non-empty ``source_files`` entry are uploads. They are excluded from the fitted statistics, and
    forward and backward fills do not cross file boundaries.
    """
    pdf = pdf.assign(holiday_indicator=None).astype(
        {"holiday": "string", "holiday_indicator": "string"}
    )
    source_files = pd.Series("", pdf.index) if source_files is None else source_files
    active_columns = ["holiday", *measures]
    for step in steps:
        columns = [
            column
            for column in step.get("columns") or active_columns
            if column in active_columns
        ]
        if step["type"] == "missing":
            for rule in step.get("rules") or [
                {**step, "col": column} for column in columns
            ]:
                if rule["col"] in active_columns:
                    pdf[rule["col"]] = _impute_series(
                        pdf[rule["col"]],
                        source_files,
                        rule,
                        lenient=not step.get("rules"),
                    )
        elif step["type"] == "scale":
            for column in set(columns) - {"holiday"}:
                pdf[column] = _scale_series(
                    pdf[column], pdf[column][source_files == ""], step.get("kind")
                )
        elif step["type"] == "onehot" and "holiday" in columns:
            pdf = pdf.assign(
                holiday_indicator="holiday_" + pdf.holiday.fillna("nan"),
                holiday=pdf.holiday[:0],
            )
            active_columns.remove("holiday")
    return pdf


def _impute_series(
    values: pd.Series, source_files: pd.Series, rule: dict, lenient: bool
) -> pd.Series:
    is_categorical = values.name == "holiday"
    constant = 0 if rule.get("value") is None else rule["value"]
    train_values = values[source_files == ""].dropna()
    fill_values = {
        "mode": (
            train_values.mode().min()
            if len(train_values)
            else values if is_categorical else 0
        ),
        "constant": constant if isinstance(constant, str) == is_categorical else values,
        "ffill": values.groupby(source_files).ffill(),
        "bfill": values.groupby(source_files).bfill(),
        **(
            {}
            if is_categorical
            else {"mean": train_values.mean(), "median": train_values.median()}
        ),
    }
    default = fill_values["mode" if is_categorical else "mean"] if lenient else values
    return values.fillna(fill_values.get((rule.get("strategy") or "").lower(), default))


def _scale_series(
    values: pd.Series, train_values: pd.Series, kind: str | None
) -> pd.Series:
    if not train_values.max() - train_values.min() > 1e-12:
        return (values - train_values.mean()).round(11)
    if kind == "standard":
        return (values - train_values.mean()) / train_values.std(ddof=0)
    return (values - train_values.min()) / (train_values.max() - train_values.min())
