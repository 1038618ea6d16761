"""Derive composite indexes and labels from measurement columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.sql import literal, number, quote_identifier
from tabloom.operators.execution import attach_group_columns, checkpoint
from tabloom.operators.statistics import compute_quantiles, value_counts

DEFAULT_PRESET = "default"


def clip_to_unit_interval(value: str) -> str:
    """Return SQL that clips an expression to [0, 1]."""
    return f"least(greatest({value}, 0D), 1D)"


def weighted_sum(weights: Mapping[str, float], inputs: Mapping[str, str]) -> str:
    """Return SQL for the weighted sum of the named input expressions."""
    return " + ".join(
        f"{literal(float(weight))} * ({inputs[name]})"
        for name, weight in weights.items()
    )


def find_first_preset(groups_column: str, presets: Sequence[str]) -> Column:
    """Return the first of ``presets`` that occurs in the array ``groups_column``, or null if none does."""
    cases = (
        f"WHEN array_contains({quote_identifier(groups_column)}, {literal(name)}) THEN {literal(name)}"
        for name in presets
    )
    return expr(f"CASE {' '.join(cases)} END")


def compute_preset_index(
    preset_column: str,
    presets: Mapping[str, Mapping[str, float]],
    inputs: Mapping[str, str],
) -> Column:
    """Return the weighted sum of ``inputs`` clipped to [0, 1], using the preset named in ``preset_column``."""
    cases = (
        f"WHEN {literal(name)} THEN {weighted_sum(weights, inputs)}"
        for name, weights in presets.items()
    )
    return expr(
        clip_to_unit_interval(
            f"CASE {quote_identifier(preset_column)} {' '.join(cases)} END"
        )
    )


def sum_tagged_terms(tags_column: str, terms: Mapping[str, str]) -> Column:
    """Sum the SQL ``terms`` whose tag occurs in the array ``tags_column``. Duplicate tags count once."""
    conditional_terms = (
        f"IF(array_contains({quote_identifier(tags_column)}, {literal(tag)}), {term}, 0)"
        for tag, term in terms.items()
    )
    return expr(" + ".join(conditional_terms))


def label_by_quantile(
    df: DataFrame,
    score: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Binarise a score at its dataset's exact quantiles, adding ``threshold_<name>`` and a 0/1 ``label_<name>``."""
    thresholds = {
        f"threshold_{name}": probability for name, probability in probabilities.items()
    }
    counts = checkpoint(value_counts(df, {score: number(score)}, by))
    quantiles = compute_quantiles(counts, thresholds, by).drop("column_name")
    ceiling_columns = [f"{threshold}_ceiling" for threshold in thresholds]
    labels = {
        f"label_{name}": expr(f"int({number(score)} >= {quote_identifier(ceiling)})")
        for name, ceiling in zip(probabilities, ceiling_columns)
    }
    return (
        attach_group_columns(df, quantiles, by)
        .withColumns(labels)
        .drop(*ceiling_columns)
    )
