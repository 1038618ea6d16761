"""Merge a change log of save and reset requests into stored recipes.

A save removes any steps with the same step key (``slot``: ``missing``, ``onehot`` or one kind of ``scale``) and
appends its own step to the recipe. A reset clears all steps. Only the latest request per key affects the result, so
a log of any length is compacted by aggregation instead of being replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.json_text import parse_json_strict
from tabloom.functions.sql import to_columns, literal_array
from tabloom.operators.transforms import SCALING_METHODS

REQUEST_TYPES = ("missing", "onehot", "scale", "reset")

_STEP_SCHEMA = "type STRING, kind STRING, strategy STRING, columns ARRAY<STRING>, rules ARRAY<STRING>"
_REJECTION_REASON_SQL = f"""CASE
    WHEN problem IS NULL THEN 'no problem named'
    WHEN array_contains({literal_array(REQUEST_TYPES)}, request) IS NOT TRUE THEN 'unknown request'
    WHEN request = 'scale' AND array_contains({literal_array(SCALING_METHODS)}, kind) IS NOT TRUE THEN 'unknown scaling'
END"""


def rejected_edits(edits_df: DataFrame) -> DataFrame:
    """Return the distinct invalid requests with their rejection ``reason``."""
    validated_df = edits_df.selectExpr(
        "edit_id", "problem", "request", "kind", f"{_REJECTION_REASON_SQL} AS reason"
    )
    return validated_df.where("reason IS NOT NULL").distinct()


def merge_edits(
    recipes_df: DataFrame, edits_df: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    """Return every problem's recipe after applying the edits, in the format of ``recipes_df``.

    ``edit_ids`` identifies the request that created each step (null for a stored one), and ``edited`` flags problems
    with any valid request. Rule values arrive as strings and are stored as numbers for ``numeric_columns``.
    """
    stored_df = recipes_df.select(
        "problem",
        "num_cols",
        "cat_cols",
        parse_json_strict("steps_json", "ARRAY<STRING>").alias("stored"),
    )
    step_key_expr = f"transform(array(from_json(text, '{_STEP_SCHEMA}')), step -> {_step_key_sql('step.type', 'step.kind')})[0]"
    return (
        stored_df.join(_get_latest_edits(edits_df, numeric_columns), "problem", "full")
        .selectExpr(
            "*",
            f"""filter(coalesce(stored, array()),
                       text -> reset_id IS NULL AND array_contains(saves.slot, {step_key_expr}) IS NOT TRUE) AS kept""",
            """filter(coalesce(saves, array()),
                      save -> save.step IS NOT NULL AND (reset_id IS NULL OR save.edit_id > reset_id)) AS added""",
        )
        .selectExpr(
            "problem",
            "concat('[', array_join(concat(kept, added.step), ', '), ']') AS steps_json",
            "IF(reset_id IS NULL, num_cols, array()) AS num_cols",
            "IF(reset_id IS NULL, cat_cols, array()) AS cat_cols",
            "concat(array_repeat(bigint(NULL), size(kept)), added.edit_id) AS edit_ids",
            "saves IS NOT NULL AS edited",
        )
    )


def explode_recipe_steps(merged_df: DataFrame) -> DataFrame:
    """Explode merged recipes into one row per step."""
    steps_df = merged_df.selectExpr(
        "*", "posexplode(from_json(steps_json, 'ARRAY<STRING>')) AS (position, text)"
    )
    return steps_df.selectExpr(
        "*", f"from_json(text, '{_STEP_SCHEMA}') AS step"
    ).selectExpr(
        "problem",
        "position + 1 AS step_no",
        "step.type AS step_type",
        "IF(step.type = 'scale', step.kind, NULL) AS kind",
        "step.strategy AS strategy",
        "coalesce(step.columns, array()) AS column_names",
        "coalesce(array_size(step.rules), 0) AS n_rules",
        "edit_ids[position] AS edit_id",
    )


def _step_key_sql(step_type: str, kind: str) -> str:
    return f"IF({step_type} = 'scale', concat('scale:', {kind}), nullif({step_type}, 'reset'))"


def _get_latest_edits(edits_df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Return each problem's latest reset and, in edit order, the latest request per step key with its JSON step."""
    numeric_expr = "try_cast(rule.value AS DOUBLE)"
    rule_expr = f"""IF(array_contains({literal_array(numeric_columns)}, rule.col) AND {numeric_expr} IS NOT NULL,
        to_json(struct(rule.col AS col, rule.strategy AS strategy, {numeric_expr} AS value)),
        coalesce(to_json(rule), '{{}}'))"""
    step_expr = f"""CASE
        WHEN request = 'missing' AND array_size(rules) > 0 THEN
            concat('{{"type":"missing","rules":[', array_join(transform(rules, rule -> {rule_expr}), ','), ']}}')
        WHEN request = 'missing' THEN to_json(struct(
            request AS type, coalesce(nullif(strategy, ''), 'auto') AS strategy, columns,
            IF(strategy RLIKE '(?i)^constant$', nanvl(fill_value, NULL), NULL) AS value))
        WHEN request != 'reset' AND size(columns) > 0 THEN
            to_json(struct(request AS type, IF(request = 'scale', kind, NULL) AS kind, columns))
    END"""
    latest_edit_agg = "max_by(struct(edit_id, request, kind, strategy, column_list, fill_value, rules), edit_id) AS last"
    problem_aggs = [
        "max(IF(request = 'reset', edit_id, NULL)) AS reset_id",
        f"sort_array(collect_list(struct(edit_id, slot, {step_expr} AS step))) AS saves",
    ]
    return (
        edits_df.where(f"{_REJECTION_REASON_SQL} IS NULL")
        .groupBy("problem", expr(f"{_step_key_sql('request', 'kind')} AS slot"))
        .agg(expr(latest_edit_agg))
        .select("problem", "slot", "last.*")
        .withColumn(
            "columns", expr("array_remove(split(coalesce(column_list, ''), ','), '')")
        )
        .groupBy("problem")
        .agg(*to_columns(problem_aggs))
    )
