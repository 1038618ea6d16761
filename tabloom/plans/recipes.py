"""Maintain each problem's recipe and feature selection, and the processed table derived from them."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.functions.sql import literal_array
from tabloom.operators.columns import (
    coerce_numeric,
    select_by_position,
    feature_indices,
    resolve_feature_selection,
)
from tabloom.operators.execution import (
    checkpoint,
    collect_small,
    local_table,
    broadcast_if_small,
)
from tabloom.operators.impute import blank_to_null
from tabloom.operators.recipe_edits import (
    explode_recipe_steps,
    merge_edits,
    rejected_edits,
)
from tabloom.operators.recipes import (
    FittedRecipe,
    Step,
    apply_fitted_recipes,
    fit_transform_recipes,
    parse_steps,
)
from tabloom.plans import job
from tabloom.sources.tables import (
    FEATURES,
    KEY,
    LABEL,
    MEASURES,
    NUMERIC_COLUMNS,
    PROBLEM,
    filter_problems,
    read_observations,
    read_table,
)
from tabloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

PROCESSED_COLUMNS = (KEY, PROBLEM, "holiday", "holiday_indicator", *NUMERIC_COLUMNS)


@job
def revise_recipes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Merge the log of save and reset requests into the stored recipes, and return the resulting steps.

    Invalid requests are stored with a rejection reason. Reapplying the same log is idempotent.
    """
    store = Workspace(spark, workspace)
    edits_df = read_table(spark, data_dir, "recipe_edits")
    rejected_table = store.table("rejected_edits")
    rejected_table.append_new(rejected_edits(edits_df))
    log.info("rejected recipe requests are listed in %s", rejected_table.versions.path)
    merged_df = checkpoint(
        merge_edits(read_current_recipes(spark, data_dir, store), edits_df, MEASURES)
    )
    store.table("recipes").upsert(merged_df.where("edited").drop("edited", "edit_ids"))
    return explode_recipe_steps(merged_df)


@job
def save_feature_selection(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    problem: str,
    numbers: Sequence[str] = (),
    categories: Sequence[str] = (),
) -> DataFrame:
    """Upsert a problem's feature selection, preserving its recipe. An empty selection means all features."""
    store = Workspace(spark, workspace)
    schema = "problem STRING, num_cols ARRAY<STRING>, cat_cols ARRAY<STRING>"
    selection_df = local_table(
        spark, [(problem, list(numbers), list(categories))], schema
    )
    store.table("recipes").upsert(
        selection_df.join(
            read_current_recipes(spark, data_dir, store).select(PROBLEM, "steps_json"),
            PROBLEM,
            "left",
        )
    )
    return filter_problems(store.table("recipes").read(), [problem])


@job
def rebuild_processed(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    problems: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild each selected problem's processed partition from raw data with its recipe, leaving the rest unchanged."""
    store = Workspace(spark, workspace)
    write_processed(
        read_observations(spark, data_dir, problems),
        read_recipe_steps(spark, data_dir, store, problems),
        store,
    )
    return filter_problems(store.table("processed").read(), problems)


@job
def select_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Apply each problem's saved feature selection, and return the selected features and label of every row."""
    selections_df = (
        read_current_recipes(spark, data_dir, Workspace(spark, workspace))
        .select(PROBLEM, resolve_feature_selection(FEATURES).alias("selected"))
        .withColumn("positions", feature_indices("selected", MEASURES))
    )
    holiday_expr = (
        "IF(array_contains(feature_names, 'holiday'), holiday, NULL) AS holiday"
    )
    return (
        coerce_numeric(read_observations(spark, data_dir), NUMERIC_COLUMNS)
        .join(broadcast_if_small(selections_df), PROBLEM, "left")
        .withColumn(
            "feature_names", expr(f"coalesce(selected, {literal_array(FEATURES)})")
        )
        .withColumn(
            "numbers",
            select_by_position(
                MEASURES, f"coalesce(positions, sequence(0, {len(MEASURES) - 1}))"
            ),
        )
        .selectExpr(KEY, PROBLEM, "feature_names", "numbers", holiday_expr, LABEL)
    )


def read_current_recipes(
    spark: SparkSession, data_dir: str, store: Workspace
) -> DataFrame:
    """Return the ``recipes`` input table with the workspace's overrides applied."""
    input_df = read_table(spark, data_dir, "recipes")
    overrides = store.table("recipes")
    return (
        overrides.unseen(input_df).unionByName(overrides.read())
        if overrides.exists()
        else input_df
    )


def read_recipe_steps(
    spark: SparkSession,
    data_dir: str,
    store: Workspace,
    problems: Sequence[str] | None = None,
) -> dict[str, list[Step]]:
    """Return the current recipe of each problem that has one."""
    recipes_df = filter_problems(
        read_current_recipes(spark, data_dir, store), problems
    ).select(PROBLEM, "steps_json")
    return {
        row[PROBLEM]: parse_steps(row["steps_json"])
        for row in collect_small(recipes_df, "recipes")
    }


def read_feature_selections(
    spark: SparkSession, data_dir: str, store: Workspace
) -> dict[str, list[str]]:
    """Return the column names in each problem's saved feature selection."""
    names_expr = (
        "concat(coalesce(num_cols, array()), coalesce(cat_cols, array())) AS names"
    )
    selections_df = read_current_recipes(spark, data_dir, store).selectExpr(
        PROBLEM, names_expr
    )
    return {
        row[PROBLEM]: row["names"]
        for row in collect_small(selections_df, "feature selections")
    }


def save_recipes(
    spark: SparkSession,
    data_dir: str,
    store: Workspace,
    recipes: Mapping[str, Sequence[Step]],
) -> None:
    """Upsert recipes by problem, preserving the existing feature selections."""
    rows = ((problem, json.dumps(steps)) for problem, steps in recipes.items())
    selections_df = read_current_recipes(spark, data_dir, store).drop("steps_json")
    updates_df = local_table(spark, rows, "problem STRING, steps_json STRING")
    store.table("recipes").upsert(updates_df.join(selections_df, PROBLEM, "left"))


def write_processed(
    raw_df: DataFrame, recipes: Mapping[str, Sequence[Step]], store: Workspace
) -> None:
    """Fit and apply recipes, overwrite the affected processed partitions and save the fitted recipes as metadata."""
    cleaned_df = _clean_observations(raw_df.select(KEY, PROBLEM, *FEATURES, LABEL))
    processed_df, fitted_recipes = fit_transform_recipes(
        cleaned_df, recipes, FEATURES, PROBLEM, KEY
    )
    metadata = {problem: asdict(recipe) for problem, recipe in fitted_recipes.items()}
    store.table("processed").replace_partitions(
        _ensure_holiday_indicator(processed_df).select(*PROCESSED_COLUMNS),
        note=metadata,
    )


def read_fitted_recipes(store: Workspace) -> dict[str, FittedRecipe]:
    """Return the fitted recipe used to build each problem's partition of the processed table."""
    partition_metadata = store.table("processed").notes()
    return {
        problem: FittedRecipe(**metadata.get(problem, {"steps": []}))
        for (problem,), metadata in partition_metadata.items()
    }


def preprocess_with_recipes(
    raw_df: DataFrame,
    recipes: Mapping[str, FittedRecipe],
    order_by: str = KEY,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Transform the raw rows of the problems in ``recipes`` with their fitted recipes, without refitting."""
    cleaned_df = _clean_observations(filter_problems(raw_df, list(recipes)))
    return _ensure_holiday_indicator(
        apply_fitted_recipes(
            cleaned_df, recipes, FEATURES, PROBLEM, order_by, partition_by
        )
    )


def read_processed(
    spark: SparkSession,
    data_dir: str,
    store: Workspace,
    problems: Sequence[str] | None = None,
) -> DataFrame:
    """Return the selected problems' processed rows, first building partitions that are missing or use an old recipe."""
    table = store.table("processed")
    recipes = read_recipe_steps(spark, data_dir, store, problems)
    raw_df = read_observations(spark, data_dir, problems)
    if not table.exists():
        write_processed(raw_df, recipes, store)
    else:
        applied_steps = {
            problem: recipe.steps
            for problem, recipe in read_fitted_recipes(store).items()
        }
        requested = (
            row[PROBLEM]
            for row in collect_small(raw_df.select(PROBLEM).distinct(), "problems")
        )
        if stale := {
            name: recipes.get(name, [])
            for name in requested
            if applied_steps.get(name) != recipes.get(name, [])
        }:
            write_processed(filter_problems(raw_df, list(stale)), stale, store)
    return filter_problems(table.read(), problems)


def _clean_observations(raw_df: DataFrame) -> DataFrame:
    return coerce_numeric(blank_to_null(raw_df, ["holiday"]), [LABEL])


def _ensure_holiday_indicator(df: DataFrame) -> DataFrame:
    return (
        df
        if "holiday_indicator" in df.columns
        else df.withColumn("holiday_indicator", expr("string(NULL)"))
    )
