"""Recipes: ordered lists of imputation, encoding and scaling steps that are applied to raw data.

A step is one of these JSON objects. Absent or empty ``columns`` means all; unknown columns and types are ignored.

* ``{"type": "missing", "strategy": ..., "columns": [...], "value": ...}``
* ``{"type": "missing", "rules": [{"col": ..., "strategy": ..., "value": ...}, ...]}``
* ``{"type": "scale", "kind": "standard" | "minmax", "columns": [...]}``
* ``{"type": "onehot", "columns": [...]}``

Steps transform each column independently, so a recipe decomposes into one chain of operations per column. Datasets
with different recipes can then share the same few passes over the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.json_text import parse_json_or_default
from tabloom.functions.sql import to_named_columns, quote_identifier
from tabloom.operators.columns import (
    CATEGORY,
    INDICATOR_SUFFIX,
    NUMBER,
    coerce_numeric,
    columns_of_kind,
)
from tabloom.operators.encode import indicator_name
from tabloom.operators.execution import checkpoint, collect_small
from tabloom.operators.ordering import range_partition_by_key
from tabloom.operators.transforms import (
    DIRECTIONAL_FILLS,
    FILL_STRATEGIES,
    TransformChain,
    Operation,
    apply_fitted,
    fit_chains,
    build_fitted_table,
    chain_filter_sql,
)

Step = Mapping[str, Any]


@dataclass(frozen=True)
class FittedRecipe:
    """A dataset's recipe and fitted statistics as JSON values, sufficient to transform new rows the same way.

    Forward and backward fills split a recipe into stages, and ``statistics`` holds the parameters of each.
    """

    steps: Sequence[Step] = ()
    statistics: Sequence[Mapping[str, Any]] = ()


def parse_steps(steps_json: str | None) -> list[Step]:
    """Parse a stored recipe. Return no steps if the JSON is missing, malformed or not a list."""
    return [
        step for step in parse_json_or_default(steps_json, []) if isinstance(step, dict)
    ]


def apply_recipe(
    df: DataFrame,
    steps: Sequence[Step],
    columns: Sequence[str],
    by: Sequence[str] = (),
    order_by: str | None = None,
    fit_where: str = "true",
) -> DataFrame:
    """Apply one recipe to ``columns`` of every dataset, fitting its statistics on the rows that match ``fit_where``.

    Numeric columns become doubles. An encoded categorical column becomes null, and ``<column>_indicator`` names the
    row's active indicator, which keeps the schema independent of the data. ``ffill`` and ``bfill`` follow ``order_by``.
    """

    def fit_transform_stage(
        stage_df: DataFrame, chains: Sequence[TransformChain], _: int
    ) -> DataFrame:
        return apply_fitted(stage_df, fit_chains(stage_df, chains, by, fit_where))

    return _apply_stages(df, {None: steps}, columns, by, order_by, fit_transform_stage)


def fit_transform_recipes(
    df: DataFrame,
    recipes: Mapping[str, Sequence[Step]],
    columns: Sequence[str],
    dataset_col: str,
    order_by: str | None = None,
) -> tuple[DataFrame, dict[str, FittedRecipe]]:
    """Like :func:`apply_recipe`, with a recipe per value of ``dataset_col``; also return the fitted recipes."""
    statistics: dict[str, list[dict[str, Any]]] = {name: [] for name in recipes}

    def fit_transform_stage(
        stage_df: DataFrame, chains: Sequence[TransformChain], _: int
    ) -> DataFrame:
        fitted_rows = {
            row[dataset_col]: row
            for row in collect_small(
                fit_chains(stage_df, chains, [dataset_col]), "recipes"
            )
        }
        params_by_dataset: dict[str, dict[str, Any]] = {}
        for chain in chains:
            fitted_row = fitted_rows[chain.dataset]
            params_by_dataset.setdefault(chain.dataset, {}).update(
                {name: fitted_row[name] for name in chain.parameters}
            )
        for name, params in params_by_dataset.items():
            statistics[name].append(params)
        return apply_fitted(
            stage_df,
            build_fitted_table(stage_df, params_by_dataset, dataset_col),
            measured=True,
        )

    transformed_df = _apply_stages(
        df, recipes, columns, [dataset_col], order_by, fit_transform_stage
    )
    return transformed_df, {
        name: FittedRecipe(steps, statistics[name]) for name, steps in recipes.items()
    }


def apply_fitted_recipes(
    df: DataFrame,
    recipes: Mapping[str, FittedRecipe],
    columns: Sequence[str],
    dataset_col: str,
    order_by: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply recipes from :func:`fit_transform_recipes`. Directional fills are partitioned by dataset and ``within``."""

    def transform_stage(
        stage_df: DataFrame, chains: Sequence[TransformChain], stage: int
    ) -> DataFrame:
        params_by_dataset = {
            chain.dataset: recipes[chain.dataset].statistics[stage] for chain in chains
        }
        return apply_fitted(
            stage_df,
            build_fitted_table(stage_df, params_by_dataset, dataset_col),
            measured=True,
        )

    steps = {name: recipe.steps for name, recipe in recipes.items()}
    return _apply_stages(
        df, steps, columns, [dataset_col, *within], order_by, transform_stage
    )


def _apply_stages(
    df: DataFrame,
    recipes: Mapping[str | None, Sequence[Step]],
    columns: Sequence[str],
    by: Sequence[str],
    order_by: str | None,
    transform: Callable[[DataFrame, Sequence[TransformChain], int], DataFrame],
) -> DataFrame:
    """Alternate between directional fills and each stage's imputation and scaling, which ``transform`` applies."""
    numeric_columns = columns_of_kind(df, NUMBER, columns)
    categorical_columns = columns_of_kind(df, CATEGORY, columns)
    chains, onehot_chains = [], []
    for dataset, steps in recipes.items():
        for column in (*numeric_columns, *categorical_columns):
            operations = [
                operation
                for step in steps
                for operation in _iter_step_operations(
                    step, column, column in numeric_columns
                )
            ]
            chain = TransformChain(
                column,
                tuple(
                    takewhile(lambda operation: operation.name != "onehot", operations)
                ),
                dataset,
            )
            chains.append(chain)
            if len(chain.operations) < len(operations):
                onehot_chains.append(chain)

    # Imputation and scaling already cast their columns to double, and casting twice would bloat the generated code.
    directional_columns = {
        chain.column for chain in chains if chain.uses(*DIRECTIONAL_FILLS)
    }
    transformed_columns = {chain.column for chain in chains if chain.operations}
    df = coerce_numeric(
        df,
        [
            column
            for column in numeric_columns
            if column in directional_columns or column not in transformed_columns
        ],
    )
    for stage in count():
        directional_chains, chains = _split_leading_operations(chains, carries=True)
        stage_chains, chains = _split_leading_operations(chains, carries=False)
        if directional_chains:
            df = _carry(df, directional_chains, by, order_by, reread=bool(stage_chains))
        if not stage_chains:
            break
        df = transform(df, stage_chains, stage)
    return _encode_categoricals(df, onehot_chains, by)


def _encode_categoricals(
    df: DataFrame, chains: Sequence[TransformChain], by: Sequence[str]
) -> DataFrame:
    """Set the encoded values to null and add columns naming each row's active one-hot indicator."""
    column_exprs = {}
    for column in dict.fromkeys(chain.column for chain in chains):
        dataset_filter = chain_filter_sql(
            [chain for chain in chains if chain.column == column], by
        )
        column_exprs[column] = f"IF({dataset_filter}, NULL, {quote_identifier(column)})"
        column_exprs[column + INDICATOR_SUFFIX] = (
            f"IF({dataset_filter}, {indicator_name(column)}, NULL)"
        )
    return df.withColumns(to_named_columns(column_exprs))


def _iter_step_operations(
    step: Step, column: str, is_numeric: bool
) -> Iterator[Operation]:
    """Yield the operations that a step applies to a column."""
    step_type = step.get("type")
    if step_type == "missing" and step.get("rules"):
        for rule in step["rules"]:
            if isinstance(rule, Mapping) and rule.get("col") == column:
                yield from _fill(rule, is_numeric, fallback=None)
    elif step.get("columns") and column not in step["columns"]:
        return
    elif step_type == "missing":
        yield from _fill(step, is_numeric, fallback="mean" if is_numeric else "mode")
    elif step_type == "scale" and is_numeric:
        yield Operation("standard" if step.get("kind") == "standard" else "minmax")
    elif step_type == "onehot" and not is_numeric:
        yield Operation("onehot")


def _fill(
    fill_spec: Step, is_numeric: bool, fallback: str | None
) -> Iterator[Operation]:
    """Yield the requested imputation if valid for the column type. Unsupported strategies use ``fallback``, if set."""
    strategy = str(fill_spec.get("strategy") or "").lower()
    if strategy in ("constant", "zero"):
        value = (
            0
            if strategy == "zero" or fill_spec.get("value") is None
            else fill_spec["value"]
        )
        if isinstance(value, (int, float) if is_numeric else str):
            yield Operation("constant", float(value) if is_numeric else value)
    elif strategy in (
        *DIRECTIONAL_FILLS,
        *(FILL_STRATEGIES if is_numeric else ("mode",)),
    ):
        yield Operation(strategy)
    elif fallback:
        yield Operation(fallback)


def _split_leading_operations(
    chains: Sequence[TransformChain], carries: bool
) -> tuple[list[TransformChain], list[TransformChain]]:
    """Split each chain after its leading directional fills if ``carries``, or after its other leading operations."""
    heads, tails = [], []
    for chain in chains:
        head = tuple(
            takewhile(
                lambda operation: (operation.name in DIRECTIONAL_FILLS) == carries,
                chain.operations,
            )
        )
        tails.append(replace(chain, operations=chain.operations[len(head) :]))
        if head:
            heads.append(replace(chain, operations=head))
    return heads, tails


def _carry(
    df: DataFrame,
    chains: Sequence[TransformChain],
    by: Sequence[str],
    order_by: str | None,
    reread: bool,
) -> DataFrame:
    """Run all forward and backward fills in one ordered scan. Datasets without these fills skip the shuffle."""
    if order_by is None:
        raise ValueError("ffill and bfill need an order_by column")
    scan_exprs: dict[str, dict[str, str]] = {
        direction: {} for direction in DIRECTIONAL_FILLS
    }
    grouped_chains: dict[str, dict[tuple[Operation, ...], list[TransformChain]]] = {}
    for chain in chains:
        grouped_chains.setdefault(chain.column, {}).setdefault(
            chain.operations, []
        ).append(chain)
        for operation in chain.operations:
            scan_exprs[operation.name][f"_{operation.name}_{chain.column}"] = (
                quote_identifier(chain.column)
            )

    def build_fill_sql(column: str) -> str:
        cases = []
        for operations, matching_chains in grouped_chains[column].items():
            sources = ", ".join(
                quote_identifier(f"_{operation.name}_{column}")
                for operation in operations
            )
            cases.append(
                f"WHEN {chain_filter_sql(matching_chains, by)} THEN coalesce({sources})"
            )
        return f"coalesce({quote_identifier(column)}, CASE {' '.join(cases)} END)"

    dataset_filter = chain_filter_sql(chains, by)
    # The ordered scan reads its input three times, so filter and checkpoint first when it targets specific datasets.
    input_df = df if chains[0].dataset is None else checkpoint(df.where(dataset_filter))
    scanned = range_partition_by_key(input_df, order_by, by).scan(
        previous=scan_exprs["ffill"], following=scan_exprs["bfill"]
    )
    filled_df = scanned.table().withColumns(
        {column: expr(build_fill_sql(column)) for column in grouped_chains}
    )
    filled_df = filled_df.drop(*scan_exprs["ffill"], *scan_exprs["bfill"])
    return (checkpoint(filled_df) if reread else filled_df).unionByName(
        df.where(f"({dataset_filter}) IS NOT TRUE")
    )
