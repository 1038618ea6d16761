"""Impute missing values and evaluate imputation strategies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.sql import (
    array,
    to_columns,
    literal,
    literal_array,
    names,
    number,
    quote_identifier,
)
from tabloom.operators.columns import CATEGORY, NUMBER, columns_of_kind
from tabloom.operators.execution import (
    attach_group_columns,
    checkpoint,
    null_safe_join,
    broadcast_if_small,
)
from tabloom.operators.ordering import range_partition_by_key
from tabloom.operators.recipes import apply_recipe
from tabloom.operators.statistics import (
    aggregate_columns,
    compute_modes,
    compute_quantiles,
)
from tabloom.operators.transforms import (
    DIRECTIONAL_FILLS,
    FILL_STRATEGIES,
    TransformChain,
    Operation,
    apply_fitted,
    fit_chains,
)

STRATEGIES = ("auto", "zero", *FILL_STRATEGIES, *DIRECTIONAL_FILLS)


def impute(
    df: DataFrame,
    columns: Sequence[str],
    strategy: str = "auto",
    value: float | str | None = None,
    by: Sequence[str] = (),
    order_by: str | None = None,
) -> DataFrame:
    """Impute nulls and NaNs in ``columns`` within each dataset.

    ``mean``, ``median`` and ``mode`` are exact, and all three use the mode for string columns. ``constant`` fills
    type-compatible columns with ``value``. ``ffill`` and ``bfill`` follow ``order_by``. ``auto`` uses the mean for
    numeric columns and the mode for string columns, and also treats empty strings as missing. A string column with
    no mode is filled with the empty string.
    """
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown strategy {strategy!r}: expected one of {', '.join(STRATEGIES)}"
        )
    numeric_columns = columns_of_kind(df, NUMBER, columns)
    string_columns = columns_of_kind(df, CATEGORY, columns)
    if strategy not in ("auto", "mean", "median", "mode") or not (
        numeric_columns or string_columns
    ):
        return apply_recipe(
            df,
            [{"type": "missing", "strategy": strategy, "value": value}],
            columns,
            by,
            order_by,
        )
    chains = [
        *(
            TransformChain(
                column, (Operation("mean" if strategy == "auto" else strategy),)
            )
            for column in numeric_columns
        ),
        *(
            TransformChain(column, (Operation("mode"), Operation("constant", "")))
            for column in string_columns
        ),
    ]
    return apply_fitted(
        blank_to_null(df, string_columns) if strategy == "auto" else df,
        fit_chains(df, chains, by),
    )


def impute_by_rules(
    df: DataFrame,
    rules: Sequence[Mapping[str, Any]],
    by: Sequence[str] = (),
    order_by: str | None = None,
) -> DataFrame:
    """Apply ``{"col", "strategy", "value"}`` rules in order. Unknown columns and strategies are skipped."""
    columns = list(dict.fromkeys(rule.get("col") for rule in rules))
    return apply_recipe(
        df, [{"type": "missing", "rules": rules}], columns, by, order_by
    )


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings in ``columns`` with null."""
    return df.withColumns(
        {column: expr(f"nullif({quote_identifier(column)}, '')") for column in columns}
    )


def impute_approx_median(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sketch_size: int = 8_192,
) -> tuple[DataFrame, DataFrame]:
    """Impute with approximate medians. Return the imputed DataFrame and a report of the fill values.

    The rank error is at most about ``3 / sketch_size``. Only one KLL sketch per task and column is shuffled,
    regardless of cardinality. Sketches are randomised, so the fill values are checkpointed to keep both outputs
    consistent.
    """
    aggregates = {
        column: {
            "n_rows": "count(*)",
            "n_values": f"count({number(column)})",
            "sketch": f"kll_sketch_agg_double({number(column)}, {int(sketch_size)})",
        }
        for column in columns
    }
    report = checkpoint(
        aggregate_columns(df, aggregates, by).selectExpr(
            "* EXCEPT (n_rows, sketch)",
            "IF(n_values = 0, NULL, kll_sketch_get_quantile_double(sketch, 0.5)) AS fill_value",
            "IF(n_values = 0, 0, n_rows - n_values) AS n_filled",
        )
    )
    medians = array(
        f"max(IF(column_name = {literal(column)}, fill_value, NULL))"
        for column in columns
    )
    imputed = attach_group_columns(
        df, report.groupBy(*names(by)).agg(expr(f"{medians} AS _medians")), by
    ).withColumns(
        {
            column: expr(f"coalesce({number(column)}, _medians[{index}])")
            for index, column in enumerate(columns)
        }
    )
    return imputed.drop("_medians"), report


def evaluate_imputation(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    by: Sequence[str] = (),
    holdout_interval: int = 20,
) -> DataFrame:
    """Hold out every ``holdout_interval``-th observed value per column and report each strategy's imputation error."""
    if holdout_interval < 3:
        raise ValueError("at most every third value can be hidden")
    observed_flags = {
        f"_seen{index}": f"bigint({number(column)} IS NOT NULL)"
        for index, column in enumerate(columns)
    }
    numbered = (
        range_partition_by_key(
            df.select(*names([*by, order_by, *columns])), order_by, by
        )
        .scan(running=observed_flags)
        .table()
    )
    observations = (
        checkpoint(
            numbered.selectExpr(
                *names(by),
                f"{array(map(number, columns))} AS _values",
                f"{array(observed_flags)} AS _seen",
            )
        )
        .selectExpr(*names(by), "_seen", "posexplode(_values) AS (_column, value)")
        .where("value IS NOT NULL")
        .withColumn("_place", expr("_seen[_column]"))
    )
    column_name_expr = f"{literal_array(columns)}[_column] AS column_name"
    train_counts = (
        observations.where(f"_place % {holdout_interval} != 0")
        .groupBy(*names(by), "_column", "value")
        .count()
    )
    counts = checkpoint(
        train_counts.selectExpr(
            *names(by), column_name_expr, "value", "count AS n_rows"
        )
    )
    join_keys = [*by, "column_name"]
    means = counts.groupBy(*names(join_keys)).agg(
        expr("sum(value * n_rows) / sum(n_rows) AS mean")
    )
    fill_values = null_safe_join(
        null_safe_join(means, compute_modes(counts, by), join_keys),
        compute_quantiles(counts, {"median": 0.5}, by),
        join_keys,
    )

    # The forward and backward fills of a held-out value are the previous and next observed values.
    positions = {"ffill": holdout_interval - 1, "truth": 0, "bfill": 1}
    holdout = (
        observations.where(f"(_place + 1) % {holdout_interval} <= 2")
        .groupBy(*names(by), "_column", expr(f"(_place + 1) DIV {holdout_interval}"))
        .agg(
            *to_columns(
                f"max(IF(_place % {holdout_interval} = {position}, value, NULL)) AS {alias}"
                for alias, position in positions.items()
            )
        )
        .where("truth IS NOT NULL")
        .selectExpr(*names(by), column_name_expr, *positions)
    )
    errors = ", ".join(
        f"'{strategy}', {strategy} - truth"
        for strategy in ("mean", "median", "mode", *DIRECTIONAL_FILLS)
    )
    metrics = [
        "count(*) AS n_hidden",
        "count(error) AS n_filled",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
    ]
    return (
        null_safe_join(holdout, broadcast_if_small(fill_values), join_keys)
        .selectExpr(*names(join_keys), f"explode(map({errors})) AS (strategy, error)")
        .groupBy(*names(join_keys), "strategy")
        .agg(*to_columns(metrics))
    )
