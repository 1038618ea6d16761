"""Fit and apply chains of imputation and scaling operations.

Any such chain on one column reduces to ``coalesce((x - shift) / scale, fill)``, and each operation's effect on the
column's count, mean, variance, min and max has a closed form. Statistics are therefore computed once, regardless of
chain length, and each operation updates those statistics instead of rescanning the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tabloom.functions.sql import (
    array,
    to_columns,
    literal,
    literal_array,
    mean,
    to_named_columns,
    names,
    number,
    quote_identifier,
)
from tabloom.operators.columns import CATEGORY, columns_of_kind
from tabloom.operators.execution import (
    attach_group_columns,
    checkpoint,
    null_safe_join,
    local_table,
    union_all,
)
from tabloom.operators.statistics import (
    aggregate_unpivoted,
    compute_modes,
    compute_quantiles,
)

FILL_STRATEGIES = ("mean", "median", "mode", "constant")
DIRECTIONAL_FILLS = ("ffill", "bfill")
SCALING_METHODS = ("standard", "minmax")

_MOMENTS = {
    "_count": "double(count(_value))",
    "_gaps": "double(count(*) - count(_value))",
    "_mean": mean("_value"),
    "_squares": "var_pop(_value) * count(_value)",
    "_low": "min(_value)",
    "_high": "max(_value)",
}
_STATISTICS = (*_MOMENTS, "_median", "_mode", "_text_mode")


class Operation(NamedTuple):
    """An imputation, forward/backward fill or scaling step. Only ``constant`` takes a value."""

    name: str
    value: float | str | None = None


@dataclass(frozen=True)
class TransformChain:
    """The ordered operations for one column. Applies to every dataset unless ``dataset`` is set."""

    column: str
    operations: tuple[Operation, ...]
    dataset: str | None = None

    def uses(self, *operation_names: str) -> bool:
        """Return whether the chain contains any of the named operations."""
        return any(operation.name in operation_names for operation in self.operations)

    @property
    def parameters(self) -> list[str]:
        """The column names of the chain's fitted parameters."""
        kinds = [
            *(["fill"] if self.uses(*FILL_STRATEGIES) else []),
            *(["shift", "scale"] if self.uses(*SCALING_METHODS) else []),
        ]
        return [f"{kind}:{self.column}" for kind in kinds]


def chain_filter_sql(chains: Sequence[TransformChain], by: Sequence[str]) -> str:
    """Return a SQL predicate matching the rows that at least one chain applies to."""
    datasets = {chain.dataset for chain in chains}
    if not datasets or None in datasets:
        return literal(bool(datasets))
    return f"{quote_identifier(by[0])} IN ({', '.join(map(literal, sorted(datasets)))})"


def fit_chains(
    df: DataFrame,
    chains: Sequence[TransformChain],
    by: Sequence[str] = (),
    where: str = "true",
) -> DataFrame:
    """Fit the chains on the rows matching ``where``. Each operation is fitted on the previous one's output.

    The result has one row per dataset, with the ``fill:<column>``, ``shift:<column>`` and ``scale:<column>`` columns
    that the chains require. It can be saved and passed to :func:`apply_fitted` later.
    """
    categorical_cols = set(columns_of_kind(df, CATEGORY))
    chain_rows = [
        (chain.dataset, chain.column, [_as_record(step) for step in chain.operations])
        for chain in chains
    ]
    schema = "_dataset STRING, _column STRING, _steps ARRAY<STRUCT<name: STRING, number: DOUBLE, text: STRING>>"
    dataset_condition = (
        f"_dataset = string({quote_identifier(by[0])})"
        if chains[0].dataset is not None
        else "true"
    )
    state_df = _compute_chain_statistics(df, chains, by, where).join(
        local_table(df.sparkSession, chain_rows, schema),
        F.expr(f"_column = column_name AND {dataset_condition}"),
        "left",
    )
    state_df = state_df.selectExpr(
        "*",
        "0D AS _shift",
        "1D AS _scale",
        "double(NULL) AS _fill",
        "string(NULL) AS _text",
    )
    for step_index in range(max(len(chain.operations) for chain in chains)):
        state_df = _fit_next_operation(state_df, f"get(_steps, {step_index})")
    param_struct_sql = (
        "struct(_shift AS shift, _scale AS scale, _fill AS fill, _text AS text)"
    )
    param_map_sql = f"map_from_entries(collect_list(struct(column_name, {param_struct_sql}))) AS _learned"
    param_exprs = {}
    for name in dict.fromkeys(name for chain in chains for name in chain.parameters):
        kind, _, column = name.partition(":")
        param_exprs[name] = (
            f"_learned[{literal(column)}].{'text' if column in categorical_cols else kind}"
        )
    fitted_df = state_df.groupBy(*names(by)).agg(F.expr(param_map_sql))
    return fitted_df.selectExpr(
        *names(by),
        *(f"{expr} AS {quote_identifier(name)}" for name, expr in param_exprs.items()),
    )


def build_fitted_table(
    df: DataFrame, params_by_dataset: Mapping[str, Mapping[str, Any]], dataset_col: str
) -> DataFrame:
    """Build a parameter table in the :func:`fit_chains` format. Missing parameters get no-op defaults."""
    categorical_cols = set(columns_of_kind(df, CATEGORY))
    defaults = {"fill": None, "shift": 0.0, "scale": 1.0}
    parameters = {
        name: name.split(":", 1)
        for dataset_params in params_by_dataset.values()
        for name in dataset_params
    }
    rows = [
        (
            name,
            *(
                dataset_params.get(parameter, defaults[kind])
                for parameter, (kind, _) in parameters.items()
            ),
        )
        for name, dataset_params in params_by_dataset.items()
    ]
    fields = (
        f"{quote_identifier(name)} {'STRING' if column in categorical_cols else 'DOUBLE'}"
        for name, (_, column) in parameters.items()
    )
    return broadcast(
        local_table(
            df.sparkSession,
            rows,
            ", ".join([f"{quote_identifier(dataset_col)} STRING", *fields]),
        )
    )


def apply_fitted(
    df: DataFrame, fitted_df: DataFrame, measured: bool = False
) -> DataFrame:
    """Impute and scale ``df`` with parameters from :func:`fit_chains`. A scaler fitted on no values yields null.

    Datasets missing from ``fitted_df`` keep their values. Set ``measured`` to join ``fitted_df`` directly when its
    size is already known.
    """
    by = [name for name in fitted_df.columns if name in df.columns]
    param_cols = [name for name in fitted_df.columns if name not in by]
    categorical_cols = set(columns_of_kind(df, CATEGORY))

    def build_transform_sql(column: str) -> str:
        expr = (
            quote_identifier(column) if column in categorical_cols else number(column)
        )
        shift, scale, fill = (
            quote_identifier(f"{kind}:{column}") for kind in ("shift", "scale", "fill")
        )
        if f"scale:{column}" in param_cols:
            expr = f"try_divide({expr} - IF({scale} IS NULL, 0D, {shift}), coalesce({scale}, 1D))"
        return f"coalesce({expr}, {fill})" if f"fill:{column}" in param_cols else expr

    columns = dict.fromkeys(name.partition(":")[2] for name in param_cols)
    joined_df = (
        null_safe_join(df, fitted_df, by)
        if measured
        else attach_group_columns(df, fitted_df, by)
    )
    return joined_df.withColumns(
        {column: F.expr(build_transform_sql(column)) for column in columns}
    ).drop(*param_cols)


def _as_record(operation: Operation) -> dict:
    if isinstance(operation.value, str):
        return {"name": operation.name, "text": operation.value}
    return {"name": operation.name, "number": operation.value}


def _compute_chain_statistics(
    df: DataFrame, chains: Sequence[TransformChain], by: Sequence[str], where: str
) -> DataFrame:
    """Return one row per dataset and column with the statistics the chains require; the rest are null.

    One pass computes all moments, and a second computes the value counts for all medians and modes.
    """
    columns = list(dict.fromkeys(chain.column for chain in chains))
    null_stats = [
        f"{'string' if name == '_text_mode' else 'double'}(NULL) AS {name}"
        for name in _STATISTICS
    ]
    datasets_df = _list_datasets(df, chains, by, where)
    stats_dfs = [
        datasets_df.selectExpr(
            *names(by), f"explode({literal_array(columns)}) AS column_name", *null_stats
        )
    ]
    if moment_chains := [
        chain for chain in chains if chain.uses("mean", *SCALING_METHODS)
    ]:
        filtered_df = df.where(f"({where}) AND {chain_filter_sql(moment_chains, by)}")
        value_exprs = {chain.column: number(chain.column) for chain in moment_chains}
        stats_dfs.append(
            aggregate_unpivoted(
                filtered_df,
                value_exprs,
                [f"{expr} AS {name}" for name, expr in _MOMENTS.items()],
                by,
            )
        )
    if frequency_chains := [chain for chain in chains if chain.uses("median", "mode")]:
        stats_dfs += _compute_medians_and_modes(
            df.where(f"({where}) AND {chain_filter_sql(frequency_chains, by)}"),
            frequency_chains,
            by,
        )
    agg_exprs = to_columns(f"max({name}) AS {name}" for name in _STATISTICS)
    return union_all(stats_dfs).groupBy(*names(by), "column_name").agg(*agg_exprs)


def _list_datasets(
    df: DataFrame, chains: Sequence[TransformChain], by: Sequence[str], where: str
) -> DataFrame:
    """List the datasets, skipping the scan if the chains name them or the moments will already cover them all."""
    if chains[0].dataset is not None:
        return local_table(
            df.sparkSession,
            {(chain.dataset,) for chain in chains},
            f"{quote_identifier(by[0])} STRING",
        )
    covered_by_moments = where == "true" and all(
        chain.uses("mean", *SCALING_METHODS) for chain in chains
    )
    return df.groupBy(*names(by)).count().where(literal(not covered_by_moments))


def _compute_medians_and_modes(
    df: DataFrame, chains: Sequence[TransformChain], by: Sequence[str]
) -> list[DataFrame]:
    """Compute the required medians and numeric or categorical modes from a single value-count aggregation."""
    columns = list(dict.fromkeys(chain.column for chain in chains))
    categorical_cols = columns_of_kind(df, CATEGORY, columns)

    def mask_other_datasets(column: str, expr: str) -> str:
        return f"IF({chain_filter_sql([chain for chain in chains if chain.column == column], by)}, {expr}, NULL)"

    numeric_array = array(
        (
            "double(NULL)"
            if name in categorical_cols
            else mask_other_datasets(name, number(name))
        )
        for name in columns
    )
    text_exprs = (
        f"IF(_column = {columns.index(name)}, {mask_other_datasets(name, quote_identifier(name))}, NULL)"
        for name in categorical_cols
    )
    counts_df = (
        df.selectExpr("*", f"posexplode({numeric_array}) AS (_column, _number)")
        .withColumn(
            "_text", F.expr(f"coalesce({', '.join([*text_exprs, 'string(NULL)'])})")
        )
        .where("_number IS NOT NULL OR _text IS NOT NULL")
        .groupBy(*names(by), "_column", "_number", "_text")
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("column_name", F.expr(f"{literal_array(columns)}[_column]"))
    )
    stats_dfs = []
    if median_chains := [chain for chain in chains if chain.uses("median")]:
        counts_df = checkpoint(counts_df)
        numeric_counts_df = counts_df.where(
            f"_number IS NOT NULL AND {chain_filter_sql(median_chains, by)}"
        )
        stats_dfs.append(
            compute_quantiles(
                numeric_counts_df.withColumnRenamed("_number", "value"),
                {"_median": 0.5},
                by,
            )
        )
    if any(chain.uses("mode") for chain in chains):
        mode_counts_df = counts_df.withColumn(
            "value", F.expr("struct(_number AS _mode, _text AS _text_mode)")
        )
        stats_dfs.append(
            compute_modes(mode_counts_df, by).selectExpr("* EXCEPT (mode)", "mode.*")
        )
    return stats_dfs


def _fit_next_operation(state_df: DataFrame, step: str) -> DataFrame:
    """Update each column's statistics and fitted parameters with its next operation, if any.

    Each operation is modelled as imputation with ``_value`` followed by the scaling ``(x - _centre) / _unit``, one of
    which is a no-op. Imputation merges the column's statistics with those of ``_gaps`` copies of the fill value.
    """
    step_params = {
        "_value": f"""CASE {step}.name WHEN 'mean' THEN _mean WHEN 'median' THEN _median
                      WHEN 'mode' THEN coalesce(_mode, 0D) WHEN 'constant' THEN {step}.number END""",
        "_text": f"coalesce(_text, CASE {step}.name WHEN 'mode' THEN _text_mode WHEN 'constant' THEN {step}.text END)",
        "_centre": f"CASE {step}.name WHEN 'standard' THEN _mean WHEN 'minmax' THEN _low ELSE 0D END",
        "_unit": f"""CASE WHEN _low = _high THEN 1D
                     WHEN {step}.name = 'standard' AND _squares > 0 THEN sqrt(_squares / _count)
                     WHEN {step}.name = 'minmax' THEN _high - _low ELSE 1D END""",
    }
    n_filled = "IF(_value IS NULL, 0D, _gaps)"
    delta = "coalesce(_value - _mean, 0D)"
    fill_ratio = f"coalesce(try_divide({n_filled}, _count + {n_filled}), 0D)"
    fill_updates = {
        "_fill": "coalesce(_fill, _value)",
        "_count": f"_count + {n_filled}",
        "_gaps": f"_gaps - {n_filled}",
        "_mean": f"coalesce(_mean, _value) + {delta} * {fill_ratio}",
        "_squares": f"coalesce(_squares, 0D) + {delta} * {delta} * _count * {fill_ratio}",
        "_low": f"IF({n_filled} > 0, least(_low, _value), _low)",
        "_high": f"IF({n_filled} > 0, greatest(_high, _value), _high)",
    }
    scale_updates = {
        **{
            name: f"({name} - _centre) / _unit"
            for name in ("_fill", "_mean", "_median", "_mode", "_low", "_high")
        },
        "_squares": "_squares / _unit / _unit",
        "_shift": "_shift + _centre * _scale",
        "_scale": "_scale * _unit",
    }
    for update in (step_params, fill_updates, scale_updates):
        state_df = state_df.withColumns(to_named_columns(update))
    return state_df
