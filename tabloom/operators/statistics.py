"""Exact quantiles and modes, computed from value counts.

The built-in ``percentile`` and ``mode`` keep all of a group's distinct values in one buffer that cannot spill.
Counting first pre-aggregates hot values before the shuffle and produces a table that can be searched in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.sql import (
    array,
    to_columns,
    literal_array,
    names,
    quote_identifier,
)
from tabloom.operators.ordering import range_partition_by_key


def to_exact_fraction(proportion: float) -> Fraction:
    """Convert a proportion such as 0.6 to a fraction, so that ranks can be computed with integer arithmetic."""
    if not 0 <= proportion <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {proportion}")
    return Fraction(proportion).limit_denominator(1_000_000)


def aggregate_unpivoted(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    aggregates: Sequence[str],
    by: Sequence[str] = (),
    where: str = "true",
) -> DataFrame:
    """Aggregate ``_value`` per group and ``column_name``, in one pass over all columns.

    ``column_exprs`` maps each column name to a SQL expression; all must have the same type. Unpivoting keeps the
    generated code small regardless of table width, and the unpivoted rows are aggregated before the shuffle.
    """
    unpivoted_df = df.selectExpr(
        "*", f"posexplode({array(column_exprs.values())}) AS (_column, _value)"
    ).where(where)
    aggregated_df = unpivoted_df.groupBy(*names(by), "_column").agg(
        *to_columns(aggregates)
    )
    return aggregated_df.selectExpr(
        f"{literal_array(column_exprs)}[_column] AS column_name", "* EXCEPT (_column)"
    )


def value_counts(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    include_nulls: bool = False,
) -> DataFrame:
    """Return the row count ``n_rows`` per group, ``column_name`` and ``value``."""
    counts_df = aggregate_unpivoted(
        df,
        column_exprs,
        ["count(*) AS n_rows"],
        [*by, "_value"],
        f"{include_nulls} OR _value IS NOT NULL",
    )
    return counts_df.selectExpr(*names(by), "column_name", "_value AS value", "n_rows")


def compute_modes(
    counts_df: DataFrame, by: Sequence[str] = (), output: str = "mode"
) -> DataFrame:
    """Return the most frequent value per group and column from value counts. Ties go to the smallest value."""
    modes_df = counts_df.groupBy(*names(by), "column_name").agg(
        F.expr("min(struct(-n_rows, value)) AS best")
    )
    return modes_df.selectExpr(
        *names(by), "column_name", f"best.value AS {quote_identifier(output)}"
    )


def compute_quantiles(
    counts_df: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact, linearly interpolated quantiles per group and column from value counts.

    For each named quantile, ``<name>_ceiling`` is the smallest observed value at or above it. Comparing against that
    avoids floating-point error from interpolation. The counts are read three times, so checkpoint them first.
    """
    ranks, output_exprs = {}, []
    for name, probability in probabilities.items():
        fraction = to_exact_fraction(probability)
        scaled_position = f"(n - 1) * {fraction.numerator}"
        denominator = fraction.denominator
        low = quote_identifier(f"{name}_floor")
        high = quote_identifier(f"{name}_ceiling")
        ranks[f"{name}_floor"] = f"{scaled_position} DIV {denominator} + 1"
        ranks[f"{name}_ceiling"] = (
            f"({scaled_position} + {denominator - 1}) DIV {denominator} + 1"
        )
        interpolation_expr = (
            f"({low} + {high}) / 2"
            if denominator == 2
            else f"{low} + ({high} - {low}) * ({scaled_position} % {denominator} / {denominator})"
        )
        output_exprs += [f"{interpolation_expr} AS {quote_identifier(name)}", high]
    bounds_df = range_partition_by_key(
        counts_df, "value", [*by, "column_name"]
    ).keys_at(ranks, weight="n_rows")
    return bounds_df.selectExpr(*names(by), "column_name", *output_exprs)


def aggregate_columns(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate many columns in one pass, and return a row per group and ``column_name``.

    ``aggregates`` maps each column name to its named SQL aggregates. Every column must use the same aggregate names.
    """
    struct_exprs = [
        f"struct({', '.join(f'{expr} AS {quote_identifier(name)}' for name, expr in fields.items())})"
        for fields in aggregates.values()
    ]
    return (
        df.groupBy(*names(by))
        .agg(F.expr(f"{array(struct_exprs)} AS _records"))
        .selectExpr(*names(by), "posexplode(_records) AS (_column, _record)")
        .selectExpr(
            *names(by),
            f"{literal_array(aggregates)}[_column] AS column_name",
            "_record.*",
        )
    )
