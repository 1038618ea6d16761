"""Spark SQL string builders for operators that generate one expression per column of a wide table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_identifier(column) for column in columns]


def partition_by(columns: Sequence[str]) -> str:
    """Return a window's ``PARTITION BY`` clause, or an empty string if there are no columns."""
    return f"PARTITION BY {', '.join(names(columns))}" if columns else ""


def literal(value: str | float | bool | list | Row | None) -> str:
    """Return a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if isinstance(value, (list, Row)):
        return f"{'array' if isinstance(value, list) else 'struct'}({', '.join(map(literal, value))})"
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(exprs)})"


def literal_array(values: Iterable[str | float | bool | None]) -> str:
    """Build a SQL array literal from Python scalars."""
    return array(map(literal, values))


def literal_map(entries: Mapping[str, str | float]) -> str:
    """Build a SQL map literal from a small dictionary."""
    return (
        f"map_from_arrays({literal_array(entries)}, {literal_array(entries.values())})"
    )


def number(column: str) -> str:
    """Cast a column to double, converting NaN and non-numeric strings to null."""
    return f"nanvl(try_cast({quote_identifier(column)} AS DOUBLE), NULL)"


def mean(value: str) -> str:
    """Return the mean of an expression. It is exact for constant columns, so they stay constant after imputation."""
    return f"IF(min({value}) = max({value}), min({value}), avg({value}))"


def evaluate_once(value: str) -> str:
    """Wrap a top-level projected expression so that it is evaluated once per row.

    Spark inlines a projected expression into every downstream filter and reference. This repeats any parsing, and
    for an expression over many columns it can make planning take exponential time. Generators are never inlined.
    """
    return f"explode(array({value}))"


def to_columns(exprs: Iterable[str]) -> list[Column]:
    """Convert SQL expression strings to columns."""
    return [F.expr(expr) for expr in exprs]


def to_named_columns(exprs: Mapping[str, str]) -> dict[str, Column]:
    """Convert SQL expressions keyed by column name to a mapping for ``withColumns``."""
    return dict(zip(exprs, to_columns(exprs.values())))
